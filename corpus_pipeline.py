"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and encoded.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept;
``run`` writes each result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm import decontamination, mixing, near_duplicates, tokens, toxicity
from eventloom.session import run_dir
from eventloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, learned from the folder's labels."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no text of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their place in the whole, read back from the token files."""
    target = f"{run_dir(spark, 'corpus')}/ids"
    tokens.write_tokens(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    return tokens.place_documents(spark, target)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the ``documents`` table under ``data_dir``."""
    folder = run_dir(spark, "corpus-stages")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
