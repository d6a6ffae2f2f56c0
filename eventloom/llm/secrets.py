"""Secret scans over a content-addressed ledger of text versions.

Every text is named by its SHA-256. The ledger keeps, for each pair of blob and rule
version, the spans found; a scan reads only the pairs it lacks, and findings are joined
back to every row that holds the blob. Moved, copied or reverted texts cost no scan.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import run_dir
from ..sinks.files import path_exists
from ..sources.tables import read_table

# (kind, pattern, group measured, least length of that group). Matches are leftmost and don't overlap.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rules_version(rules=RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Positions follow from the lengths of the matches and of the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                          F.transform(matches, F.length).alias("long"),
                          F.transform(measured, F.length).alias("size"))
    walk = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")),
        lambda s, p: F.struct(
            (s["at"] + p["gap"] + F.coalesce(p["long"], F.lit(0))).alias("at"),
            F.when(p["size"] >= least, F.concat(s["found"], F.array(F.struct(
                (s["at"] + p["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (s["at"] + p["gap"] + p["long"]).alias("end"))))).otherwise(s["found"]).alias("found")))
    return F.when(text.rlike(pattern), walk["found"]).otherwise(F.array().cast(SPANS))


def scan_blobs(blobs: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """Ledger rows (``blob, rules, spans``) for the pairs of blob and rule version that ``ledger`` lacks.

    ``blobs`` has ``blob, text``; repeated blobs are scanned once and other columns ignored. No blobs give no rows.
    """
    version = rules_version(rules)
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("rules") == version), "blob", "left_anti")
    unseen = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    found = [_spans(F.col("text"), i, *rule) for i, rule in enumerate(rules)]
    return unseen.select("blob", F.lit(version).alias("rules"),
                         F.array_sort(reduce(lambda a, b: F.concat(a, b), found)).alias("spans"))


def with_blob(docs: DataFrame) -> DataFrame:
    """``docs`` with the content address of each text; a null text is the empty blob."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text", text).withColumn("blob", F.sha2(text, 256))


def join_findings(paths: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """Every row of ``paths`` (with ``blob``) and its ``spans``, empty where nothing was found."""
    found = (ledger.filter((F.col("rules") == rules_version(rules)) & (F.size("spans") > 0))
             .select("blob", "spans"))
    return (paths.join(found, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def secret_report(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets per document: counts by kind and the spans in code points, end exclusive.

    Texts already in the ledger under ``ledger_dir`` are not scanned again; new results
    are appended to it. Without a folder, a new ledger is made for this run.
    """
    docs = with_blob(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = spark.read.parquet(ledger_dir) if ledger_dir and path_exists(spark, ledger_dir) else None
    target = ledger_dir or f"{run_dir(spark, 'secrets')}/ledger"
    scan_blobs(docs, known).write.mode("append").parquet(target)
    found = join_findings(docs.select("doc_id", "blob"), spark.read.parquet(target))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r[0]) for r in RULES], F.sha2(text, 256).alias("base_sha256"),
                        text.alias("spans"), "blob")
