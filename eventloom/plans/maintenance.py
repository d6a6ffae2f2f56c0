"""Maintenance jobs: identifier checks, re-decoding stored bodies, rebuilding the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import payloads as pl
from ..operators.quality import invalid_identifiers, redecode
from ..session import run_dir
from ..sinks import files
from .inputs import Inputs
from .live import live_events


def check_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program ids and signatures that are not base58 encodings of 32 and 64 bytes."""
    inp = Inputs(spark, data_dir)
    programs = inp.registry.select(F.lit("program_id").alias("kind"), F.col("program_id").alias("value")) \
        .unionByName(inp.listing.select(F.lit("program_id").alias("kind"), F.col("program_id").alias("value")))
    sigs = inp.txns.select(F.lit("signature").alias("kind"), F.col("signature").alias("value")) \
        .unionByName(inp.listing.select(F.lit("signature").alias("kind"), F.col("signature").alias("value")))
    return invalid_identifiers(programs.unionByName(sigs))


def redecode_events(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Stored events whose body decodes differently under the current schemas (empty when unchanged)."""
    inp = Inputs(spark, data_dir)
    stored = events if events is not None else inp.archive_events
    return redecode(stored, inp.entries)


def index_archive(inp: Inputs, store: str) -> DataFrame:
    """Indexes the archive into ``store/events`` (insert-if-absent) and lists dropped responses and
    payloads in ``store/rejects``; returns the rows added."""
    rejects = pl.response_rejects(inp.txns).unionByName(pl.payload_rejects(inp.successful, inp.checked_catalog()))
    rejects.dropDuplicates(["signature", "log_index", "reason"]).write.mode("append").parquet(f"{store}/rejects")
    return files.write_events(inp.spark, inp.archive_events, f"{store}/events", unique_ids=True)


def rebuild_event_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuilds the event table from the archive and the live notices with the current schemas.

    Event ids depend on the catalog (prefixes and known events), so a schema or
    prefix change needs a new table rather than an update: archive and live
    rows are merged (archive rows win) and written to a fresh table, which a
    reader then switches to. Returns the new table.
    """
    inp = Inputs(spark, data_dir)
    table = target or run_dir(spark, "rebuild") + "/events"
    live = live_events(inp)
    archive_ids = inp.archive_events.select("id")
    merged = inp.archive_events.unionByName(live.join(archive_ids, "id", "left_anti"))
    files.write_events(spark, merged, table, unique_ids=True)
    return spark.read.parquet(table)

