"""Batch views of live ingestion: the events live notices yield, and how they meet the archive.

Live notices have no slot or block time, so live rows get slot 0 and, as event
time, the earliest arrival among their transaction's notices. Each event id is
taken from the earliest notice that yields it; notices that repeat a logs list
are collapsed before indexing, and decoding runs once per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.indexing import (MATCH_COLUMNS, decode_identified, identified_events, matched_events,
                                  with_event_id)
from ..operators.store import dedup_events, first_per_key, merge_sources, new_events as insert_if_absent
from .inputs import Inputs



def successful_notices(inp: Inputs) -> DataFrame:
    return inp.notices.filter(F.col("err").isNull() & F.col("signature").isNotNull())


def notice_variants(inp: Inputs) -> DataFrame:
    """Distinct (signature, logs) of successful notices with their earliest arrival, shaped as
    transactions without slot or block time.

    Redeliveries usually repeat a transaction's logs, so this collapses them (map-side, before the
    shuffle) while keeping any notice whose logs differ.
    """
    variants = successful_notices(inp).groupBy("signature", "logs").agg(F.min("received_at").alias("received_at"))
    return variants.select("signature", F.lit(None).cast("bigint").alias("slot"),
                           F.lit(None).cast("bigint").alias("block_time"), "received_at", "logs")


def live_matches(inp: Inputs) -> DataFrame:
    """Undecoded live event rows, one per id, as the live stream stores them.

    Each id comes from the earliest notice that yields it; its event time is
    the earliest arrival among all successful notices of its signature.
    """
    candidates = identified_events(notice_variants(inp), inp.entries)
    per_id = first_per_key(candidates, ["id"], ["timestamp"], candidates.columns)
    first = successful_notices(inp).groupBy("signature").agg(F.min("received_at").alias("first_at"))
    return (per_id.join(first, "signature")
            .withColumn("timestamp", F.col("first_at"))
            .withColumn("event_date", utc_date(F.col("timestamp")))
            .select(*MATCH_COLUMNS))


def live_events(inp: Inputs) -> DataFrame:
    """Decoded live event rows, one per id (see ``live_matches``)."""
    return decode_identified(live_matches(inp), inp.entries)


def live_candidates(inp: Inputs) -> DataFrame:
    """One candidate per (notice row, event): ``id, signature, event_name, received_at``, undecoded."""
    ev = matched_events(successful_notices(inp), inp.entries, ["signature", "received_at"])
    return with_event_id(ev).select("id", "signature", "event_name", "received_at")


def dedup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live event id: the candidate of the earliest notice."""
    return dedup_events(live_candidates(Inputs(spark, data_dir))).select(
        "id", "signature", "event_name", "received_at")


def new_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events whose id the archive's event rows do not hold."""
    inp = Inputs(spark, data_dir)
    return insert_if_absent(live_matches(inp), inp.archive_matches).select(
        "id", "signature", "event_name", "timestamp")


def merge_live_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and live events as one set per id; the archive row (real slot and time) wins."""
    inp = Inputs(spark, data_dir)
    cols = ["id", "signature", "event_name", "slot", "timestamp"]
    return merge_sources(inp.archive_matches, live_matches(inp), cols)


def live_missed_transactions(spark: SparkSession, data_dir: str, start_slot: int | None = None,
                             end_slot: int | None = None) -> DataFrame:
    """Archive transactions with events that live ingestion never delivered an event of."""
    inp = Inputs(spark, data_dir)
    archive = inp.archive_matches
    if start_slot is not None:
        archive = archive.filter(F.col("slot") >= start_slot)
    if end_slot is not None:
        archive = archive.filter(F.col("slot") <= end_slot)
    live_sigs = live_matches(inp).select("signature").distinct()
    per_sig = archive.groupBy("signature").agg(F.min("slot").alias("slot"), F.count(F.lit(1)).alias("events"))
    return per_sig.join(live_sigs, "signature", "left_anti")


def write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of writing every live candidate into a store that holds the archive's events."""
    inp = Inputs(spark, data_dir)
    cand = live_candidates(inp)
    stored = inp.archive_matches.select("id").distinct().withColumn("stored", F.lit(True))
    per_id = cand.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    marked = per_id.join(stored, "id", "left")
    return marked.agg(
        F.count_if(F.col("stored").isNull()).cast("bigint").alias("inserted"),
        (F.sum("n") - F.count_if(F.col("stored").isNull())).cast("bigint").alias("duplicate"),
        F.lit(0).cast("bigint").alias("failed"),
    ).na.fill(0)
