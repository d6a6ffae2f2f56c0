"""Ingestion metrics as aggregates over the pipeline's tables.

Every count here is a partial (map-side) aggregate, so a hot program, payer
or source never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_MAX_RECONNECTS = 10
DEFAULT_MAX_FAILURE_RATE = 0.5
HEALTH_ORDER = ("healthy", "degraded", "unhealthy")


def event_counts(events: DataFrame) -> DataFrame:
    """Events and fallbacks per program and event name."""
    return events.groupBy("program_id", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count("decode_error").alias("fallbacks"))


def event_totals(events: DataFrame) -> DataFrame:
    """Total, per-program and per-event-name counts from one grouping-sets aggregate."""
    g = events.groupingSets([[], ["program_id"], ["event_name"]], "program_id", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 3, "total").when(F.col("_g") == 1, "program")
             .when(F.col("_g") == 2, "event"))
    return g.select(level.alias("level"), "program_id", "event_name", "events")


def transaction_stats(txns: DataFrame) -> DataFrame:
    """Distinct signatures with meta, and those whose err is set in any response."""
    rows = txns.filter(F.col("signature").isNotNull() & (F.col("reject_reason").isNull()
                                                         | (F.col("reject_reason") != "no_meta")))
    per_sig = rows.groupBy("signature").agg(F.max(F.col("err").isNotNull()).alias("failed"))
    return per_sig.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if("failed").cast("bigint").alias("failed"))


def event_rate(events: DataFrame) -> DataFrame:
    """Events, the span of their timestamps in seconds, and events per second (0 for no span)."""
    agg = events.agg(F.count(F.lit(1)).alias("events"),
                     F.min(F.unix_micros("timestamp")).alias("lo"),
                     F.max(F.unix_micros("timestamp")).alias("hi"))
    span = F.coalesce((F.col("hi") - F.col("lo")) / F.lit(1e6), F.lit(0.0)).cast("double")
    rate = F.when(span > 0, F.col("events") / span).otherwise(F.lit(0.0)).cast("double")
    return agg.select("events", span.alias("span_seconds"), rate.alias("rate"))


def ingest_health(rpc_log: DataFrame, max_reconnects: int = DEFAULT_MAX_RECONNECTS,
                  max_failure_rate: float = DEFAULT_MAX_FAILURE_RATE) -> DataFrame:
    """Per source: calls, failures, reconnects and a health status with a message."""
    per = rpc_log.groupBy("source").agg(
        F.count_if(F.col("kind") == "call").cast("bigint").alias("calls"),
        F.count_if((F.col("kind") == "call") & F.coalesce(F.col("failed"), F.lit(False))).cast("bigint")
        .alias("failures"),
        F.count_if(F.col("kind") == "reconnect").cast("bigint").alias("reconnects"))
    rate = F.try_divide(F.col("failures"), F.col("calls"))
    status = (F.when(F.col("reconnects") > 2 * max_reconnects, "unhealthy")
              .when((F.col("calls") > 0) & (rate > max_failure_rate), "degraded")
              .when(F.col("reconnects") > max_reconnects, "degraded")
              .otherwise("healthy"))
    message = F.format_string("%d of %d calls failed, %d reconnects", "failures", "calls", "reconnects")
    return per.select("source", "calls", "failures", "reconnects", status.alias("status"),
                      message.alias("message"))


def worst_health(health: DataFrame) -> DataFrame:
    """One row with the worst status over all sources (healthy when there are none)."""
    rank = (F.when(F.col("status") == "unhealthy", 2).when(F.col("status") == "degraded", 1).otherwise(0))
    worst = F.coalesce(F.max(rank), F.lit(0))
    return health.agg(F.element_at(F.array(*[F.lit(s) for s in HEALTH_ORDER]), worst + 1).alias("health"))


def decode_stats(events: DataFrame, rejects: DataFrame) -> DataFrame:
    """Stored fallbacks per event name, and dropped lines and payloads per reason."""
    fallbacks = (events.filter(F.col("decode_error").isNotNull()).groupBy("event_name")
                 .agg(F.count(F.lit(1)).alias("failures"))
                 .select(F.lit("fallback").alias("kind"), "event_name",
                         F.lit(None).cast("string").alias("reason"), "failures"))
    drops = (rejects.filter(F.col("stage").isin("line", "payload")).groupBy("reason")
             .agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit("drop").alias("kind"), F.lit(None).cast("string").alias("event_name"),
                     "reason", "failures"))
    return fallbacks.unionByName(drops)



def event_gaps(events: DataFrame, min_gap: int) -> DataFrame:
    """Per program, runs of more than ``min_gap`` consecutive slots with no event.

    Slots are first reduced to (program, slot // min_gap) buckets with their
    lowest and highest event slot, a partial aggregate. A gap longer than
    ``min_gap`` cannot lie inside one bucket, so it is always between the last
    slot of one non-empty bucket and the first slot of the next: the window
    over each program's buckets (at most span / min_gap rows) finds every gap
    exactly, however many events one program has.
    """
    if min_gap < 1:
        raise ValueError("min_gap must be at least 1")
    buckets = events.groupBy("program_id", F.floor(F.col("slot") / min_gap).alias("bucket")).agg(
        F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    order = Window.partitionBy("program_id").orderBy("bucket")
    prev = buckets.withColumn("prev_hi", F.lag("hi").over(order))
    gap = F.col("lo") - F.col("prev_hi") - 1
    return prev.filter(gap > min_gap).select(
        "program_id", (F.col("prev_hi") + 1).alias("first_missing_slot"),
        (F.col("lo") - 1).alias("last_missing_slot"), gap.alias("slots"))
