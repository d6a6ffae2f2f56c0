"""Metric and health queries over the archive, the live notices and the node-call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from ..operators import metrics as m
from ..operators import payloads as pl
from ..sources.transactions import successful_transactions
from .archive import ENVELOPE_CTE, mentioning_programs
from .inputs import Inputs
from .live import write_stats

QUANTILE_ACCURACY = 10000


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed events and fallbacks per program and event name."""
    return m.event_counts(Inputs(spark, data_dir).archive_checked)


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events, events per program and per event name."""
    return m.event_totals(Inputs(spark, data_dir).archive_matches)


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions and failed transactions of the archive."""
    return m.transaction_stats(Inputs(spark, data_dir).txns)


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per elapsed second of event time."""
    return m.event_rate(Inputs(spark, data_dir).archive_matches)


def ingest_health(spark: SparkSession, data_dir: str, max_reconnects: int = m.DEFAULT_MAX_RECONNECTS,
                  max_failure_rate: float = m.DEFAULT_MAX_FAILURE_RATE) -> DataFrame:
    """Health of each ingest source from its node calls and reconnects."""
    return m.ingest_health(Inputs(spark, data_dir).table("rpc_log"), max_reconnects, max_failure_rate)


def _rejects(inp: Inputs) -> DataFrame:
    rows = pl.response_rejects(inp.txns).unionByName(pl.payload_rejects(inp.successful, inp.checked_catalog()))
    return rows.dropDuplicates(["signature", "log_index", "reason"])


def decode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode failures: stored fallbacks per event name, dropped lines and payloads per reason."""
    inp = Inputs(spark, data_dir)
    return m.decode_stats(inp.archive_checked, _rejects(inp))


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record of all figures, with the same record as JSON text.

    The validated events are aggregated once per (program, event name); totals,
    both count maps, the time span and the fallback count are then derived from
    that catalog-sized result in one further aggregate, so the events are
    validated in a single pass.
    """
    inp = Inputs(spark, data_dir)
    per = inp.archive_checked.groupBy("program_id", "event_name").agg(
        F.count(F.lit(1)).alias("n"), F.count("decode_error").alias("fallbacks"),
        F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi"))
    # One row per (program, event name): bounded by the catalog, so a single aggregate can gather
    # them and build every figure, and the events are validated in one pass.
    rows = per.agg(F.collect_list(F.struct("program_id", "event_name", "n")).alias("rows"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_events"),
                   F.coalesce(F.sum("fallbacks"), F.lit(0)).cast("bigint").alias("fallbacks"),
                   F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def count_map(key: str) -> Column:
        keys = F.array_sort(F.array_distinct(F.transform("rows", lambda r: r[key])))
        sums = F.transform(keys, lambda k: F.aggregate(
            F.filter("rows", lambda r: r[key] == k), F.lit(0).cast("bigint"), lambda acc, r: acc + r["n"]))
        return F.map_from_arrays(keys, sums)

    span = F.coalesce((F.col("hi") - F.col("lo")) / F.lit(1e6), F.lit(0.0))
    totals = rows.select(
        "total_events", "fallbacks",
        F.when(span > 0, F.col("total_events") / span).otherwise(F.lit(0.0)).cast("double").alias("events_per_second"),
        count_map("program_id").alias("events_by_program"), count_map("event_name").alias("events_by_type"))

    tx = m.transaction_stats(inp.txns).withColumnRenamed("total", "total_transactions") \
        .withColumnRenamed("failed", "failed_transactions")
    drops = _rejects(inp).filter(F.col("stage").isin("line", "payload")).agg(F.count(F.lit(1)).alias("drops"))
    writes = write_stats(spark, data_dir).withColumnRenamed("failed", "failed_writes")
    health = m.worst_health(m.ingest_health(inp.table("rpc_log")))
    # Each part is a single-row aggregate, so these cross joins pair one row with one row.
    row = totals.crossJoin(tx).crossJoin(drops).crossJoin(writes).crossJoin(health)
    cols = ["total_events", "events_by_program", "events_by_type", "total_transactions",
            "failed_transactions", "decode_failures", "inserted", "duplicate", "failed_writes",
            "events_per_second", "health"]
    row = row.select(
        F.col("total_events"),
        F.coalesce("events_by_program", F.create_map().cast("map<string,bigint>")).alias("events_by_program"),
        F.coalesce("events_by_type", F.create_map().cast("map<string,bigint>")).alias("events_by_type"),
        "total_transactions", "failed_transactions",
        (F.col("fallbacks") + F.col("drops")).cast("bigint").alias("decode_failures"),
        "inserted", "duplicate", "failed_writes", "events_per_second", "health")
    return row.withColumn("json", F.to_json(F.struct(*cols)))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery delay quantiles (block time to arrival) per subscription.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy
    subscription is summarised across tasks instead of being sorted in one.
    """
    inp = Inputs(spark, data_dir)
    narrow = successful_transactions(inp.txns, ["slot", "block_time"])
    blocks = narrow.filter(F.col("block_time").between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)) \
        .select("signature", "block_time")
    delays = inp.notices.join(blocks, "signature").select(
        "subscription",
        ((F.unix_micros("received_at") - F.col("block_time") * 1000000) / F.lit(1e6)).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("subscription").agg(F.count(F.lit(1)).alias("notices"), q.alias("q")).select(
        "subscription", "notices", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"), F.col("q")[2].cast("double").alias("p99"))


def redelivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription of each signature's first delivery: signatures, redelivered ones, largest delay."""
    n = Inputs(spark, data_dir).notices.filter(F.col("signature").isNotNull())
    per_sig = n.groupBy("signature").agg(
        F.min(F.struct("received_at", "subscription")).alias("first"),
        F.max("received_at").alias("last"),
        F.count(F.lit(1)).alias("deliveries"))
    gap = (F.unix_micros("last") - F.unix_micros(F.col("first.received_at"))) / F.lit(1e6)
    return (per_sig.groupBy(F.col("first.subscription").alias("subscription"))
            .agg(F.count(F.lit(1)).alias("signatures"),
                 F.count_if(F.col("deliveries") > 1).cast("bigint").alias("redelivered"),
                 F.coalesce(F.max(gap), F.lit(0.0)).cast("double").alias("max_delay_seconds")))


def program_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered program: transactions mentioning it, failed ones, events and slot range."""
    inp = Inputs(spark, data_dir)
    mentions = mentioning_programs(spark, data_dir)
    failed = inp.usable.filter(F.col("signature").isNotNull()).groupBy("signature").agg(
        F.max(F.col("err").isNotNull()).alias("failed"))
    tx = (mentions.join(failed, "signature", "left").groupBy("program_id")
          .agg(F.count(F.lit(1)).alias("transactions"),
               F.count_if(F.coalesce("failed", F.lit(False))).cast("bigint").alias("failed")))
    ev = inp.archive_matches.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    reg = inp.registry.select("program_id")
    return (reg.join(tx, "program_id", "left").join(ev, "program_id", "left")
            .select("program_id",
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    "first_slot", "last_slot"))


def multi_program_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of transactions that two or more registered programs are mentioned in."""
    inp = Inputs(spark, data_dir)
    per_sig = mentioning_programs(spark, data_dir).groupBy("signature").agg(
        F.count(F.lit(1)).cast("int").alias("programs")).filter(F.col("programs") >= 2)
    return inp.archive_matches.join(per_sig, "signature").select(
        "id", "signature", "program_id", "event_index", "programs")


# Reference SQL (DuckDB, tables as views named like the input tables).

TRANSACTION_STATS_SQL = "WITH " + ENVELOPE_CTE + """,
per AS (SELECT signature, bool_or(err IS NOT NULL) AS failed FROM rt
        WHERE signature IS NOT NULL AND coalesce(reject_reason, '') <> 'no_meta' GROUP BY signature)
SELECT count(*) AS total, count_if(failed) AS failed FROM per"""

INGEST_HEALTH_SQL = """
WITH per AS (
  SELECT source, count_if(kind = 'call') AS calls, count_if(kind = 'call' AND coalesce(failed, false)) AS failures,
         count_if(kind = 'reconnect') AS reconnects
  FROM rpc_log GROUP BY source)
SELECT source, calls, failures, reconnects,
       CASE WHEN reconnects > 20 THEN 'unhealthy'
            WHEN calls > 0 AND failures / calls > 0.5 THEN 'degraded'
            WHEN reconnects > 10 THEN 'degraded' ELSE 'healthy' END AS status,
       failures || ' of ' || calls || ' calls failed, ' || reconnects || ' reconnects' AS message
FROM per"""

REDELIVERY_STATS_SQL = """
WITH per AS (
  SELECT signature, min({'r': received_at, 's': subscription}) AS first, max(received_at) AS last,
         count(*) AS deliveries
  FROM log_notices WHERE signature IS NOT NULL GROUP BY signature)
SELECT first.s AS subscription, count(*) AS signatures, count_if(deliveries > 1) AS redelivered,
       coalesce(max(epoch_us(last) - epoch_us(first.r)) / 1e6, 0.0) AS max_delay_seconds
FROM per GROUP BY first.s"""


def event_gaps(spark: SparkSession, data_dir: str, min_gap: int = 2000) -> DataFrame:
    """Per program, slot runs longer than ``min_gap`` (default 2000 slots, about 13 minutes) without
    any indexed event: outage candidates to re-check with a backfill."""
    return m.event_gaps(Inputs(spark, data_dir).archive_matches, min_gap)
