"""Set-level operations of the event store: deduplication, insert-if-absent, existence, merging.

Deduplication is a grouped ``min`` over a struct led by the ordering column,
so repeated copies of one id are collapsed map-side before the shuffle and a
heavily repeated id never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (then by the remaining columns)."""
    rest = [c for c in columns if c not in key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col("_best")[c].alias(c) for c in order + rest]).select(
        *dict.fromkeys(key + columns))


def dedup_events(events: DataFrame, arrival: str = "received_at") -> DataFrame:
    """One row per id: the earliest arrival wins, then the lower slot."""
    order = [arrival] + (["slot"] if "slot" in events.columns else [])
    return first_per_key(events, ["id"], order, events.columns)


def first_event_per_signature(events: DataFrame) -> DataFrame:
    """One event per signature, the lowest ``event_index``."""
    return first_per_key(events, ["signature"], ["event_index"], ["signature", "id", "event_name", "event_index"])


def new_events(incoming: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Incoming rows whose id is not stored (exact id match, never pruned by date)."""
    return incoming.join(stored_ids.select("id"), "id", "left_anti")


def events_exist(probe: DataFrame, events: DataFrame) -> DataFrame:
    """``signature, has_events`` for each distinct probe signature."""
    sigs = events.select("signature").distinct().withColumn("has_events", F.lit(True))
    return (probe.select("signature").distinct().join(sigs, "signature", "left")
            .select("signature", F.coalesce("has_events", F.lit(False)).alias("has_events")))


def merge_sources(preferred: DataFrame, other: DataFrame, columns: list[str],
                  preferred_name: str = "backfill", other_name: str = "live") -> DataFrame:
    """Union of two event sets, one row per id; the preferred set's row wins."""
    a = preferred.select(*columns).withColumn("_rank", F.lit(0)).withColumn("source", F.lit(preferred_name))
    b = other.select(*columns).withColumn("_rank", F.lit(1)).withColumn("source", F.lit(other_name))
    merged = first_per_key(a.unionByName(b), ["id"], ["_rank"], columns + ["source"])
    return merged.select(*columns, "source")
