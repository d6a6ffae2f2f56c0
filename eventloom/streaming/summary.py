"""A stored daily summary of the event table, refreshed by what loads have changed.

A refresh finds the signatures that came with new parts of the event table or with new
notices, and compares their events as the last refresh saw them with what they are now. Only
the days on which these differ are counted again. So an event that a backfill moves to its
real day leaves the old one, and distinct transactions stay exact.

Each refresh ends with one record that names the files of every day and what was read. One
that stops midway leaves no record, and the next starts from where the last one ended.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sinks.files import path_exists
from ..sinks.table import add_record
from .live import ARRIVAL_TABLE, LiveStore, events_at, written

GROUP = "event_date", "program_id", "event_name"
COUNTS = "program_id string, event_name string, events long, fallbacks long, transactions long, refresh string, event_date date"
COLUMNS = *GROUP, "events", "fallbacks", "transactions"
NOTHING = {"parts": [], "batches": {}, "days": {}}


class DailySummary:
    """Events, fallbacks and distinct transactions of a store per day, program and event name."""

    def __init__(self, spark: SparkSession, store: LiveStore):
        self.spark, self.store, self.root = spark, store, f"{store.root}/summary"

    def last(self) -> dict:
        """What the last refresh recorded: event table parts and live batches read, and the refresh that counted each day."""
        if not path_exists(self.spark, f"{self.root}/log"):
            return NOTHING
        records = self.spark.read.text(f"{self.root}/log").select("value", F.col("_metadata.file_name").alias("number"))
        newest = records.orderBy(F.desc("number")).first()  # a record cut off in writing has no line
        return json.loads(newest.value) if newest else NOTHING

    def read(self) -> DataFrame:
        days = [f"{self.root}/data/refresh={refresh}/event_date={day}" for day, refresh in self.last()["days"].items()]
        if not days:
            return self.spark.createDataFrame([], COUNTS).select(*COLUMNS)
        return self.spark.read.schema(COUNTS).option("basePath", f"{self.root}/data").parquet(*days).select(*COLUMNS)

    def refresh(self) -> list[str]:
        """Brings the summary up to date and returns the days it counted again."""
        last, parts = self.last(), self.store.table(self.spark).parts().values()
        if not set(last["parts"]) <= set(parts):  # compaction has replaced parts, so changes can't be told: count all days
            last = NOTHING
        arrivals = written(self.spark, self.store.arrivals, ARRIVAL_TABLE)
        batches = {r.query_id: r.batch_id for r in arrivals.groupBy("query_id").agg(F.max("batch_id").alias("batch_id")).collect()}
        now = {"parts": sorted(parts), "batches": batches}
        if now == {k: last[k] for k in now}:
            return []
        arrived = arrivals.filter(_up_to(batches))
        days = self._changed_days(last, now, arrived)
        refreshes = {day: refresh for day, refresh in last["days"].items() if day not in days}
        if days:
            refresh = uuid.uuid4().hex
            folder = f"{self.root}/data/refresh={refresh}"
            events = events_at(self.spark, self.store, parts, arrived).filter(F.col("event_date").isin(days))
            counts = events.groupBy(*GROUP).agg(
                F.count("*").alias("events"), F.count("decode_error").alias("fallbacks"),
                F.count_distinct("signature").alias("transactions"))
            counts.repartition("event_date").write.partitionBy("event_date").parquet(folder)
            left = self.spark.read.schema(COUNTS).parquet(folder).select("event_date").distinct()
            refreshes |= {str(r.event_date): refresh for r in left.collect()}
        add_record(self.spark, f"{self.root}/log", now | {"days": refreshes})
        return days

    def _changed_days(self, last: dict, now: dict, arrived: DataFrame) -> list[str]:
        table, seen = self.store.table(self.spark), _up_to(last["batches"])
        added = table.rows(set(now["parts"]) - set(last["parts"])).select("signature")
        touched = added.unionByName(arrived.filter(~seen).select("signature")).distinct().checkpoint()

        def rows(parts: list[str], arrivals: DataFrame, n: int) -> DataFrame:
            return events_at(self.spark, self.store, parts, arrivals, touched).select(
                "id", *GROUP, F.col("decode_error").isNull().alias("decoded"), F.lit(n).alias("n"))

        both = rows(now["parts"], arrived, 1)
        if last["parts"]:
            both = both.unionByName(rows(last["parts"], arrived.filter(seen), -1))
        changed = both.groupBy("id", *GROUP, "decoded").agg(F.sum("n").alias("n")).filter("n != 0")
        return sorted(str(r.event_date) for r in changed.select("event_date").distinct().collect())  # one row for each day


def _up_to(batches: dict[str, int]) -> Column:
    """Whether a row was written by these batches of their queries or by earlier ones."""
    found = F.lit(False)
    for query, batch in batches.items():
        found = found | (F.col("query_id") == query) & (F.col("batch_id") <= batch)
    return found
