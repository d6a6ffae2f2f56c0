"""Open, high, low and close prices of every feed, kept current as updates arrive in any order.

Each load of updates, a micro-batch or an archive, adds a part to two tables: the updates
whose ids are new, and a short row for each bar that they touch. The rows of one bar are
merged when it is read: first and last update, highest and lowest price and the number of
updates can all be put together from parts. So an older update corrects a bar without
rewriting it, and a load costs as much as its own updates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.catalog import CatalogEntry
from ..operators.decode import typed_by_layout
from ..operators.store import first_per_key, new_events
from ..sinks.table import PartTable
from .live import notice_events, stream_id

PRICE_EVENT = "px_PriceUpdate"
BAR_SLOTS = 9000  # about an hour
SPAN_SLOTS = 216_000  # about a day; updates are stored by it
UPDATES = "id string, feed string, publish_slot decimal(20,0), price double"
EDGE = "struct<publish_slot:decimal(20,0),id:string,price:double>"
BARS = f"feed string, bar_start decimal(20,0), first {EDGE}, last {EDGE}, high double, low double, updates long"


def price_updates(events: DataFrame, entries: list[CatalogEntry], event_name: str = PRICE_EVENT) -> DataFrame:
    """``id, feed, publish_slot, price`` of the undecoded ``events`` of this name whose body decodes."""
    found = typed_by_layout(events, [e for e in entries if e.event_name == event_name], ["id"])
    if found is None:
        return events.sparkSession.createDataFrame([], UPDATES)
    # Read as decimal text, a price is the double nearest to its exact value.
    price = F.concat_ws("E", "price", "expo").cast("double")
    return found.select("id", "feed", F.col("publish_slot").cast("decimal(20,0)").alias("publish_slot"), price.alias("price"))


class PriceBars:
    """The bars under ``root``, each ``bar_slots`` long. One load at a time may add to them.

    All updates with one id are taken to be the same, as an id stands for one line of a transaction's log.
    """

    def __init__(self, spark: SparkSession, root: str, bar_slots: int = BAR_SLOTS):
        self.root, self.bar_slots = root, bar_slots
        self.updates = PartTable(spark, f"{root}/updates", UPDATES, "span long")
        self.bars = PartTable(spark, f"{root}/bars-{bar_slots}", BARS, "span long")

    def add(self, updates: DataFrame, name: str | None = None) -> None:
        """Adds the updates whose ids are new, unless a load called ``name`` has done so before."""
        stored = self.updates.parts()
        name = name or f"load-{uuid.uuid4().hex}"
        if name not in stored:
            span = F.floor(F.col("publish_slot") / SPAN_SLOTS).cast("long")
            found = first_per_key(updates, ["id"], [], updates.columns).withColumn("span", span).checkpoint()
            least, most = found.agg(F.min("span"), F.max("span")).first()
            # Equal ids have equal slots, so only the spans of this load can hold them.
            known = self.updates.rows(stored.values()).filter(F.col("span").between(least, most))
            self.updates.add(new_events(found, known).repartition("span"), name, "updates")
        done = self.bars.parts()
        for missing, part in self.updates.parts().items():  # this load's, and that of one that stopped midway
            if missing not in done:
                self.bars.add(self._partial(self.updates.rows([part])), missing, "bars")

    def _partial(self, updates: DataFrame) -> DataFrame:
        edge = F.struct("publish_slot", "id", "price")
        start = (F.col("publish_slot") - F.col("publish_slot") % self.bar_slots).cast("decimal(20,0)")
        return updates.groupBy("span", "feed", start.alias("bar_start")).agg(
            F.min(edge).alias("first"), F.max(edge).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.count("*").alias("updates"))

    def read(self) -> DataFrame:
        """``feed, bar_start, open, high, low, close, updates`` of every bar with an update."""
        merged = self.bars.rows(self.bars.parts().values()).groupBy("feed", "bar_start").agg(
            F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max("last").alias("last"), F.sum("updates").alias("updates"))
        return merged.select("feed", "bar_start", F.col("first.price").alias("open"), "high", "low",
                             F.col("last.price").alias("close"), "updates")


def start_price_stream(spark: SparkSession, notices: DataFrame, entries: list[CatalogEntry], bars: PriceBars,
                       checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Adds the price updates of a stream of notices to ``bars``, by default until all that has landed is read."""
    checkpoint = checkpoint or f"{bars.root}/_checkpoint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        found = notice_events(batch, entries).filter(F.col("id").isNotNull() & (F.col("event_name") == PRICE_EVENT))
        events = first_per_key(found, ["id"], ["micros"], ["id", "micros", "program_id", "discriminator", "body"])
        bars.add(price_updates(events, entries), f"{stream_id(spark, checkpoint)}-{batch_id}")

    return (notices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or {"availableNow": True})).start())
