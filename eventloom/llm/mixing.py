"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish time is
the words its source has sent by then, divided by the source's target. Taking documents
by finish time until the budget is spent gives every source its share at any moment.
A source whose target exceeds its size is sent again, up to ``max_copies`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import shared_dir
from ..sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Queues are cut in this many slices by shuffle key, so a large source is summed by many tasks.
SLICES = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.0, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: ``source_size`` and ``target``, in the words of ``sizes (source, size)``.

    Weights repeat over the sources by code point, null last. No target exceeds
    ``max_copies`` times the source's size; what it would have had goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
               .withColumn("limit", F.col("source_size") * float(max_copies)))
    # Sources reach their limit in the order of limit per weight. Before each source, the level is what
    # is left for it and all later ones, per unit of weight; the first level under its own ratio holds for good.
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    level = ((total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("ratio", "level"))
                    ).over(everything)["level"]
    return (sources.withColumn("ratio", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("settled", settled)
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("settled") * F.col("weight"), F.col("limit"))
                            ).alias("target")))


def plan_mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.0, max_copies: int = MAX_COPIES,
             seed: int = 17) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, size, source_size, target, copies``.

    A null text has size 0. The order within a source depends on ``seed``, the id and the
    text alone, so reruns agree; equal rows may swap places.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_hash")).withColumn(
        "slice", F.pmod(F.shiftrightunsigned("key", 40), F.lit(SLICES))).checkpoint()

    targets = source_targets(rows, weights, share, max_copies)
    queue = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
              .withColumn("sent_before", F.coalesce(F.sum("in_slice").over(queue), F.lit(0))).alias("s"))
    within = (Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    places = slices.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "slice", "sent_before", "source_size", "target")
    queued = (rows.withColumn("sent", F.sum("size").over(within)).alias("r")
              .join(places.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
                    & (F.col("r.slice") == F.col("p.slice")))
              .select("doc_id", "text_hash", "key", "size", "source_size", "target",
                      (F.col("sent") + F.col("sent_before")).alias("sent")).checkpoint())

    copies = F.sequence(F.lit(0), F.lit(max_copies - 1))
    place = lambda copy: F.struct(
        F.coalesce(F.try_divide(F.col("sent") + copy * F.col("source_size"), F.col("target")), F.lit(0.0))
        .alias("finish"), copy.alias("copy"), "key", "doc_id", "text_hash")
    sent = queued.select("size", F.explode(F.transform(copies, place)).alias("place"))
    end = _first_over_budget(sent, (rows.agg(F.sum("size")).first()[0] or 0) * share)
    if end is None:
        taken = F.lit(max_copies)
    else:
        types = {f.name: f.dataType for f in sent.schema["place"].dataType}
        stop = F.struct(*[F.lit(v).cast(types[k]).alias(k) for k, v in end.asDict().items()])
        taken = F.size(F.filter(copies, lambda copy: place(copy) < stop))
    return queued.select("doc_id", "text_hash", "size", "source_size", "target", taken.alias("copies"))


def _first_over_budget(sent: DataFrame, budget: float):
    """The first ``place`` whose copy no longer fits when copies go out in order, or None.

    Sums over equal steps of finish time tell in which step the budget ends, so only
    that step's copies are put in order one by one.
    """
    sent = sent.withColumn("step", F.floor(F.col("place.finish") * SLICES))
    until = lambda order, value: F.sum(value).over(
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    last = (sent.groupBy("step").agg(F.sum("size").alias("in_step"))
            .withColumn("until", until("step", "in_step")).filter(F.col("until") > budget)
            .agg(F.min(F.struct("step", (F.col("until") - F.col("in_step")).alias("spent")))).first()[0])
    if last is None:
        return None
    return (sent.filter(F.col("step") == last["step"])
            .withColumn("until", until("place", "size") + last["spent"]).filter(F.col("until") > budget)
            .agg(F.min("place")).first()[0])


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: each row as often as the mix takes it, rows it doesn't take left out.

    All columns stay, whatever they are called; no rows give no rows."""
    plan = (plan_mix(docs, **options).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
            .filter("copies > 0").alias("m"))
    rows = docs.alias("d").join(plan, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
                                & (F.xxhash64("d.text") == F.col("m.text_hash")))
    return rows.select(F.explode(F.array_repeat(F.struct("d.*"), F.col("m.copies"))).alias("row")).select("row.*")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words the mix takes of every document, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
