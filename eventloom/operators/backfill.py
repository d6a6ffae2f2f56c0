"""Building blocks of the historical backfill: which programs, which signatures, which responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import SYSTEM_PROGRAM
from ..sources.transactions import earliest_per_signature

DEFAULT_LIMIT = 1000


def deployed_programs(registry: DataFrame, accounts: DataFrame) -> DataFrame:
    """``program_id, status``: deployed, skipped (owned by the System Program) or no_account."""
    acc = accounts.select(F.col("address").alias("program_id"), "owner")
    status = (F.when(F.col("owner").isNull(), "no_account")
              .when(F.col("owner") == SYSTEM_PROGRAM, "skipped").otherwise("deployed"))
    return registry.select("program_id").join(acc, "program_id", "left").select(
        "program_id", status.alias("status"))


# Buckets of the first ranking level: each takes the rows of every SPREAD-th partition.
SPREAD = 256


def latest_signatures(listing: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` latest listed signatures per program (slot descending, then signature).

    Repeated listings collapse first (a shuffle on program and signature, which
    spreads every program over all partitions). Ranking then runs in two exact
    levels: within (program, partition bucket), keeping ``limit`` rows each,
    then within the program over those survivors (at most ``SPREAD`` x
    ``limit`` rows). A program that lists a third of all rows is thus ranked by
    many tasks, and each level's rank filter also plans a partial
    ``WindowGroupLimit`` before its shuffle.
    """
    listed = listing.groupBy("program_id", "signature").agg(F.max("slot").alias("slot"))
    order = [F.desc("slot"), F.asc("signature")]
    spread = listed.withColumn("_bucket", F.spark_partition_id() % SPREAD)
    first = (spread.withColumn("_r", F.row_number().over(Window.partitionBy("program_id", "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= limit))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("program_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= limit).select("program_id", "signature", "slot", "rank")


def pending_signatures(listing: DataFrame, done: DataFrame) -> DataFrame:
    """Distinct listed signatures not in ``done``, each with the sorted programs that list it.

    The program list per signature is bounded by the number of registered programs.
    """
    listed = listing.select("program_id", "signature").distinct()
    todo = listed.join(done.select("signature").distinct(), "signature", "left_anti")
    return todo.groupBy("signature").agg(F.sort_array(F.collect_set("program_id")).alias("programs"))


def lookup_transactions(signatures: DataFrame, responses: DataFrame) -> DataFrame:
    """``signature, slot, block_time, err, received_at`` of the earliest-received response for each
    signature that has one; misses are skipped.

    Responses are restricted to the wanted signatures before they are deduplicated, so the work
    follows the selection, not the whole archive, and logs stay where they are.
    """
    cols = ["signature", "slot", "block_time", "err", "received_at"]
    wanted = responses.select(*cols).join(signatures.select("signature").distinct(), "signature", "left_semi")
    return earliest_per_signature(wanted, cols)


def backfill_omissions(events: DataFrame, programs: DataFrame, listing: DataFrame, confirmed: DataFrame,
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``events`` that a first backfill leaves out, with the first ``reason`` that applies.

    not_deployed: the program's account is missing or no program; not_listed: the program doesn't list the
    signature; beyond_limit: it lists ``limit`` later ones; not_confirmed: no response in ``confirmed``.
    ``programs`` has the status of each program. Bodies and logs aren't needed, so narrow rows are joined.
    """
    pairs = listing.groupBy("program_id", "signature").agg(F.lit(True).alias("listed"))
    latest = latest_signatures(listing, limit).select("program_id", "signature", F.lit(True).alias("selected"))
    known = pairs.join(latest, ["program_id", "signature"], "left")
    answered = confirmed.select("signature").distinct().withColumn("answered", F.lit(True))
    deployed = programs.filter(F.col("status") == "deployed").select("program_id", F.lit(True).alias("deployed"))
    judged = (events.join(F.broadcast(deployed), "program_id", "left").join(known, ["program_id", "signature"], "left")
              .join(answered, "signature", "left"))
    reason = (F.when(F.col("deployed").isNull(), "not_deployed").when(F.col("listed").isNull(), "not_listed")
              .when(F.col("selected").isNull(), "beyond_limit").when(F.col("answered").isNull(), "not_confirmed"))
    return judged.select(*events.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())
