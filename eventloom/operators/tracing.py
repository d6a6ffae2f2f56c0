"""Following funds: which accounts can money from one account have reached, and how soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BEFORE_ALL = -(1 << 63)


def busiest_sender(transfers: DataFrame) -> str | None:
    """The account that most ``transfers`` come from; of equals, the least in byte order."""
    first = transfers.groupBy("from").count().orderBy(F.desc("count"), "from").first()
    return first and first["from"]


def reachable_accounts(transfers: DataFrame, source: str) -> DataFrame:
    """``account, hops, first_slot`` of all accounts that a chain of ``transfers (from, to, slot)`` leads to.

    A chain starts at ``source``, and each transfer comes in a later slot than the one before.
    ``hops`` is the length of the shortest chain to the account and ``first_slot`` the earliest
    slot in which any chain ends there.

    Round n looks at chains of n transfers. It goes on only from accounts reached earlier than
    before, as whoever has the money sooner can pass it on in every way that was open later. So
    cycles end, and the rounds are as many as the longest chain that is earliest somewhere. A
    round joins the transfers with these accounts alone and keeps one row per account.
    """
    spark = transfers.sparkSession
    edges = transfers.filter(F.col("from") != F.col("to")).select("from", "to", "slot").distinct().checkpoint()
    reached = spark.createDataFrame([(source, 0, BEFORE_ALL, True)], "account string, hops int, first_slot long, sooner boolean")
    hops = 0
    while not reached.filter("sooner").isEmpty():
        hops += 1
        start = reached.filter("sooner").select(F.col("account").alias("from"), "first_slot")
        found = (edges.join(start, "from").filter("slot > first_slot")
                 .groupBy(F.col("to").alias("account")).agg(F.min("slot").alias("slot")))
        sooner = F.coalesce(F.col("slot") < F.col("first_slot"), F.col("slot").isNotNull())
        reached = reached.drop("sooner").join(found, "account", "full").select(
            "account", F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.least("slot", "first_slot").alias("first_slot"), sooner.alias("sooner")).checkpoint()
    return reached.filter(F.col("account") != source).select("account", "hops", "first_slot")
