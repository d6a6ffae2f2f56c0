"""Which program and error brought down each failed transaction, read from its log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.transactions import earliest_per_signature
from .emitters import CALL_ENDS, CALL_OPENS

CALL_FAILS = r"(?s)^Program [1-9A-HJ-NP-Za-km-z]+ failed: (.*)\z"
CAUSE = "struct<program_id:string,error:string,nested:boolean>"


def failure_cause(logs: Column) -> Column:
    """``struct<program_id, error, nested>`` of the failure that ended the transaction, or null.

    The last failed outermost call is to blame, unless the last call made inside it failed as well:
    then that one is, and so on inwards. A failure followed by another call was survived. ``nested``
    says that the cause lies in another call.

    The log is read once. Each open call remembers the cause of its latest inner call, as long as no
    further call follows.
    """
    def read(line):
        def part(pattern, group):
            return F.nullif(F.regexp_extract(line, pattern, group), F.lit(""))
        return F.struct(part(CALL_OPENS, 1).alias("opens"), part(CALL_OPENS, 2).cast("int").alias("depth"),
                        part(CALL_ENDS, 1).alias("ends"),
                        F.when(line.rlike(CALL_FAILS), F.regexp_extract(line, CALL_FAILS, 1)).alias("error"))

    none = F.lit(None).cast(CAUSE)
    steps = F.filter(F.transform(logs, read), lambda s: s["opens"].isNotNull() | s["ends"].isNotNull())
    start = F.struct(F.array().cast(f"array<struct<program_id:string,depth:int,inner:{CAUSE}>>").alias("calls"),
                     none.alias("cause"))

    def call(program_id, depth, inner):
        return F.struct(program_id.alias("program_id"), depth.alias("depth"), inner.alias("inner"))

    def step(state, s):
        calls = state["calls"]
        own = F.array_max(F.transform(F.filter(calls, lambda c: c["program_id"] == s["ends"]), lambda c: c["depth"]))
        ended = F.get(F.filter(calls, lambda c: c["depth"] == own), 0)
        level = F.coalesce(s["depth"], own)
        around = F.filter(calls, lambda c: c["depth"] < level)
        cause = F.when(s["error"].isNotNull(), F.coalesce(ended["inner"], F.struct(
            ended["program_id"].alias("program_id"), s["error"].alias("error"), (F.size(around) > 0).alias("nested"))))
        # Opening a call makes the caller forget earlier failures; ending one tells it how that went.
        told = F.transform(around, lambda c, i: call(
            c["program_id"], c["depth"], F.when(i == F.size(around) - 1, cause).otherwise(c["inner"])))
        opened = F.when(s["opens"].isNotNull(), F.array(call(s["opens"], s["depth"], none)))
        now = F.when(opened.isNotNull(), F.concat(told, opened)).otherwise(told)
        outermost = own.isNotNull() & s["error"].isNotNull() & (F.size(around) == 0)
        return (F.when(level.isNull(), state)  # the end of a call that is not open
                .otherwise(F.struct(now.alias("calls"), F.when(outermost, cause).otherwise(state["cause"]).alias("cause"))))

    return F.aggregate(steps, start, step, lambda state: state["cause"])


def failure_causes(txns: DataFrame) -> DataFrame:
    """Per program and error: the failed transactions they caused, how many of them from within another
    call, and the first and last slot.

    Transactions whose log names no cause share one row of nulls. Logs are reduced to their cause
    before copies of a transaction are compared, so they are never shuffled.
    """
    failed = txns.filter(F.col("err").isNotNull()).withColumn("cause", failure_cause(F.col("logs")))
    once = earliest_per_signature(failed, ["signature", "received_at", "slot", "cause"])
    return once.groupBy("cause.program_id", "cause.error").agg(
        F.count("*").alias("transactions"), F.count_if("cause.nested").alias("nested"),
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
