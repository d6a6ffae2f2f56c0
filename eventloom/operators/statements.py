"""Daily statements of accounts: amounts received and sent, and the running balance."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ..functions import base58
from ..functions.layouts import fixed_fields, fixed_length
from .catalog import CatalogEntry
from .decode import decode_udf, entries_filter

TRANSFER = "Transfer"
EXACT = "decimal(38,0)"


@F.arrow_udf(StringType())
def key_text(keys: pa.Array) -> pa.Array:
    """Base58 text of binary account keys."""
    return pa.array([None if k is None else base58.encode(k) for k in keys.to_pylist()], pa.string())


def _daily(transfers: DataFrame) -> DataFrame:
    """Sums per program, account and day; a busy account's transfers are summed before the shuffle."""
    zero = F.lit(0).cast(EXACT)
    sides = F.array(F.struct(F.col("to").alias("account"), F.col("amount").alias("received"), zero.alias("sent")),
                    F.struct(F.col("from").alias("account"), zero.alias("received"), F.col("amount").alias("sent")))
    rows = transfers.select("program_id", "event_date", F.explode(sides).alias("s")).filter(F.col("s.account").isNotNull())
    return rows.groupBy("program_id", F.col("s.account").alias("account"), "event_date").agg(
        F.sum("s.received").cast(EXACT).alias("received"), F.sum("s.sent").cast(EXACT).alias("sent"))


def account_statements(emitted: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """``program_id, account, event_date, received, sent, balance`` per day on which an account took part in
    a transfer of a program.

    ``emitted`` needs ``program_id, discriminator, body, event_date``, with the program that wrote each
    payload. Only that program's own event named Transfer with fields ``from``, ``to`` and ``amount`` counts,
    so one line is one transfer. Transfers of fixed layout are read without Python, and their keys become
    text only after they are summed up.
    """
    own = [e for e in entries if e.name == TRANSFER and {"from", "to", "amount"} <= {f.get("name") for f in e.fields}]
    fixed, others, read = [], [], None
    for e in own:
        size, columns = fixed_length(e.fields, e.types), {}
        if size is not None:
            columns = fixed_fields(F.col("body"), e.fields, e.types)
        if not {"from", "to", "amount"} <= set(columns):
            others.append(e)
            continue
        fixed.append(e)
        matches = (F.col("program_id") == e.program_id) & (F.col("discriminator") == e.discriminator) & (F.length("body") == size)
        values = F.struct(columns["from"].alias("from"), columns["to"].alias("to"), columns["amount"].cast(EXACT).alias("amount"))
        read = F.when(matches, values) if read is None else read.when(matches, values)
    days = []
    if fixed:
        found = emitted.filter(entries_filter(fixed)).select("program_id", "event_date", read.alias("t"))
        days.append(_daily(found.filter(F.col("t").isNotNull()).select("program_id", "event_date", "t.*"))
                    .withColumn("account", key_text("account")))
    if others or not fixed:
        data = decode_udf(others)("program_id", "discriminator", "body")["data"]
        found = emitted.filter(entries_filter(others)).select("program_id", "event_date", data.alias("data"))
        days.append(_daily(found.filter(F.col("data").isNotNull()).select(
            "program_id", "event_date", F.get_json_object("data", "$.from").alias("from"),
            F.get_json_object("data", "$.to").alias("to"), F.get_json_object("data", "$.amount").cast(EXACT).alias("amount"))))
    # An account has at most one row per day here.
    so_far = Window.partitionBy("program_id", "account").orderBy("event_date")
    return reduce(DataFrame.unionByName, days).withColumn(
        "balance", F.sum(F.col("received") - F.col("sent")).over(so_far).cast(EXACT))
