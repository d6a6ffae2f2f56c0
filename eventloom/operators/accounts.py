"""The account history index: every account key inside any event, with the events that name it.

The index is Parquet partitioned by a hash of the account, and sorted by account and slot
inside. A lookup computes its account's partition, so it reads only that, and of it only the
row groups that may hold the account. An account that very many events name fills many files
of its partition, each a range of slots.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import borsh
from ..functions.keys import holds_keys, key_finder
from .catalog import CatalogEntry
from .decode import entries_filter

BUCKETS = 256
NAMED = "array<struct<account string, path string>>"
INDEX_COLUMNS = ["account", "id", "path", "event_name", "slot", "timestamp"]


def named_accounts(events: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """``INDEX_COLUMNS``: one row per account, event and path, from undecoded event rows.

    Events that do not decode name nobody. Only bodies whose schema has a key are decoded.
    """
    entries = [e for e in entries if holds_keys(e.fields, e.types)]
    spec = [(e.program_id, e.discriminator, e.fields, e.types) for e in entries]

    @F.arrow_udf(NAMED)
    def find(program_id: pa.Array, discriminator: pa.Array, body: pa.Array) -> pa.Array:
        finders = {(p, d): (borsh.compile_event(fields, types), key_finder(fields, types)) for p, d, fields, types in spec}
        found = []
        for program, kind, raw in zip(program_id.to_pylist(), discriminator.to_pylist(), body.to_pylist()):
            decode, keys = finders[program, kind]
            try:
                found.append([{"account": a, "path": p} for a, p in sorted(keys(decode(raw)))])
            except borsh.DecodeError:
                found.append(None)
        return pa.array(found, pa.list_(pa.struct([("account", pa.string()), ("path", pa.string())])))

    rows = events.filter(entries_filter(entries) & F.col("body").isNotNull())
    return (rows.select("id", "event_name", "slot", "timestamp",
                        F.explode(find("program_id", "discriminator", "body")).alias("named"))
            .select(F.col("named.account").alias("account"), "id", F.col("named.path").alias("path"),
                    "event_name", "slot", "timestamp"))


def bucket_of(account: Column) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(BUCKETS)).cast("int")


def write_account_index(named: DataFrame, target: str) -> None:
    """Adds rows of ``INDEX_COLUMNS`` to the index at ``target``."""
    rows = named.withColumn("bucket", bucket_of(F.col("account")))
    order = "bucket", "account", "slot"
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("append").option("parquet.bloom.filter.enabled#account", "true").partitionBy("bucket").parquet(target))


def account_history(spark: SparkSession, index: str, account: str) -> DataFrame:
    """All events that name ``account``, by slot, from its own partition of the index."""
    bucket = spark.range(1).select(bucket_of(F.lit(account))).first()[0]
    return (spark.read.parquet(index).filter((F.col("bucket") == bucket) & (F.col("account") == account))
            .select(*INDEX_COLUMNS).orderBy("slot", "id", "path"))
