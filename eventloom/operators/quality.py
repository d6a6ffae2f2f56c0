"""Data-quality checks: identifiers that are not base58 keys or signatures, and re-decoding drift."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import base58
from ..shipping import ship_package
from .catalog import CatalogEntry
from .decode import decode_events

BASE58_TEXT = r"^[1-9A-HJ-NP-Za-km-z]*\z"
# Decoded byte length each kind of identifier must have.
EXPECTED_BYTES = {"program_id": 32, "signature": 64}


def invalid_identifiers(values: DataFrame) -> DataFrame:
    """Rows ``kind, value, reason`` for the distinct ``(kind, value)`` pairs that are invalid.

    The alphabet test is a JVM regex; only values that pass it reach the
    Arrow-batched length check, after deduplication.
    """
    ship_package(values.sparkSession)

    @F.pandas_udf(T.IntegerType())
    def base58_length(texts: pd.Series) -> pd.Series:
        return texts.map(lambda v: None if v is None else base58.decoded_length(v)).astype("Int32")

    distinct = values.filter(F.col("value").isNotNull()).distinct()
    expected = F.create_map(*[x for k, n in EXPECTED_BYTES.items() for x in (F.lit(k), F.lit(n))])
    alphabet_ok = F.col("value").rlike(BASE58_TEXT)
    checked = distinct.withColumn("bytes", F.when(alphabet_ok, base58_length("value")))
    reason = (F.when(~alphabet_ok, "bad_character")
              .when(~F.col("bytes").eqNullSafe(F.element_at(expected, F.col("kind"))), "bad_length"))
    return checked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "kind", "value", "reason")


def canonical_json(text: str | F.Column) -> F.Column:
    """JSON text with object keys sorted and spacing removed, for comparing parsed values."""
    col = F.col(text) if isinstance(text, str) else text
    return F.to_json(F.try_parse_json(col))


def redecode(events: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """Stored rows whose body, decoded again with ``entries``, gives other data or fallback state.

    ``events`` needs ``id, program_id, discriminator, body, data, decode_error, timestamp``.
    Rows whose ``(program_id, discriminator)`` is no longer in the catalog are
    reported with null data and a decode error saying so.
    """
    names = {(e.program_id, e.discriminator): (e.name, e.field_count) for e in entries}
    key = F.concat_ws(":", "program_id", "discriminator")
    name_map = F.create_map(*[x for (p, d), (n, _) in sorted(names.items()) for x in (F.lit(f"{p}:{d}"), F.lit(n))]) \
        if names else F.create_map().cast("map<string,string>")
    count_map = F.create_map(*[x for (p, d), (_, c) in sorted(names.items()) for x in (F.lit(f"{p}:{d}"), F.lit(c))]) \
        if names else F.create_map().cast("map<string,int>")
    old = events.select("id", "program_id", "discriminator", "body", "timestamp",
                        F.col("data").alias("old_data"), F.col("decode_error").alias("old_error"),
                        F.try_element_at(name_map, key).alias("name"),
                        F.try_element_at(count_map, key).cast("int").alias("field_count"))
    known = old.filter(F.col("name").isNotNull())
    gone = old.filter(F.col("name").isNull()).select(
        "id", F.lit(None).cast("string").alias("data"),
        F.lit("Event decoding error: no catalog entry for this program and discriminator").alias("decode_error"))
    again = decode_events(known, entries)
    changed = again.filter(
        (F.col("decode_error").isNull() != F.col("old_error").isNull())
        | ~F.coalesce(canonical_json("data") == canonical_json("old_data"), F.lit(False)))
    return changed.select("id", "data", "decode_error").unionByName(gone)
