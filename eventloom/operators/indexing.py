"""The shared indexing transform: transactions to numbered, identified, decoded events.

It is stateless, so historical backfill and the live stream use it unchanged.
Matching and numbering happen inside each transaction's log array: the catalog
is a literal ``discriminator -> [entries sorted by program id]`` map, every log
line becomes the array of its catalog matches, and one ``posexplode`` over the
flattened array yields each event with its 0-based ``event_index``. No join
and no shuffle is needed, the numbering cannot depend on partitioning, and a
transaction delivered twice is numbered the same both times.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (body_of, decoded_payload, discriminator_hex, event_id, event_time,
                                 payload_text, utc_date)
from ..sources.transactions import earliest_per_signature, successful_responses
from .catalog import CatalogEntry
from .decode import decode_events

MATCH_TYPE = T.StructType([
    T.StructField("program_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("field_count", T.IntegerType()),
])

# Columns of the stored event table: the six record columns first.
EVENT_COLUMNS = ["id", "slot", "signature", "event_name", "data", "timestamp", "program_id",
                 "discriminator", "log_index", "event_index", "body", "decode_error", "event_date"]


def catalog_map(entries: list[CatalogEntry]) -> Column:
    """Literal map from discriminator to its catalog entries, each list sorted by program id (bytes)."""
    by_disc: dict[str, list[CatalogEntry]] = defaultdict(list)
    for e in entries:
        by_disc[e.discriminator].append(e)
    map_type = T.MapType(T.StringType(), T.ArrayType(MATCH_TYPE))
    if not by_disc:
        return F.lit(None).cast(map_type)
    parts = []
    for disc in sorted(by_disc):
        group = sorted(by_disc[disc], key=lambda e: e.program_id.encode("utf-8"))
        parts += [F.lit(disc), F.array(*[
            F.struct(F.lit(e.program_id).alias("program_id"), F.lit(e.name).alias("name"),
                     F.lit(e.event_name).alias("event_name"),
                     F.lit(e.field_count).cast("int").alias("field_count"))
            for e in group])]
    return F.create_map(*parts).cast(map_type)


PAYLOADS = "array<struct<log_index:int,payload:binary>>"


def known_payloads(logs: Column, entries: list[CatalogEntry]) -> Column:
    """Array of ``struct<log_index, payload>``: the payload lines whose discriminator the catalog has, in log order."""
    known = F.array(*[F.lit(d) for d in sorted({e.discriminator for e in entries})]).cast("array<string>")
    # Lambdas get no common-subexpression elimination, so the trimmed payload text is
    # bound once per line (as an array element) before it is checked and decoded.
    texts = F.transform(F.coalesce(logs, F.array().cast("array<string>")), payload_text)
    return F.filter(
        F.transform(texts, lambda text, i: F.struct(i.alias("log_index"), decoded_payload(text).alias("payload"))),
        lambda p: (F.length(p["payload"]) >= 8) & F.array_contains(known, discriminator_hex(p["payload"]))).cast(PAYLOADS)


def payload_matches(payloads: Column, entries: list[CatalogEntry], keep: tuple[str, ...] = ()) -> Column:
    """Array of ``struct<log_index, discriminator, body, program_id, name, event_name, field_count>``,
    one element per (payload, catalog entry with its discriminator), in log order then program order.

    ``keep`` names further fields of the payloads that their matches carry along.
    """
    cmap = catalog_map(entries)
    none = F.array().cast(T.ArrayType(MATCH_TYPE))

    def expand(p):
        disc = discriminator_hex(p["payload"])
        hits = F.coalesce(F.try_element_at(cmap, disc), none)
        return F.transform(hits, lambda m: F.struct(
            p["log_index"].alias("log_index"), disc.alias("discriminator"),
            body_of(p["payload"]).alias("body"),
            m["program_id"].alias("program_id"), m["name"].alias("name"),
            m["event_name"].alias("event_name"), m["field_count"].alias("field_count"),
            *[p[k].alias(k) for k in keep]))

    return F.flatten(F.transform(payloads, expand))


def line_matches(logs: Column, entries: list[CatalogEntry]) -> Column:
    """The catalog matches of a whole log (see ``payload_matches``)."""
    return payload_matches(known_payloads(logs, entries), entries)


def payload_transactions(txns: DataFrame, entries: list[CatalogEntry], extra: tuple[str, ...] = ()) -> DataFrame:
    """Successful transactions with ``payloads`` in place of their logs, one per signature.

    Logs are searched before the copies of a transaction are compared, so only payloads are
    shuffled, not whole logs. A copy without payloads still counts, as the earliest one stands.
    """
    columns = ["signature", "slot", "block_time", "received_at", "payloads", *extra]
    found = successful_responses(txns).withColumn("payloads", known_payloads(F.col("logs"), entries))
    return earliest_per_signature(found, columns)


def matched_events(txns: DataFrame, entries: list[CatalogEntry], carry: list[str]) -> DataFrame:
    """One row per (payload line, matching catalog entry) with its ``event_index``.

    ``txns`` needs ``signature`` and ``payloads`` or ``logs``; ``carry`` columns are kept.
    """
    matches = (payload_matches(F.col("payloads"), entries) if "payloads" in txns.columns
               else line_matches(F.col("logs"), entries))
    exploded = txns.select(*carry, F.posexplode(matches).alias("event_index", "m"))
    return exploded.select(
        *carry,
        F.col("m.log_index").cast("int").alias("log_index"),
        F.col("m.program_id").alias("program_id"),
        F.col("m.name").alias("name"),
        F.col("m.event_name").alias("event_name"),
        F.col("m.field_count").alias("field_count"),
        F.col("m.discriminator").alias("discriminator"),
        F.col("m.body").alias("body"),
        F.col("event_index").cast("int").alias("event_index"),
    )


def with_event_time(txns: DataFrame) -> DataFrame:
    """``slot`` (0 when missing), ``timestamp`` (block time, else arrival) and its UTC ``event_date``."""
    ts = event_time(F.col("block_time"), F.col("received_at"))
    return (txns.withColumn("slot", F.coalesce(F.col("slot"), F.lit(0).cast("bigint")))
            .withColumn("timestamp", ts)
            .withColumn("event_date", utc_date(F.col("timestamp"))))


def with_event_id(events: DataFrame) -> DataFrame:
    return events.withColumn("id", event_id(F.col("signature"), F.col("event_index"), F.col("event_name")))


# Columns of an identified but not yet decoded event row.
MATCH_COLUMNS = ["id", "slot", "signature", "event_name", "timestamp", "program_id", "name", "field_count",
                 "discriminator", "log_index", "event_index", "body", "event_date"]


def identified_events(txns: DataFrame, entries: list[CatalogEntry], extra: tuple[str, ...] = ()) -> DataFrame:
    """Numbered, identified event rows (``MATCH_COLUMNS`` plus ``extra``) before decoding.

    ``txns`` carries ``signature, slot, block_time, received_at`` and ``payloads`` or ``logs``; ids are
    unique when signatures are. Everything here is JVM-side; queries that need
    no decoded ``data`` stop at this step, and selective queries filter here,
    before the decoder.
    """
    timed = with_event_time(txns)
    events = matched_events(timed, entries, ["signature", "slot", "timestamp", "event_date", *extra])
    return with_event_id(events).select(*MATCH_COLUMNS, *extra)


def decode_identified(events: DataFrame, entries: list[CatalogEntry], extra: tuple[str, ...] = ()) -> DataFrame:
    """``EVENT_COLUMNS`` (plus ``extra``) of identified rows, with decoded ``data`` and ``decode_error``."""
    return decode_events(events, entries).select(*EVENT_COLUMNS, *extra)


def index_transactions(txns: DataFrame, entries: list[CatalogEntry], extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded event rows (``EVENT_COLUMNS`` plus ``extra``) of transactions."""
    return decode_identified(identified_events(txns, entries, extra), entries, extra)
