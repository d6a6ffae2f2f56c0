"""Payload lines as rows: extraction, splitting, catalog matching and rejects.

These are the step-by-step, row-per-line forms of what the shared indexing
transform does inside each transaction's log array. Catalog sides are
broadcast: the catalog is configuration-sized and its size is checked when
it is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (LOOSE_DATA_PREFIX, body_of, discriminator_hex, payload_bytes)


def log_lines(txns: DataFrame) -> DataFrame:
    """``signature, log_index, line`` for every log line."""
    return txns.select("signature", F.posexplode("logs").alias("log_index", "line")).withColumn(
        "log_index", F.col("log_index").cast("int"))


def extract_payloads(txns: DataFrame) -> DataFrame:
    """``signature, log_index, payload`` for lines ``Program data: <strict base64>``."""
    lines = log_lines(txns).withColumn("payload", payload_bytes(F.col("line")))
    return lines.filter(F.col("payload").isNotNull()).select("signature", "log_index", "payload")


def split_payloads(payloads: DataFrame) -> DataFrame:
    """``signature, log_index, discriminator, body`` for payloads of at least 8 bytes."""
    return payloads.filter(F.length("payload") >= 8).select(
        "signature", "log_index",
        discriminator_hex(F.col("payload")).alias("discriminator"),
        body_of(F.col("payload")).alias("body"))


def match_any_program(split: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every payload against every catalog entry with its discriminator (fan-out across programs)."""
    defs = catalog.select("discriminator", "program_id", "event_name")
    return split.join(F.broadcast(defs), "discriminator").select(
        "signature", "log_index", "program_id", "event_name", "discriminator")


def match_catalog(split: DataFrame, listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Payloads paired with each program listing their signature; ``matched`` when that program
    defines the discriminator."""
    listed = listing.select("program_id", "signature").distinct()
    defs = catalog.select("program_id", "discriminator", "event_name")
    pairs = split.select("signature", "log_index", "discriminator").join(listed, "signature")
    return (pairs.join(F.broadcast(defs), ["program_id", "discriminator"], "left")
            .select("signature", "log_index", "program_id", "event_name",
                    F.col("event_name").isNotNull().alias("matched")))


def payload_rejects(txns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dropped payload lines of successful transactions: ``signature, log_index, stage, reason``.

    stage line, reason bad_base64: a line starting ``Program data:`` that is not
    a valid payload line. stage payload: too_short (under 8 bytes) or
    unknown_discriminator (no catalog entry has it).
    """
    lines = (log_lines(txns).filter(F.col("line").startswith(LOOSE_DATA_PREFIX))
             .withColumn("payload", payload_bytes(F.col("line"))))
    known = catalog.select("discriminator").distinct().withColumn("known", F.lit(True))
    lines = lines.withColumn("discriminator",
                             F.when(F.length("payload") >= 8, discriminator_hex(F.col("payload"))))
    lines = lines.join(F.broadcast(known), "discriminator", "left")
    reason = (F.when(F.col("payload").isNull(), "bad_base64")
              .when(F.length("payload") < 8, "too_short")
              .when(F.col("known").isNull(), "unknown_discriminator"))
    stage = F.when(F.col("payload").isNull(), "line").otherwise("payload")
    return (lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("signature", "log_index", stage.alias("stage"), "reason"))


def response_rejects(txns: DataFrame) -> DataFrame:
    """Unusable responses as rejects with a null ``log_index``."""
    return txns.filter(F.col("reject_reason").isNotNull()).select(
        "signature", F.lit(None).cast("int").alias("log_index"),
        F.lit("response").alias("stage"), F.col("reject_reason").alias("reason"))


def unknown_discriminators(txns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per discriminator that no catalog entry has: payloads, distinct transactions and slot range.

    ``txns`` needs ``signature, slot, logs``. The catalog side is broadcast; the
    per-discriminator counts are partial aggregates (the distinct count runs as a
    two-level aggregate keyed by signature), so one dominant unknown event does
    not gather in one task.
    """
    lines = txns.select("signature", "slot", F.posexplode("logs").alias("log_index", "line"))
    payload = payload_bytes(F.col("line"))
    found = (lines.select("signature", "slot", payload.alias("payload"))
             .filter(F.length("payload") >= 8)
             .select("signature", "slot", discriminator_hex(F.col("payload")).alias("discriminator")))
    known = catalog.select("discriminator").distinct()
    unknown = found.join(F.broadcast(known), "discriminator", "left_anti")
    return unknown.groupBy("discriminator").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_distinct("signature").alias("transactions"),
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
