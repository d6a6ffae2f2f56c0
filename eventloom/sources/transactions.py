"""Archived transaction responses: flattening, quarantine reasons, success and commitment filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strip_space

# Commitment levels in increasing order of finality.
COMMITMENT_LEVELS = ("processed", "confirmed", "finalized")
DEFAULT_COMMITMENT = "confirmed"


def read_transactions(archive: DataFrame) -> DataFrame:
    """One envelope row per archived response, repeats kept, with the first reason it is unusable.

    reject_reason: no_meta; then, for responses that did not fail: no_logs,
    not_json (encoding other than json), no_signature; else null. A failed
    response with meta stays usable; an empty log list is usable.
    """
    meta = F.col("meta")
    ok = meta["err"].isNull()
    sigs = F.col("transaction.signatures")
    is_json = F.coalesce(F.lower(F.col("transaction.encoding")) == "json", F.lit(False))
    reason = (F.when(meta.isNull(), "no_meta")
              .when(ok & meta["log_messages"].isNull(), "no_logs")
              .when(ok & ~is_json, "not_json")
              .when(ok & F.coalesce(F.size(sigs) == 0, F.lit(True)), "no_signature"))
    return archive.select(
        F.get(sigs, 0).alias("signature"),
        F.col("slot"), F.col("block_time"),
        meta["err"].alias("err"),
        meta["log_messages"].alias("logs"),
        F.col("transaction.account_keys").alias("account_keys"),
        F.col("commitment"), F.col("received_at"),
        reason.alias("reject_reason"),
    )


def usable(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("reject_reason").isNull())


def reject_counts(txns: DataFrame) -> DataFrame:
    """Per reason: responses (repeats count) and distinct non-null signatures."""
    return (txns.filter(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("signature").alias("signatures")))


def earliest_per_signature(txns: DataFrame, columns: list[str]) -> DataFrame:
    """The earliest-received response per signature.

    A map-side partial aggregate (min over a struct led by ``received_at``)
    collapses repeated copies before the shuffle, so a signature fetched many
    times never lands whole in one task; remaining ties resolve on the other
    columns, which keeps the choice deterministic.
    """
    rest = [c for c in columns if c not in ("signature", "received_at")]
    picked = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("r")
    return (txns.filter(F.col("signature").isNotNull())
            .groupBy("signature").agg(picked)
            .select("signature", *[F.col("r")[c].alias(c) for c in columns if c != "signature"]))


SUCCESS_COLUMNS = ["signature", "slot", "block_time", "logs", "account_keys", "commitment", "received_at"]


def successful_responses(txns: DataFrame) -> DataFrame:
    """Usable responses that did not fail, repeats kept."""
    return usable(txns).filter(F.col("err").isNull())


def successful_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable responses that did not fail, one per signature (earliest received, then lowest slot,
    then lowest block time, then the remaining columns).

    ``columns`` (a subset of the full list, kept in its order) narrows the rows
    carried through the deduplication; because the ordering starts with the
    same columns, the chosen response agrees with the full form on them.
    """
    cols = [c for c in SUCCESS_COLUMNS if columns is None or c in columns or c in ("signature", "received_at")]
    return earliest_per_signature(successful_responses(txns), cols).select(*cols)


def commitment_levels_from(level: str = DEFAULT_COMMITMENT) -> list[str]:
    """Levels at or above ``level``; raises on an unknown level name."""
    name = (level or "").strip().lower()
    if name not in COMMITMENT_LEVELS:
        raise ValueError(f"unknown commitment level: {level!r}")
    return list(COMMITMENT_LEVELS[COMMITMENT_LEVELS.index(name):])


def at_commitment(txns: DataFrame, level: str = DEFAULT_COMMITMENT) -> DataFrame:
    """Responses at or above a commitment level; null and unknown commitments are dropped."""
    keep = commitment_levels_from(level)
    return txns.filter(F.lower(strip_space(F.col("commitment"))).isin(keep))


# Schema of node ``getTransaction`` responses (JSON encoding) as landed one per line,
# with the landing process's own ``received_at`` and ``commitment``.
RPC_RESPONSE_SCHEMA = (
    "slot bigint, blockTime bigint, received_at timestamp, commitment string, "
    "meta struct<err string, fee bigint, logMessages array<string>>, "
    "transaction struct<signatures array<string>, message struct<accountKeys array<string>>>, "
    "encoding string")


def archive_from_rpc_json(spark, path: str) -> DataFrame:
    """Landed JSON-lines transaction responses in the archive's shape (``txn_archive`` columns).

    ``meta.err`` may be any JSON value in a response; it is kept as its JSON
    text. ``encoding`` defaults to json when the landing process did not record it.
    """
    raw = spark.read.schema(RPC_RESPONSE_SCHEMA).json(path)
    sigs = F.col("transaction.signatures")
    return raw.select(
        F.get(sigs, 0).alias("signature"), "slot", F.col("blockTime").alias("block_time"),
        F.get(F.col("transaction.message.accountKeys"), 0).alias("fee_payer"), "commitment", "received_at",
        F.when(F.col("meta").isNotNull(), F.struct(
            F.col("meta.err").alias("err"), F.col("meta.fee").alias("fee"),
            F.col("meta.logMessages").alias("log_messages"))).alias("meta"),
        F.struct(sigs.alias("signatures"), F.col("transaction.message.accountKeys").alias("account_keys"),
                 F.coalesce(F.col("encoding"), F.lit("json")).alias("encoding")).alias("transaction"))
