"""Queries over archived transactions: envelopes, rejects, payload stages and the event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import payloads as pl
from ..operators.indexing import matched_events, with_event_id as add_event_id, with_event_time as timed
from ..session import run_dir
from ..sinks.files import write_quarantine
from ..sources import transactions as tx
from .inputs import Inputs
from .maintenance import index_archive
from .schemas import REGISTRY_CTE


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived response flattened to an envelope row, with the first reason it is unusable."""
    return Inputs(spark, data_dir).txns


def reject_malformed(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes unusable responses to a quarantine table and counts them per reason."""
    inp = Inputs(spark, data_dir)
    target = quarantine_dir or run_dir(spark, "quarantine")
    write_quarantine(inp.txns.filter(F.col("reject_reason").isNotNull()), target)
    return tx.reject_counts(spark.read.schema(inp.txns.schema).parquet(target))


def successful_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable responses that did not fail, one per signature (earliest received)."""
    return Inputs(spark, data_dir).successful


def at_commitment(spark: SparkSession, data_dir: str, level: str = tx.DEFAULT_COMMITMENT) -> DataFrame:
    """Responses at or above a commitment level (default confirmed)."""
    levels = tx.commitment_levels_from(level)
    txns = Inputs(spark, data_dir).txns
    return tx.at_commitment(txns, levels[0]).select(
        "signature", "slot", "commitment", "received_at", "reject_reason")


def mentioning_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registered programs each usable transaction (failed included) mentions."""
    inp = Inputs(spark, data_dir)
    ids = F.array(*[F.lit(i) for i in inp.registry_ids]).cast("array<string>")
    rows = inp.usable.filter(F.col("signature").isNotNull()).select(
        "signature", "slot", F.explode(F.array_intersect("account_keys", ids)).alias("program_id"))
    return rows.groupBy("program_id", "signature").agg(F.min("slot").alias("slot"))


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload lines of successful transactions decoded from base64."""
    return pl.extract_payloads(Inputs(spark, data_dir).successful)


def split_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads split into discriminator and body; shorter than 8 bytes dropped."""
    return pl.split_payloads(pl.extract_payloads(Inputs(spark, data_dir).successful))


def _split(inp: Inputs) -> DataFrame:
    return pl.split_payloads(pl.extract_payloads(inp.successful))


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads joined to the definitions of the programs that list them; unmatched pairs flagged."""
    inp = Inputs(spark, data_dir)
    return pl.match_catalog(_split(inp), inp.listing, inp.checked_catalog())


def match_any_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload against every registered program's definitions."""
    inp = Inputs(spark, data_dir)
    return pl.match_any_program(_split(inp), inp.checked_catalog())


def with_event_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched event's 0-based position in its transaction across programs and names."""
    inp = Inputs(spark, data_dir)
    return matched_events(inp.successful, inp.entries, ["signature"]).select(
        "signature", "log_index", "program_id", "event_index")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful transaction's slot, event time and UTC date."""
    txns = tx.successful_transactions(Inputs(spark, data_dir).txns, ["slot", "block_time"])
    return timed(txns).select("signature", "slot", "timestamp", "event_date")


def with_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched event's deterministic id."""
    inp = Inputs(spark, data_dir)
    ev = add_event_id(matched_events(inp.successful, inp.entries, ["signature"]))
    return ev.select("id", "signature", "log_index", "program_id", "event_index", "event_name")


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched event's body decoded to JSON, failures as fallback objects."""
    return Inputs(spark, data_dir).archive_events.select("signature", "log_index", "program_id", "data",
                                                         "decode_error")


def with_decode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched events whose body did not decode, with their fallback objects."""
    return decode_events(spark, data_dir).filter(F.col("decode_error").isNotNull())


def index_events(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The whole indexing job over the archive: one decoded, identified row per event id.

    Writes the event table and the table of dropped responses and payloads into
    ``store`` (a fresh folder by default) and returns the rows it stored.
    """
    return index_archive(Inputs(spark, data_dir), store or run_dir(spark, "index"))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped response, payload line and payload, with its stage and reason."""
    inp = Inputs(spark, data_dir)
    rows = pl.response_rejects(inp.txns).unionByName(pl.payload_rejects(inp.successful, inp.checked_catalog()))
    return rows.dropDuplicates(["signature", "log_index", "reason"])


def unknown_discriminators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload discriminators of successful transactions that no current schema declares."""
    inp = Inputs(spark, data_dir)
    return pl.unknown_discriminators(inp.successful, inp.checked_catalog())


# Reference SQL (DuckDB, tables as views named like the input tables).

# Envelope rows with their reject reason, as `rt`.
ENVELOPE_CTE = """
rt AS (
  SELECT transaction.signatures[1] AS signature, slot, block_time, meta.err AS err,
         meta.log_messages AS logs, transaction.account_keys AS account_keys, commitment, received_at,
         CASE WHEN meta IS NULL THEN 'no_meta'
              WHEN meta.err IS NULL AND meta.log_messages IS NULL THEN 'no_logs'
              WHEN meta.err IS NULL AND NOT coalesce(lower(transaction.encoding) = 'json', false) THEN 'not_json'
              WHEN meta.err IS NULL AND coalesce(len(transaction.signatures) = 0, true) THEN 'no_signature'
         END AS reject_reason
  FROM txn_archive)"""

READ_TRANSACTIONS_SQL = "WITH " + ENVELOPE_CTE + """
SELECT * FROM rt"""

REJECT_MALFORMED_SQL = "WITH " + ENVELOPE_CTE + """
SELECT reject_reason, count(*) AS responses, count(DISTINCT signature) AS signatures
FROM rt WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

SUCCESSFUL_TRANSACTIONS_SQL = "WITH " + ENVELOPE_CTE + """
SELECT signature, slot, block_time, logs, account_keys, commitment, received_at
FROM rt WHERE reject_reason IS NULL AND err IS NULL AND signature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY signature ORDER BY received_at, slot, block_time) = 1"""

AT_COMMITMENT_SQL = "WITH " + ENVELOPE_CTE + """
SELECT signature, slot, commitment, received_at, reject_reason
FROM rt WHERE lower(regexp_replace(commitment, '^\\s+|\\s+$', '', 'g')) IN ('confirmed', 'finalized')"""

MENTIONING_PROGRAMS_SQL = "WITH " + ENVELOPE_CTE + "," + REGISTRY_CTE + """,
keys AS (SELECT signature, slot, unnest(account_keys) AS program_id
         FROM rt WHERE reject_reason IS NULL AND signature IS NOT NULL)
SELECT k.program_id, k.signature, min(k.slot) AS slot
FROM keys k JOIN registry r ON k.program_id = r.program_id
GROUP BY k.program_id, k.signature"""
