"""The historical backfill job and its step queries.

``run_backfill`` keeps its state in one store folder: ``events`` (the event
table), ``processed`` (signatures already read, failed ones included),
``rejects`` (registered programs without an account) and ``summaries`` (one
folder per run). Events
are appended before signatures are recorded as processed, so a job that dies
between the two leaves those signatures pending and the rerun's
insert-if-absent adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backfill as bf
from ..operators.indexing import payload_transactions
from ..session import run_dir
from ..sinks import files
from ..sinks.table import EventTable, add_archive_events
from ..sources import transactions as tx
from .archive import ENVELOPE_CTE
from .inputs import Inputs
from .schemas import REGISTRY_CTE

BACKFILL_COLUMNS = ["id", "slot", "signature", "event_name", "data", "timestamp", "program_id",
                    "event_index", "decode_error", "event_date"]


def deployed_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every registered program: deployed, skipped or no_account."""
    inp = Inputs(spark, data_dir)
    return bf.deployed_programs(inp.registry, inp.table("program_accounts"))


def latest_signatures(spark: SparkSession, data_dir: str, limit: int = bf.DEFAULT_LIMIT) -> DataFrame:
    """The latest ``limit`` listed signatures per program."""
    return bf.latest_signatures(Inputs(spark, data_dir).listing, limit)


def pending_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed signatures without a usable archived response yet, with the programs listing them."""
    inp = Inputs(spark, data_dir)
    return bf.pending_signatures(inp.listing, inp.usable.filter(F.col("signature").isNotNull()))


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived response for each listed signature; misses skipped."""
    inp = Inputs(spark, data_dir)
    return bf.lookup_transactions(inp.listing, inp.usable).select("signature", "slot", "err", "received_at")


def backfill_omissions(spark: SparkSession, data_dir: str, limit: int = bf.DEFAULT_LIMIT,
                       commitment: str = tx.DEFAULT_COMMITMENT) -> DataFrame:
    """Archived events that a first backfill with these limits doesn't store, and why."""
    inp = Inputs(spark, data_dir)
    events = inp.archive_matches.select("id", "signature", "program_id", "event_name", "slot")
    return bf.backfill_omissions(events, bf.deployed_programs(inp.registry, inp.table("program_accounts")),
                                 inp.listing, tx.at_commitment(inp.usable, commitment), limit)


def run_backfill(inp: Inputs, store: str, limit: int = bf.DEFAULT_LIMIT,
                 commitment: str = tx.DEFAULT_COMMITMENT, summary_path: str | None = None,
                 table: EventTable | None = None) -> DataFrame:
    """One backfill run into ``store``; returns the event rows it added.

    Events go to ``table`` if given, which live indexing may fill too, else to a plain table of the store.

    The run's summary goes to ``summary_path``, by default a new folder under
    ``store/summaries``, so earlier runs' summaries are kept.
    """
    spark = inp.spark
    levels = tx.commitment_levels_from(commitment)
    status = bf.deployed_programs(inp.registry, inp.table("program_accounts")).checkpoint(eager=True)
    (status.filter(F.col("status") == "no_account")
     .select("program_id", F.lit("program").alias("stage"), F.col("status").alias("reason"))
     .write.mode("append").parquet(f"{store}/rejects"))
    deployed = status.filter(F.col("status") == "deployed").select("program_id")

    listing = inp.listing.join(F.broadcast(deployed), "program_id", "left_semi")
    selected = bf.latest_signatures(listing, limit).checkpoint(eager=True)

    done = files.read_stored(spark, f"{store}/processed")
    # Processed per program: a signature that another program lists later still yields that program's events.
    todo = selected.select("program_id", "signature")
    if done is not None:
        todo = todo.join(done.select("program_id", "signature"), ["program_id", "signature"], "left_anti")
    todo = todo.checkpoint(eager=True)
    responses = tx.at_commitment(inp.usable, levels[0])
    found = bf.lookup_transactions(todo, responses).checkpoint(eager=True)

    # The index's own rows for these transactions: all of their responses, restricted before the
    # per-signature choice, so the work follows the selection and the rows equal the index's.
    read = payload_transactions(inp.txns, inp.entries).join(found.select("signature"), "signature", "left_semi")
    events = inp.index(read)
    events = events.join(todo, ["program_id", "signature"], "left_semi")
    added = (add_archive_events(table, events) if table
             else files.write_events(spark, events, f"{store}/events", unique_ids=True))

    processed = todo.join(found.select("signature", "err", "received_at"), "signature")
    processed.select("program_id", "signature", F.col("err").isNotNull().alias("failed"), "received_at") \
        .write.mode("append").parquet(f"{store}/processed")
    summary = backfill_summary_of(deployed, selected, processed, added)
    summary.write.parquet(summary_path or f"{store}/summaries/{uuid.uuid4().hex}")
    return added


def backfill_summary_of(deployed: DataFrame, selected: DataFrame, hit: DataFrame,
                        added: DataFrame) -> DataFrame:
    """Per deployed program and overall: listed, processed, events and transactions with events."""
    per_listed = selected.groupBy("program_id").agg(F.count(F.lit(1)).alias("listed"))
    per_hit = hit.groupBy("program_id").agg(F.count_distinct("signature").alias("processed"))
    per_ev = added.groupBy("program_id").agg(F.count(F.lit(1)).alias("events"),
                                             F.count_distinct("signature").alias("transactions_with_events"))
    progs = (deployed.join(per_listed, "program_id", "left").join(per_hit, "program_id", "left")
             .join(per_ev, "program_id", "left"))
    overall = (selected.agg(F.count_distinct("signature").alias("listed"))
               .crossJoin(hit.agg(F.count_distinct("signature").alias("processed")))
               .crossJoin(added.agg(F.count(F.lit(1)).alias("events"),
                                    F.count_distinct("signature").alias("transactions_with_events")))
               .select(F.lit(None).cast("string").alias("program_id"), "listed", "processed", "events",
                       "transactions_with_events"))
    cols = ["listed", "processed", "events", "transactions_with_events"]
    progs = progs.select("program_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return progs.unionByName(overall.select("program_id", *[F.col(c).cast("bigint") for c in cols]))


def backfill(spark: SparkSession, data_dir: str, store: str | None = None,
             limit: int = bf.DEFAULT_LIMIT) -> DataFrame:
    """Runs the backfill into ``store`` (a fresh folder by default); returns the rows it added."""
    inp = Inputs(spark, data_dir)
    return run_backfill(inp, store or run_dir(spark, "backfill"), limit).select(*BACKFILL_COLUMNS)


def backfill_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Summary of one backfill run (on empty storage unless ``store`` already holds a run)."""
    target = store or run_dir(spark, "backfill")
    path = f"{target}/summaries/{uuid.uuid4().hex}"
    run_backfill(Inputs(spark, data_dir), target, summary_path=path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views named like the input tables).

DEPLOYED_PROGRAMS_SQL = "WITH " + REGISTRY_CTE + """
SELECT r.program_id,
       CASE WHEN a.owner IS NULL THEN 'no_account'
            WHEN a.owner = '11111111111111111111111111111111' THEN 'skipped' ELSE 'deployed' END AS status
FROM registry r LEFT JOIN program_accounts a ON r.program_id = a.address"""

LATEST_SIGNATURES_SQL = """
WITH listed AS (SELECT program_id, signature, max(slot) AS slot FROM sig_listing GROUP BY program_id, signature)
SELECT program_id, signature, slot, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY slot DESC, signature ASC) AS rank FROM listed)
WHERE rank <= 1000"""

PENDING_SIGNATURES_SQL = "WITH " + ENVELOPE_CTE + """,
done AS (SELECT DISTINCT signature FROM rt WHERE reject_reason IS NULL AND signature IS NOT NULL)
SELECT signature, list_sort(list(DISTINCT program_id)) AS programs
FROM sig_listing l WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.signature = l.signature)
GROUP BY signature"""

LOOKUP_TRANSACTIONS_SQL = "WITH " + ENVELOPE_CTE + """
SELECT signature, slot, err, received_at FROM rt
WHERE reject_reason IS NULL AND signature IN (SELECT signature FROM sig_listing)
QUALIFY row_number() OVER (PARTITION BY signature ORDER BY received_at, slot, block_time, err NULLS FIRST) = 1"""
