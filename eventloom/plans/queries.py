"""Read-side queries over stored events: lookups, payload filters, typed views and rollups.

They take the archive's event rows, which is what the event table holds after
a backfill; ``events`` may be passed instead to query a stored table.
"""

from __future__ import annotations

import re
from decimal import ROUND_FLOOR, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import decode as dec
from ..operators.accounts import INDEX_COLUMNS, named_accounts, write_account_index
from ..operators.indexing import identified_events, payload_transactions
from ..operators.store import events_exist as exist, first_event_per_signature as first_per_sig
from ..operators.tracing import busiest_sender, reachable_accounts
from ..sinks import files
from ..sinks.typed import write_typed_tables
from ..session import run_dir
from .inputs import Inputs

RECORD_COLUMNS = ["id", "slot", "signature", "event_name", "data", "timestamp"]
# Default parameters of the registered lookups.
DEFAULT_SLOT_RANGE = (251_300_000, 251_515_999)  # the first UTC day of slots from 2026-03-02
DEFAULT_EVENT_NAME = "pay_Transfer"
DEFAULT_PROGRAM = "8h9ZgSWaXXZmbMLkHnX73thbMfrbFFWphUAc4GddFfDf"
DEFAULT_SENDER = "8vbrE7T2L3fKtA9e1CcnkTaBno9JcMvbPVjGRvmxzbqy"
DEFAULT_MEMO_TERM = "refund"
OPERATORS = ("=", ">", ">=", "<", "<=")


def _events(spark, data_dir, events, where=None):
    """Decoded events (``events`` when given), restricted by ``where`` on undecoded columns,
    which is applied before the decoder runs."""
    if events is not None:
        return events if where is None else events.filter(where)
    inp = Inputs(spark, data_dir)
    return inp.archive_events if where is None else inp.archive_events_where(where)


def _matches(spark, data_dir, events):
    """Event rows without decoding (``events`` when given), for queries that do not read ``data``."""
    return events if events is not None else Inputs(spark, data_dir).archive_matches


def _with_top_field(entries, field: str):
    """Catalog entries that declare a top-level field ``field``: only their rows can match a payload
    filter on it."""
    return [e for e in entries if any(isinstance(f, dict) and f.get("name") == field for f in e.fields)]


def events_by_slot_range(spark: SparkSession, data_dir: str, start: int = DEFAULT_SLOT_RANGE[0],
                         end: int = DEFAULT_SLOT_RANGE[1], events: DataFrame | None = None) -> DataFrame:
    """Events with ``start <= slot <= end``, slot ascending."""
    ev = _events(spark, data_dir, events, F.col("slot").between(start, end))
    return ev.select(*RECORD_COLUMNS).orderBy("slot", "signature", "id")


def events_by_name(spark: SparkSession, data_dir: str, event_name: str = DEFAULT_EVENT_NAME,
                   events: DataFrame | None = None) -> DataFrame:
    """Events with exactly this prefixed name, newest slot first."""
    ev = _events(spark, data_dir, events, F.col("event_name") == F.lit(event_name))
    return ev.select(*RECORD_COLUMNS).orderBy(F.desc("slot"), "signature", "id")


def recent_events(spark: SparkSession, data_dir: str, n: int = 100, events: DataFrame | None = None) -> DataFrame:
    """The ``n`` newest events by timestamp (a top-k: Spark keeps n rows per task, then merges)."""
    ev = _matches(spark, data_dir, events)
    return (ev.select("id", "slot", "signature", "event_name", "timestamp")
            .orderBy(F.desc("timestamp"), "signature", "id").limit(n))


def events_by_program(spark: SparkSession, data_dir: str, program_id: str = DEFAULT_PROGRAM,
                      n: int | None = None, events: DataFrame | None = None) -> DataFrame:
    """One program's events by slot, only the first ``n`` when given."""
    ev = _matches(spark, data_dir, events)
    out = (ev.filter(F.col("program_id") == F.lit(program_id))
           .select("id", "slot", "signature", "program_id", "event_name")
           .orderBy("slot", "signature", "id"))
    return out.limit(n) if n is not None else out


def _numeric_param(value) -> Decimal | None:
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, Decimal)):
        return Decimal(value)
    if isinstance(value, float):
        return Decimal(repr(value))
    if isinstance(value, str):
        try:
            return Decimal(value.strip()) if value.strip().lstrip("+-").replace(".", "", 1).isdigit() else None
        except InvalidOperation:
            return None
    return None


def _compare_whole(text: Column, op: str, number: Decimal) -> Column:
    """Compares a whole number of any length, given as text, by sign, number of digits and digits."""
    floor = int(number.to_integral_value(ROUND_FLOOR))
    if number != floor:  # between two whole numbers: above it is above the lower one
        op = {">=": ">", "<": "<="}.get(op, op)
        if op == "=":
            return F.lit(False)
    digits = F.regexp_replace(text, "^-?0*", "")
    sign = F.when(digits == "", 0).when(text.startswith("-"), -1).otherwise(1)
    size = F.struct(F.length(digits).alias("n"), digits.alias("d"))
    known = str(abs(floor)) if floor else ""
    other = F.struct(F.lit(len(known)).alias("n"), F.lit(known).alias("d"))
    other_sign = (floor > 0) - (floor < 0)
    above = (sign > other_sign) | (sign == other_sign) & (size < other if other_sign < 0 else size > other)
    equal = (sign == other_sign) & (size == other)
    return {"=": equal, ">": above, ">=": above | equal, "<": ~(above | equal), "<=": ~above}[op]


def field_predicate(path: str, op: str, value) -> Column:
    """Predicate on a payload field of ``data``: numeric when ``value`` is a number, else exact text."""
    if op not in OPERATORS:
        raise ValueError(f"unsupported operator {op!r}")
    field = F.variant_get(F.try_parse_json(F.col("data")), "$." + path, "variant")
    kind = F.schema_of_variant(field)
    number = _numeric_param(value)
    if number is not None:
        text = F.variant_get(field, "$", "string")
        whole, point = text.rlike(r"^-?[0-9]+\z"), text.rlike(r"^-?[0-9]*\.[0-9]+\z")
        is_number = kind.rlike(r"^(DECIMAL.*|FLOAT|DOUBLE)$")
        compare = {"=": lambda a, b: a == b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
                   "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}[op]
        # As exact decimals where both fit, else as floating-point numbers.
        exact = compare(text.try_cast("decimal(38,18)"), F.lit(str(number)).try_cast("decimal(38,18)"))
        matches = F.when(whole, _compare_whole(text, op, number)).when(
            point | is_number, F.coalesce(exact, compare(text.try_cast("double"), F.lit(float(number)))))
        return F.coalesce(matches, F.lit(False))
    if op != "=":
        raise ValueError("text values only compare with '='")
    return text_field_equals(path, str(value))


def text_field_equals(path: str, text: str) -> Column:
    """Whether the payload field at ``path`` is a JSON string equal to ``text`` (exact, case-sensitive)."""
    field = F.variant_get(F.try_parse_json(F.col("data")), "$." + path, "variant")
    return F.coalesce((F.schema_of_variant(field) == "STRING")
                      & (F.variant_get(field, "$", "string") == F.lit(text)), F.lit(False))


def filter_by_field(spark: SparkSession, data_dir: str, path: str = "amount", op: str = ">=",
                    value=100000, event_name: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Decoded events whose payload field compares true; fallbacks never match.

    Only rows of catalog entries that declare the path's top-level field are decoded.
    """
    where = F.lit(True) if event_name is None else F.col("event_name") == F.lit(event_name)
    if events is None:
        inp = Inputs(spark, data_dir)
        where = where & dec.entries_filter(_with_top_field(inp.entries, re.split(r"[.\[]", path)[0]))
    ev = _events(spark, data_dir, events, where).filter(F.col("decode_error").isNull())
    return ev.filter(field_predicate(path, op, value)).select("id", "slot", "event_name", "data")


def events_from_sender(spark: SparkSession, data_dir: str, key: str = DEFAULT_SENDER,
                       events: DataFrame | None = None) -> DataFrame:
    """Decoded events whose top-level ``from`` equals ``key``; only entries declaring ``from`` are decoded."""
    where = None if events is not None else dec.entries_filter(
        _with_top_field(Inputs(spark, data_dir).entries, "from"))
    ev = _events(spark, data_dir, events, where).filter(F.col("decode_error").isNull())
    return ev.filter(text_field_equals("from", key)).select("id", "slot", "event_name", "signature")


def _typed(inp: Inputs, name: str | None = None, event_name: str | None = None,
           keep: tuple[str, ...] = ("id",)) -> DataFrame | None:
    """Typed rows of the decoded events of the catalog entries with this unprefixed or prefixed name."""
    return dec.typed_by_layout(inp.archive_matches, [
        e for e in inp.entries if (name is None or e.name == name) and (event_name is None or e.event_name == event_name)],
        list(keep))


TRANSFER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("event_name", T.StringType()),
    T.StructField("program_id", T.StringType()), T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()), T.StructField("amount", T.DecimalType(20, 0)),
])


def typed_transfers(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of every decoded Transfer event of every program that defines one.

    ``keep`` names more columns of the undecoded event rows."""
    inp = Inputs(spark, data_dir)
    out = _typed(inp, name="Transfer", keep=("id", "event_name", "program_id", *keep))
    if out is None:
        return spark.createDataFrame([], T.StructType(
            [*TRANSFER_SCHEMA.fields, *(inp.archive_matches.schema[c] for c in keep)]))
    return out.select("id", "event_name", "program_id", "from", "to",
                      F.col("amount").cast("decimal(20,0)").alias("amount"), *keep)


def trace_funds(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """All accounts that funds of ``source`` (by default the busiest sender) can have reached through later transfers."""
    transfers = typed_transfers(spark, data_dir, keep=("slot",)).select("from", "to", "slot", "amount").checkpoint()
    source = busiest_sender(transfers) if source is None else source
    if source is None:  # there are no transfers
        return spark.createDataFrame([], "account string, hops int, first_slot long")
    return reachable_accounts(transfers.filter("amount > 0"), source)


def account_history_index(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """Writes the index from accounts to the archive's events that name them, and returns its rows."""
    inp = Inputs(spark, data_dir)
    target = index or run_dir(spark, "accounts")
    write_account_index(named_accounts(inp.archive_matches, inp.entries), target)
    schema = "account string, id string, path string, event_name string, slot long, timestamp timestamp, bucket int"
    return spark.read.schema(schema).parquet(target).select(*INDEX_COLUMNS)


def typed_events(spark: SparkSession, data_dir: str, event_name: str = "px_PriceUpdate") -> DataFrame:
    """All decoded rows of one prefixed event type as typed columns, one per declared field."""
    inp = Inputs(spark, data_dir)
    out = _typed(inp, event_name=event_name, keep=("id", "slot"))
    if out is None:
        raise ValueError(f"no catalog entry named {event_name}")
    return out


def transfers_above_amount(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Decoded Transfer events whose amount exceeds ``threshold`` as exact unsigned integers."""
    t = typed_transfers(spark, data_dir)
    return t.filter(F.col("amount") > F.lit(Decimal(threshold)).cast("decimal(20,0)")).select(
        "id", "event_name", "amount")


def transfer_volume_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer count and exact total amount per sending key, heaviest first."""
    t = typed_transfers(spark, data_dir)
    return (t.groupBy(F.col("from").alias("sender"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum(F.col("amount").cast("decimal(38,0)")).cast("decimal(38,0)").alias("amount"))
            .orderBy(F.desc("amount"), "sender"))


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and fallbacks per UTC day (the table's partition) and event name."""
    ev = Inputs(spark, data_dir).archive_checked
    return ev.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count("decode_error").alias("fallbacks"))


def hot_payer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct transactions per fee payer and day.

    The busiest payer signs a large share of transactions; both counts are
    partial aggregates (the distinct count is planned as a two-level
    aggregation keyed by signature), so that payer's rows spread over all tasks.
    """
    inp = Inputs(spark, data_dir)
    txns = inp.txns.withColumn("fee_payer", F.get("account_keys", 0))
    ev = identified_events(payload_transactions(txns, inp.entries, ("fee_payer",)), inp.entries, ("fee_payer",))
    return ev.groupBy("fee_payer", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("signature").alias("transactions"))


def settlement_memo_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_MEMO_TERM,
                           event_name: str = "pay_Settlement") -> DataFrame:
    """Decoded settlement events whose memo contains ``term`` under Unicode case folding."""
    ev = Inputs(spark, data_dir).archive_events_where(F.col("event_name") == event_name).filter(
        F.col("decode_error").isNull())
    memo = F.variant_get(F.try_parse_json("data"), "$.memo", "string")
    folded = term.casefold()

    @F.pandas_udf(T.BooleanType())
    def contains(memos: pd.Series) -> pd.Series:
        return memos.map(lambda m: m is not None and folded in m.casefold())

    rows = ev.select("id", memo.alias("memo")).filter(F.col("memo").isNotNull())
    return rows.filter(contains("memo"))


def first_event_per_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per transaction (the lowest event index), as a store unique on signature keeps."""
    return first_per_sig(Inputs(spark, data_dir).archive_matches)


def events_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed signature, whether any stored event has it."""
    inp = Inputs(spark, data_dir)
    return exist(inp.listing, inp.archive_matches)


def write_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Writes the archive's events to an empty table twice; returns the table's contents."""
    inp = Inputs(spark, data_dir)
    target = table or run_dir(spark, "events") + "/events"
    rows = inp.archive_events.checkpoint(eager=True)
    files.write_events(spark, rows, target, checkpointed=True)
    files.write_events(spark, rows, target, checkpointed=True)
    return spark.read.parquet(target).select(
        "id", "slot", "signature", "event_name", "data", "timestamp", "program_id", "event_date")


def read_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stored events as records: hex id, slot, signature, name, JSON data text, UTC timestamp."""
    if table is None:
        write_events(spark, data_dir, table := run_dir(spark, "events") + "/events")
    return spark.read.parquet(table).select(*RECORD_COLUMNS)


def typed_event_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes every event type as its own table with typed columns; returns their fields and row counts."""
    inp = Inputs(spark, data_dir)
    return write_typed_tables(inp.archive_matches, inp.entries, target or run_dir(spark, "typed") + "/tables",
                              run_dir(spark, "typed-staging"))


def export_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One JSON document per event, written as JSON lines; returns ``_id, document``."""
    docs = files.documents(Inputs(spark, data_dir).archive_events).checkpoint(eager=True)
    files.write_documents(docs, target or run_dir(spark, "documents"))
    return docs


def to_topics(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One message per event on the topic named by its event name; written grouped by topic."""
    msgs = files.topic_messages(Inputs(spark, data_dir).archive_events).checkpoint(eager=True)
    files.write_topics(msgs, target or run_dir(spark, "topics"))
    return msgs


def export_relational(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes events in the six-column relational layout (32-byte binary id), twice; returns the table."""
    ev = Inputs(spark, data_dir).archive_events.checkpoint(eager=True)
    dest = target or run_dir(spark, "relational")
    files.export_relational(spark, ev, dest)
    files.export_relational(spark, ev, dest)
    return spark.read.parquet(dest)
