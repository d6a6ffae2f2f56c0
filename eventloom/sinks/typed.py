"""One table per event type, with a typed column for each field of its schema.

Layout under the target folder: ``program={program_id}/event={event_name}`` for each catalog entry, and
``undecoded`` for the events of all types whose body does not fit their schema. Characters that paths
reserve are percent-encoded in names.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions import borsh
from ..operators.catalog import CatalogEntry
from ..operators.decode import decode_udf, spark_type

RECORD = ["id", "slot", "signature", "timestamp"]
STAGED = RECORD + ["program_id", "event_name", "decode_error", "body"]


def table_path(target: str, program_id: str, event_name: str) -> str:
    return f"{target}/program={quote(program_id, safe='')}/event={quote(event_name, safe='')}"


def _storable(kind: T.DataType) -> bool:
    """Whether Parquet can hold the type: structs need fields, whose names differ in more than case."""
    if isinstance(kind, T.ArrayType):
        return _storable(kind.elementType)
    if isinstance(kind, T.StructType):
        names = {n.lower() for n in kind.names}
        return 0 < len(names) == len(kind.names) and all(_storable(f.dataType) for f in kind.fields)
    return True


def typed_fields(entry: CatalogEntry) -> list[tuple[str, int, str, T.DataType | None]]:
    """``(field, position, column, type)`` of an event's fields in schema order.

    A column has its field's name, followed by as many underscores as set it apart from the event columns
    and earlier fields in more than case. The type is None for fields without a column form, such as
    types that contain themselves; their columns hold JSON text. Of fields with one name the last counts,
    as in the decoded data.
    """
    last = {f.get("name", "field"): (i, f.get("type")) for i, f in enumerate(entry.fields) if isinstance(f, dict)}
    taken, out = set(RECORD), []
    for field, (position, spec) in sorted(last.items(), key=lambda item: item[1][0]):
        column = field
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        try:
            kind = spark_type(spec, entry.types)
        except (ValueError, TypeError, KeyError, AttributeError):
            kind = None
        out.append((field, position, column, kind if kind is not None and _storable(kind) else None))
    return out


def typed_rows(events: DataFrame, entry: CatalogEntry) -> DataFrame:
    """``id, slot, signature, timestamp`` and the typed columns of one type's events, from their ``body``.

    Every body must fit the schema.
    """
    fields = typed_fields(entry)
    record = events.select(*RECORD).schema
    schema = T.StructType(record.fields + [T.StructField(c, kind or T.StringType()) for _, _, c, kind in fields])
    arrow = to_arrow_schema(schema)
    layout, types = entry.fields, entry.types
    as_text = any(kind is None for *_, kind in fields)
    columns = [(field, kind is None) for field, _, _, kind in fields]

    def run(batches):
        typed = borsh.compile_event(layout, types, "typed")
        plain = borsh.compile_event(layout, types) if as_text else None
        for batch in batches:
            bodies = batch.column("body").to_pylist()
            values = [typed(b) for b in bodies]
            texts = [plain(b) for b in bodies] if plain else []
            arrays = [batch.column(c) for c in RECORD]
            for (field, text), column in zip(columns, list(arrow)[len(RECORD):]):
                found = ([None if t[field] is None else borsh.to_json_text(t[field]) for t in texts] if text
                         else [v[field] for v in values])
                arrays.append(pa.array(found, column.type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return events.select(*RECORD, "body").mapInArrow(run, schema)


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def write_typed_tables(matches: DataFrame, entries: list[CatalogEntry], target: str, staging: str) -> DataFrame:
    """Writes the table of every catalog entry, empty ones too, and that of undecoded events.

    ``matches`` are identified, undecoded events. They are laid out by type and slot in ``staging`` once, so
    that each table is then written from its own part alone; a type with most of the events is spread
    over many tasks. Both folders must be new; the staged rows aren't needed afterwards.

    Returns ``program_id, event_name, field, position, events, filled``: the rows of each table and how many
    have a value in each field, counted while they are written. Types without fields have one row.
    """
    spark = matches.sparkSession
    order = {(e.program_id, e.event_name): i for i, e in enumerate(entries)}
    numbers = spark.createDataFrame([(*k, i) for k, i in order.items()],
                                    "program_id string, event_name string, type int")
    # Ranges are drawn before bodies are decoded, as drawing them reads the rows once more.
    spread = matches.join(F.broadcast(numbers), ["program_id", "event_name"]).repartitionByRange("type", "slot")
    checked = spread.withColumn("decode_error", decode_udf(entries)("program_id", "discriminator", "body")["decode_error"])
    (checked.select(*STAGED, "type", F.col("decode_error").isNotNull().alias("failed"))
     .sortWithinPartitions("failed", "type", "slot").write.partitionBy("failed", "type").parquet(staging))
    columns = T.StructType([matches.schema[c] if c in matches.columns else T.StructField(c, T.StringType())
                            for c in STAGED] + [T.StructField("failed", T.BooleanType()), T.StructField("type", T.IntegerType())])
    staged = spark.read.schema(columns).parquet(staging)
    staged.filter("failed").select(*STAGED).write.parquet(f"{target}/undecoded")

    described = []
    for e in entries:
        fields = typed_fields(e)
        number = order[e.program_id, e.event_name]
        rows = typed_rows(staged.filter(~F.col("failed") & (F.col("type") == number)), e)
        seen = Observation()
        counts = [F.count(_column(column)).alias(f"filled_{position}") for _, position, column, _ in fields]
        rows.observe(seen, F.count(F.lit(1)).alias("events"), *counts).write.parquet(
            table_path(target, e.program_id, e.event_name))
        found = seen.get
        described += [(e.program_id, e.event_name, field, position, found.get("events", 0), found.get(f"filled_{position}", 0))
                      for field, position, _, _ in fields] or [
                          (e.program_id, e.event_name, None, None, found.get("events", 0), None)]
    return spark.createDataFrame(described, "program_id string, event_name string, field string, position int, "
                                            "events bigint, filled bigint")
