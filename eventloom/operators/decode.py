"""Decoding of event bodies to JSON ``data``, the fallback object, and typed columns.

Everything but the body decoding runs as Catalyst expressions. The decoder is
an Arrow-batched UDF over ``(program_id, discriminator, body)``; each worker
compiles every catalog event's layout once and reuses it for all batches.
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import borsh
from ..functions.columns import rfc3339
from ..functions.layouts import fixed_length
from .catalog import CatalogEntry

ERROR_PREFIX = "Event decoding error: "

DECODED = T.StructType([T.StructField("data", T.StringType()),
                        T.StructField("decode_error", T.StringType())])

_compiled: dict[str, dict] = {}


def _spec(entries: list[CatalogEntry]) -> tuple[str, list]:
    spec = [(e.program_id, e.discriminator, e.fields, e.types) for e in entries]
    fingerprint = hashlib.sha256(json.dumps(spec, sort_keys=True).encode()).hexdigest()
    return fingerprint, spec


def _decoders(fingerprint: str, spec: list, style: str) -> dict:
    key = f"{style}:{fingerprint}"
    found = _compiled.get(key)
    if found is None:
        found = {(pid, disc): borsh.compile_event(fields, types, style) for pid, disc, fields, types in spec}
        _compiled[key] = found
    return found


def decode_udf(entries: list[CatalogEntry]):
    """UDF ``(program_id, discriminator, body) -> struct<data, decode_error>`` over Arrow batches.

    It works on Arrow arrays directly (no pandas conversion) and is marked
    non-deterministic so that Catalyst evaluates it once per row and never
    re-runs it for a filter on its output.
    """
    fingerprint, spec = _spec(entries)

    @F.arrow_udf(DECODED)
    def decode(program_id: pa.Array, discriminator: pa.Array, body: pa.Array) -> pa.Array:
        decoders = _decoders(fingerprint, spec, "json")
        data, errors = [], []
        for pid, disc, raw in zip(program_id.to_pylist(), discriminator.to_pylist(), body.to_pylist()):
            fn = decoders.get((pid, disc))
            if fn is None or raw is None:
                data.append(None)
                errors.append(None if fn is None else "missing body")
                continue
            try:
                data.append(borsh.to_json_text(fn(raw)))
                errors.append(None)
            except borsh.DecodeError as e:
                data.append(None)
                errors.append(ERROR_PREFIX + str(e))
            except Exception as e:  # any other failure of one row becomes its fallback
                data.append(None)
                errors.append(ERROR_PREFIX + f"{type(e).__name__}: {e}")
        return pa.StructArray.from_arrays([pa.array(data, pa.string()), pa.array(errors, pa.string())],
                                          names=["data", "decode_error"])

    return decode.asNondeterministic()


def error_udf(entries: list[CatalogEntry]):
    """UDF ``(program_id, discriminator, body) -> decode_error`` that validates without building data.

    It runs the same reads as the JSON decoder (so the same rows fail, with the
    same messages) but skips key, byte and number text and JSON output.
    """
    fingerprint, spec = _spec(entries)

    @F.arrow_udf(T.StringType())
    def check(program_id: pa.Array, discriminator: pa.Array, body: pa.Array) -> pa.Array:
        decoders = _decoders(fingerprint, spec, "check")
        errors = []
        for pid, disc, raw in zip(program_id.to_pylist(), discriminator.to_pylist(), body.to_pylist()):
            fn = decoders.get((pid, disc))
            if fn is None or raw is None:
                errors.append(None if fn is None else "missing body")
                continue
            try:
                fn(raw)
                errors.append(None)
            except borsh.DecodeError as e:
                errors.append(ERROR_PREFIX + str(e))
            except Exception as e:  # any other failure of one row counts as its decode error
                errors.append(ERROR_PREFIX + f"{type(e).__name__}: {e}")
        return pa.array(errors, pa.string())

    return check.asNondeterministic()


def with_decode_errors(events: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """Adds ``decode_error`` (null when the body decodes) without producing ``data``.

    A body of fixed layout and the right length always decodes, so the decoder isn't given it.
    """
    sizes = {e.discriminator + e.program_id: fixed_length(e.fields, e.types) for e in entries}
    pairs = [F.lit(v) for k, size in sorted(sizes.items()) if size is not None for v in (k, size)]
    known = F.create_map(*pairs).cast("map<string,int>") if pairs else F.lit(None).cast("map<string,int>")
    size = F.try_element_at(known, F.concat("discriminator", "program_id"))
    unsure = ~F.coalesce(F.length("body") == size, F.lit(False))
    return events.withColumn("decode_error", error_udf(entries)(
        *[F.when(unsure, F.col(c)) for c in ("program_id", "discriminator", "body")]))


def fallback_json(body: Column, decode_error: Column, name: Column, field_count: Column,
                  timestamp: Column) -> Column:
    """The stored object of an undecodable body: raw bytes as upper-case hex plus the error."""
    return F.to_json(F.struct(
        F.upper(F.hex(body)).alias("hex"),
        F.length(body).alias("length"),
        decode_error.alias("decode_error"),
        name.alias("event_name"),
        field_count.alias("field_count"),
        rfc3339(timestamp).alias("timestamp"),
    ))


def decode_events(events: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """Adds ``data`` and ``decode_error``; failed rows carry the fallback object as ``data``.

    Needs ``program_id, discriminator, body, name, field_count, timestamp``.
    """
    udf = decode_udf(entries)
    out = events.withColumn("_decoded", udf("program_id", "discriminator", "body"))
    err = F.col("_decoded.decode_error")
    data = F.when(err.isNull(), F.col("_decoded.data")).otherwise(
        fallback_json(F.col("body"), err, F.col("name"), F.col("field_count"), F.col("timestamp")))
    return out.withColumn("data", data).withColumn("decode_error", err).drop("_decoded")


# -- typed columns ------------------------------------------------------------

_INT_TYPES = {
    "u8": T.ShortType(), "u16": T.IntegerType(), "u32": T.LongType(), "u64": T.DecimalType(20, 0),
    "u128": T.StringType(), "i8": T.ByteType(), "i16": T.ShortType(), "i32": T.IntegerType(),
    "i64": T.LongType(), "i128": T.StringType(),
}


def spark_type(spec, types: list, _seen: frozenset = frozenset()) -> T.DataType:
    """Spark type of one IDL type; raises ``ValueError`` for types without a column form."""
    if isinstance(spec, str):
        if spec in _INT_TYPES:
            return _INT_TYPES[spec]
        if spec == "bool":
            return T.BooleanType()
        if spec in ("string",) or spec in borsh.PUBKEY_NAMES:
            return T.StringType()
        if spec == "bytes":
            return T.BinaryType()
        if spec.startswith("option<") and spec.endswith(">"):
            return spark_type(spec[7:-1], types, _seen)
        if spec.startswith("vec<") and spec.endswith(">"):
            return T.ArrayType(spark_type(spec[4:-1], types, _seen))
        if spec.startswith("[") and spec.endswith("]") and ";" in spec:
            return T.ArrayType(spark_type(spec[1:-1].split(";")[0].strip(), types, _seen))
        raise ValueError(f"no column type for {spec}")
    if isinstance(spec, dict):
        if "array" in spec and isinstance(spec["array"], list) and len(spec["array"]) == 2:
            return T.ArrayType(spark_type(spec["array"][0], types, _seen))
        if "option" in spec:
            return spark_type(spec["option"], types, _seen)
        if "vec" in spec:
            return T.ArrayType(spark_type(spec["vec"], types, _seen))
        if "defined" in spec:
            d = spec["defined"]
            name = d.get("name") if isinstance(d, dict) else d
            if name in _seen:
                raise ValueError(f"recursive type {name} has no column type")
            for t in types or []:
                if isinstance(t, dict) and t.get("name") == name and isinstance(t.get("type"), dict):
                    body = t["type"]
                    if body.get("kind") == "struct":
                        return struct_type(body.get("fields") or [], types, _seen | {name})
                    if body.get("kind") == "enum":
                        parts = [T.StructField("variant", T.StringType())]
                        for v in body.get("variants") or []:
                            if v.get("fields"):
                                parts.append(T.StructField(v["name"], struct_type(v["fields"], types, _seen | {name})))
                        return T.StructType(parts)
            raise ValueError(f"type {name} not found")
    raise ValueError(f"no column type for {spec!r}")


def struct_type(fields: list, types: list, _seen: frozenset = frozenset()) -> T.StructType:
    return T.StructType([T.StructField(f["name"], spark_type(f["type"], types, _seen)) for f in fields])


def entries_filter(entries: list[CatalogEntry]) -> Column:
    """Whether a row's ``(program_id, discriminator)`` belongs to one of ``entries``."""
    match = F.lit(False)
    for p, d in sorted({(e.program_id, e.discriminator) for e in entries}):
        match = match | ((F.col("program_id") == p) & (F.col("discriminator") == d))
    return match


def typed_events(events: DataFrame, entries: list[CatalogEntry], keep: list[str]) -> DataFrame:
    """Rows of the given event types decoded from ``body`` into one typed column per field.

    All ``entries`` must share one field layout (``struct_type``); each row is
    decoded by the entry of its ``(program_id, discriminator)``, and rows whose
    body does not decode (the stored fallbacks) are left out. ``keep`` columns
    pass through. Runs as one Arrow map over partitions of the undecoded rows:
    no shuffle and no JSON round trip.
    """
    fields_type = struct_type(entries[0].fields, entries[0].types)
    for e in entries[1:]:
        if struct_type(e.fields, e.types) != fields_type:
            raise ValueError("typed_events needs entries with one field layout")
    in_schema = events.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + list(fields_type.fields))
    fingerprint, spec = _spec(entries)
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in fields_type.fields]
    rows = events.filter(entries_filter(entries))

    def run(batches):
        decoders = _decoders(fingerprint, spec, "typed")
        for batch in batches:
            pids = batch.column("program_id").to_pylist()
            discs = batch.column("discriminator").to_pylist()
            bodies = batch.column("body").to_pylist()
            kept = []
            columns = {n: [] for n in names}
            for i, (pid, disc, raw) in enumerate(zip(pids, discs, bodies)):
                fn = decoders.get((pid, disc))
                if fn is None or raw is None:
                    continue
                try:
                    value = fn(bytes(raw))
                except borsh.DecodeError:
                    continue
                kept.append(i)
                for n in names:
                    columns[n].append(value.get(n))
            picked = pa.array(kept, type=pa.int64())
            arrays = [batch.column(c).take(picked) for c in keep]
            arrays += [pa.array(columns[n], type=arrow_schema.field(n).type) for n in names]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    inputs = list(dict.fromkeys(keep + ["program_id", "discriminator", "body"]))
    return rows.select(*inputs).mapInArrow(run, out_schema)


def typed_by_layout(events: DataFrame, entries: list[CatalogEntry], keep: list[str]) -> DataFrame | None:
    """``typed_events`` of entries with any layouts, each of which takes one pass; None without entries."""
    groups: dict[str, list[CatalogEntry]] = {}
    for e in entries:
        groups.setdefault(struct_type(e.fields, e.types).json(), []).append(e)
    found = None
    for group in groups.values():
        rows = typed_events(events, group, keep)
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found
