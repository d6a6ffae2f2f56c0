"""Payloads read under every version of their program's schema, not only the current one.

A program that was upgraded leaves events behind that its newest schema cannot read. The schema
folder often still holds the older file, so each file that names a program counts as one version.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import borsh
from .catalog import CatalogEntry, collect_catalog, declared_events, with_event_name
from .decode import with_decode_errors


@dataclass(frozen=True)
class SchemaVersion:
    path: str
    program_id: str
    current: bool
    events: tuple[CatalogEntry, ...]


def schema_versions(files: DataFrame, registry: DataFrame) -> list[SchemaVersion]:
    """The versions among parsed schema files, sorted by path; as many as the folder has files.

    Each file's events are those it would declare as its program's only schema, named with the
    program's registry prefix.
    """
    usable = files.filter(F.col("status").isin("loaded", "superseded"))
    found = usable.select("path", "address", (F.col("status") == "loaded").alias("current")).collect()
    # Events are declared per file: the path takes the place of the address until they are collected.
    declared = declared_events(usable.select(F.col("path").alias("address"), "events", "types"))
    prefixes = (usable.select("path", F.col("address").alias("program_id")).join(registry, "program_id", "left")
                .select(F.col("path").alias("program_id"), "prefix"))
    events: dict[str, list[CatalogEntry]] = {}
    for e in collect_catalog(with_event_name(declared, prefixes)):
        events.setdefault(e.program_id, []).append(e)
    return [SchemaVersion(r.path, r.address, r.current,
                          tuple(replace(e, program_id=r.address) for e in events.get(r.path, [])))
            for r in sorted(found, key=lambda r: r.path.encode())]


def version_fit(emitted: DataFrame, versions: list[SchemaVersion]) -> DataFrame:
    """Per version: its program's payload lines, how many of them it decodes, fails to decode and does
    not declare, and the slots between which it decodes any.

    ``emitted`` needs ``program_id, slot, discriminator, body``. A payload meets only the versions of the
    program that wrote it, and is counted before anything is shuffled.
    """
    spark = emitted.sparkSession
    files = spark.createDataFrame([(v.path, v.program_id, v.current) for v in versions],
                                  "path string, program_id string, current boolean")
    by_path = [replace(e, program_id=v.path) for v in versions for e in v.events]
    declared = spark.createDataFrame([(e.program_id, e.discriminator, True) for e in by_path],
                                     "path string, discriminator string, declared boolean")
    read = (emitted.select("program_id", "slot", "discriminator", "body")
            .join(F.broadcast(files.select("path", "program_id")), "program_id")
            .join(F.broadcast(declared), ["path", "discriminator"], "left"))
    # The decoder finds an event by program and discriminator; here each file is a program of its own.
    judged = with_decode_errors(read.select(F.col("path").alias("program_id"), "slot", "discriminator", "body",
                                            F.col("declared").isNotNull().alias("declared")), by_path)
    fits = F.col("declared") & F.col("decode_error").isNull()
    counts = judged.groupBy(F.col("program_id").alias("path")).agg(
        F.count("*").alias("payloads"), F.count_if(fits).alias("decoded"),
        F.count_if(F.col("declared") & F.col("decode_error").isNotNull()).alias("fallback"),
        F.count_if(~F.col("declared")).alias("unknown"),
        F.min(F.when(fits, F.col("slot"))).alias("first_slot"), F.max(F.when(fits, F.col("slot"))).alias("last_slot"))
    return files.join(counts, "path", "left").fillna(0, ["payloads", "decoded", "fallback", "unknown"])


RECOVERED = T.StructType([T.StructField("path", T.StringType()), T.StructField("event_name", T.StringType()),
                          T.StructField("data", T.StringType())])


def _older_reading(versions: list[SchemaVersion]):
    """UDF ``(program_id, discriminator, body) -> struct<path, event_name, data>``: the latest superseded
    version that decodes the body, null if the current one does or none can."""
    known: dict[tuple[str, str], list[tuple]] = {}
    # The current version first, then the others from the greatest path down.
    for v in sorted(versions, key=lambda v: (v.current, v.path.encode()), reverse=True):
        for e in v.events:
            known.setdefault((v.program_id, e.discriminator), []).append(
                (v.path, v.current, e.event_name, e.fields, e.types))
    compiled: dict = {}

    def read(program_id, discriminator, body):
        key = program_id, discriminator
        if key not in compiled:
            compiled[key] = [(path, current, name, borsh.compile_event(fields, types))
                             for path, current, name, fields, types in known.get(key, [])]
        for path, current, name, decode in compiled[key]:
            try:
                data = borsh.to_json_text(decode(body))
            except Exception:  # whatever stops one version from reading a body leaves it to the next
                continue
            return None if current else {"path": path, "event_name": name, "data": data}
        return None

    @F.arrow_udf(RECOVERED)
    def older(program_id: pa.Array, discriminator: pa.Array, body: pa.Array) -> pa.Array:
        columns = program_id.to_pylist(), discriminator.to_pylist(), body.to_pylist()
        return pa.array([read(*row) for row in zip(*columns)],
                        pa.struct([(f.name, pa.string()) for f in RECOVERED.fields]))

    return older.asNondeterministic()


def recovered_events(emitted: DataFrame, versions: list[SchemaVersion]) -> DataFrame:
    """``signature, log_index, program_id, path, event_name, slot, data`` of the payload lines that their
    program's current schema cannot read but an older one can.

    Only payloads that an older version declares reach the decoder. Each is read once there, under one
    version after the other, so no row is multiplied and nothing is shuffled.
    """
    older = {(v.program_id, e.discriminator) for v in versions if not v.current for e in v.events}
    declared = emitted.sparkSession.createDataFrame(sorted(older), "program_id string, discriminator string")
    rows = emitted.join(F.broadcast(declared), ["program_id", "discriminator"], "left_semi")
    found = rows.withColumn("found", _older_reading(versions)("program_id", "discriminator", "body"))
    return found.filter(F.col("found").isNotNull()).select(
        "signature", "log_index", "program_id", "found.path", "found.event_name",
        F.coalesce("slot", F.lit(0)).alias("slot"), "found.data")
