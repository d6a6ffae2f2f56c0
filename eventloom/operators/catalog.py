"""Program registry and event catalog: what each registered program can emit.

The catalog is configuration-sized (one row per declared event of the current
schemas), so the indexing jobs collect it once, check its size, and ship it to
the workers inside the plan instead of joining every log line against it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import discriminator_of, strip_space

DEFAULT_PREFIX = "default"


def prefix_overrides(prefix_args: DataFrame) -> DataFrame:
    """``program_id, prefix`` from ``id:prefix`` lists; later items (by seq, then position) win.

    The arguments are configuration-sized, so they are processed in one
    partition, which lets Spark plan the grouping without a shuffle.
    """
    items = prefix_args.coalesce(1).select("seq", F.posexplode(F.split("arg", ",")).alias("pos", "item"))
    has_colon = F.instr("item", ":") > 0
    pid = strip_space(F.substring_index("item", ":", 1))
    prefix = strip_space(F.expr("substr(item, instr(item, ':') + 1)"))
    parsed = (items.filter(has_colon)
              .select("seq", "pos", pid.alias("program_id"), prefix.alias("prefix"))
              .filter((F.length("program_id") > 0) & (F.length("prefix") > 0)))
    return parsed.groupBy("program_id").agg(
        F.max_by("prefix", F.struct("seq", "pos")).alias("prefix"))


def program_registry(idls: DataFrame, prefix_args: DataFrame) -> DataFrame:
    """``program_id, prefix, has_idl`` for every IDL address and every overridden id."""
    addresses = idls.select(F.col("address").alias("program_id"), F.lit(True).alias("has_idl"))
    return (addresses.join(prefix_overrides(prefix_args), "program_id", "full")
            .select("program_id",
                    F.coalesce("prefix", F.lit(DEFAULT_PREFIX)).alias("prefix"),
                    F.coalesce("has_idl", F.lit(False)).alias("has_idl")))


def declared_events(idls: DataFrame) -> DataFrame:
    """One row per (program, event name) of the current IDLs; the first declaration of a name counts.

    Fields are the event's own ``fields``, else those of the same-named struct in
    ``types``, else none. ``types_json`` carries the program's named types for
    the decoder.
    """
    ev = idls.select(F.col("address").alias("program_id"), "types",
                     F.posexplode("events").alias("pos", "event"))
    name_v = F.variant_get("event", "$.name", "variant")
    own = F.variant_get("event", "$.fields", "variant")
    ev = ev.select(
        "program_id", "pos", "types",
        F.when(F.schema_of_variant(name_v) == "STRING", F.variant_get(name_v, "$", "string")).alias("name"),
        F.when(F.schema_of_variant(own).startswith("ARRAY"), own).alias("own_fields"),
    ).filter(F.col("name").isNotNull())
    first = Window.partitionBy("program_id", "name").orderBy("pos")
    ev = ev.withColumn("rn", F.row_number().over(first)).filter("rn = 1")

    def struct_fields(t):
        kind = F.variant_get(t, "$.type.kind", "variant")
        fields = F.variant_get(t, "$.type.fields", "variant")
        tname = F.variant_get(t, "$.name", "variant")
        return ((F.schema_of_variant(tname) == "STRING")
                & (F.variant_get(tname, "$", "string") == F.col("name"))
                & (F.schema_of_variant(kind) == "STRING")
                & (F.variant_get(kind, "$", "string") == "struct")
                & F.coalesce(F.schema_of_variant(fields).startswith("ARRAY"), F.lit(False)))

    from_types = F.get(F.filter(F.coalesce("types", F.array()), struct_fields), 0)
    fields = F.coalesce("own_fields", F.variant_get(from_types, "$.type.fields", "variant"))
    return ev.select(
        "program_id", "name",
        discriminator_of(F.col("name")).alias("discriminator"),
        F.coalesce(F.size(F.variant_get(fields, "$", "array<variant>")), F.lit(0)).cast("int").alias("field_count"),
        F.coalesce(F.to_json(fields), F.lit("[]")).alias("fields_json"),
        F.coalesce(F.to_json(F.col("types").cast("variant")), F.lit("[]")).alias("types_json"),
    )


def with_event_name(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``prefix`` (registry prefix, default ``default``) and ``event_name = prefix_name``."""
    reg = registry.select("program_id", "prefix")
    return (events.join(F.broadcast(reg), "program_id", "left")
            .withColumn("prefix", F.coalesce("prefix", F.lit(DEFAULT_PREFIX)))
            .withColumn("event_name", F.concat_ws("_", "prefix", "name")))


def event_catalog(idls: DataFrame, registry: DataFrame) -> DataFrame:
    """``program_id, name, event_name, discriminator, field_count, fields_json, types_json``."""
    return with_event_name(declared_events(idls), registry).select(
        "program_id", "name", "event_name", "discriminator", "field_count", "fields_json", "types_json")


CATALOG_SCHEMA = ("program_id string, name string, event_name string, discriminator string, "
                  "field_count int, fields_json string, types_json string")


@dataclass(frozen=True)
class CatalogEntry:
    program_id: str
    name: str
    event_name: str
    discriminator: str
    field_count: int
    fields: list
    types: list


def collect_catalog(catalog: DataFrame) -> list[CatalogEntry]:
    """The catalog as driver-side entries, sorted by discriminator; its size is that of the schema folder."""
    rows = catalog.select("program_id", "name", "event_name", "discriminator", "field_count",
                          "fields_json", "types_json").collect()
    out = [CatalogEntry(r.program_id, r.name, r.event_name, r.discriminator, r.field_count,
                        json.loads(r.fields_json), json.loads(r.types_json)) for r in rows]
    return sorted(out, key=lambda e: (e.discriminator, e.program_id.encode("utf-8"), e.name))


def catalog_frame(spark, entries: list[CatalogEntry]) -> DataFrame:
    """The collected catalog as a small local DataFrame (for broadcast joins)."""
    rows = [(e.program_id, e.name, e.event_name, e.discriminator, e.field_count,
             json.dumps(e.fields), json.dumps(e.types)) for e in entries]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
