"""Schema-directory reading: which IDL files load, and the current IDL per program.

Input is a table of files ``(path, content, modified_at)``; ``load_directory``
builds it from a real folder. A file is a schema candidate when it sits
directly in the schema folder and ends in ``.json``. It loads when its text is
a JSON object with a string ``address`` and an array ``events``. Per address
the loaded file with the greatest path is current.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCHEMA_FOLDER = "idls"


def load_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Files of a schema folder as ``(path, content, modified_at)``, paths relative to its parent."""
    folder = directory.rstrip("/").rsplit("/", 1)[-1]
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory))
    rel = F.regexp_extract(F.col("path"), r"(" + folder + r"/.*)$", 1)
    return raw.select(rel.alias("path"), F.col("content").cast("string").alias("content"),
                      F.col("modificationTime").alias("modified_at"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _strict_json(text: Column) -> Column:
    """The text's JSON value written anew, null unless the whole text is one value.

    Spark's own parsers pass over text behind the value and refuse objects that repeat a key,
    of which the last counts here. Python's also takes NaN and infinities, which JSON has not,
    and gives up on values nested too deep. The schema folder has few files.
    """
    def strict(content):
        try:
            return json.dumps(json.loads(content, parse_constant=_no_constant))
        except (TypeError, ValueError, RecursionError):
            return None
    return F.udf(strict, "string")(text)


def parsed_files(idl_files: DataFrame, folder: str = SCHEMA_FOLDER) -> DataFrame:
    """Every file with its parse result and load status.

    status is the first that applies: ignored, malformed, no_address, no_events,
    superseded, loaded.
    """
    doc = F.try_parse_json(F.col("content"))
    # The schema folder is configuration-sized: one partition, so the
    # per-address window below needs no shuffle.
    df = (idl_files.select("path", _strict_json(F.col("content")).alias("content")).coalesce(1)
          .select("path", doc.alias("doc")))
    address_v = F.variant_get(F.col("doc"), "$.address", "variant")
    events_v = F.variant_get(F.col("doc"), "$.events", "variant")
    name_v = F.variant_get(F.col("doc"), "$.name", "variant")
    types_v = F.variant_get(F.col("doc"), "$.types", "variant")
    df = df.select(
        "path",
        F.col("path").rlike("^" + folder + r"/[^/]+\.json$").alias("candidate"),
        F.coalesce(_kind(F.col("doc")).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.when(_kind(address_v) == "STRING", F.variant_get(address_v, "$", "string")).alias("address"),
        F.coalesce(_kind(events_v).startswith("ARRAY"), F.lit(False)).alias("has_events"),
        F.when(_kind(name_v) == "STRING", F.variant_get(name_v, "$", "string")).alias("name"),
        F.when(_kind(events_v).startswith("ARRAY"), F.variant_get(events_v, "$", "array<variant>")).alias("events"),
        F.when(_kind(types_v).startswith("ARRAY"), F.variant_get(types_v, "$", "array<variant>")).alias("types"),
    )
    loads = F.col("candidate") & F.col("is_object") & F.col("address").isNotNull() & F.col("has_events")
    # Greatest path per address among loaded files; the schema folder is small and fixed.
    latest = F.max(F.when(loads, F.col("path"))).over(Window.partitionBy("address"))
    status = (F.when(~F.col("candidate"), "ignored")
              .when(~F.col("is_object"), "malformed")
              .when(F.col("address").isNull(), "no_address")
              .when(~F.col("has_events"), "no_events")
              .when(F.col("path") != latest, "superseded")
              .otherwise("loaded"))
    return df.withColumn("status", status)


def idl_file_report(idl_files: DataFrame, folder: str = SCHEMA_FOLDER) -> DataFrame:
    """One row per file: ``path, status``."""
    return parsed_files(idl_files, folder).select("path", "status")


def current_idls(idl_files: DataFrame, folder: str = SCHEMA_FOLDER) -> DataFrame:
    """The loaded file per address, with its events and types still as variants."""
    return (parsed_files(idl_files, folder).filter(F.col("status") == "loaded")
            .select("address", "path", "name", "events", "types"))


def read_idls(idl_files: DataFrame, folder: str = SCHEMA_FOLDER) -> DataFrame:
    """``address, path, name, events`` (number of declared events) per current IDL."""
    return current_idls(idl_files, folder).select(
        "address", "path", "name", F.size("events").cast("int").alias("events"))
