"""Queries over the schema folder: which files load, the registry and the event catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..sources import idls
from .inputs import Inputs


def read_idls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current IDL of every program: ``address, path, name, events``."""
    return idls.read_idls(Inputs(spark, data_dir).idl_files)


def idl_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every file of the schema folder, whether it loaded and, if not, why."""
    return idls.idl_file_report(Inputs(spark, data_dir).idl_files)


def program_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered program id with its event-name prefix and whether it has an IDL."""
    return Inputs(spark, data_dir).registry


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per program and declared event: discriminator, prefixed name and field list."""
    return Inputs(spark, data_dir).catalog.drop("types_json")


def with_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog event's prefix and prefixed name."""
    inp = Inputs(spark, data_dir)
    return cat.with_event_name(cat.declared_events(inp.current_idls), inp.registry).select(
        "program_id", "name", "prefix", "event_name")


# Reference SQL (DuckDB, tables as views named like the input tables).

# Files with their parse result and status, as `files`.
IDL_FILES_CTE = r"""
files AS (
  SELECT path, content,
         regexp_matches(path, '^idls/[^/]+\.json$') AS candidate,
         CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS is_object
  FROM idl_files),
parsed AS (
  SELECT path, candidate, is_object,
         CASE WHEN is_object AND json_type(content, '$.address') = 'VARCHAR'
              THEN json_extract_string(content, '$.address') END AS address,
         CASE WHEN is_object THEN coalesce(json_type(content, '$.events') = 'ARRAY', false) ELSE false END AS has_events,
         CASE WHEN is_object AND json_type(content, '$.name') = 'VARCHAR'
              THEN json_extract_string(content, '$.name') END AS name,
         CASE WHEN is_object AND json_type(content, '$.events') = 'ARRAY'
              THEN json_array_length(content, '$.events') END AS events
  FROM files),
flagged AS (
  SELECT *, max(CASE WHEN candidate AND is_object AND address IS NOT NULL AND has_events THEN path END)
              OVER (PARTITION BY address) AS latest
  FROM parsed),
reported AS (
  SELECT path, address, name, events,
         CASE WHEN NOT candidate THEN 'ignored' WHEN NOT is_object THEN 'malformed'
              WHEN address IS NULL THEN 'no_address' WHEN NOT has_events THEN 'no_events'
              WHEN path <> latest THEN 'superseded' ELSE 'loaded' END AS status
  FROM flagged)"""

# The program registry, as `registry`.
REGISTRY_CTE = IDL_FILES_CTE + r""",
items AS (
  SELECT seq, unnest(string_split(arg, ',')) AS item, generate_subscripts(string_split(arg, ','), 1) AS pos
  FROM prefix_args),
split_items AS (
  SELECT seq, pos,
         regexp_replace(split_part(item, ':', 1), '^\s+|\s+$', '', 'g') AS program_id,
         regexp_replace(substr(item, instr(item, ':') + 1), '^\s+|\s+$', '', 'g') AS prefix
  FROM items WHERE instr(item, ':') > 0),
overrides AS (
  SELECT program_id, prefix FROM split_items
  WHERE length(program_id) > 0 AND length(prefix) > 0
  QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY seq DESC, pos DESC) = 1),
addresses AS (SELECT address AS program_id FROM reported WHERE status = 'loaded'),
registry AS (
  SELECT coalesce(a.program_id, o.program_id) AS program_id, coalesce(o.prefix, 'default') AS prefix,
         a.program_id IS NOT NULL AS has_idl
  FROM addresses a FULL OUTER JOIN overrides o ON a.program_id = o.program_id)"""

READ_IDLS_SQL = "WITH " + IDL_FILES_CTE + """
SELECT address, path, name, events FROM reported WHERE status = 'loaded'"""

IDL_FILE_REPORT_SQL = "WITH " + IDL_FILES_CTE + """
SELECT path, status FROM reported"""

PROGRAM_REGISTRY_SQL = "WITH " + REGISTRY_CTE + """
SELECT program_id, prefix, has_idl FROM registry"""
