"""One typed table per event type, and the events that a backfill leaves out."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row

from eventloom.operators.catalog import CatalogEntry
from eventloom.plans import backfill, queries
from eventloom.plans.inputs import Inputs
from eventloom.sinks.typed import table_path, write_typed_tables

FOLDERS = ["sf0.001", "odd"]


def as_json(value):
    """A typed value in the form of decoded JSON, with every number as text."""
    if isinstance(value, Row):
        inner = value.asDict()
        variant = inner.pop("variant", None)
        if variant is None:
            return {k: as_json(v) for k, v in inner.items()}
        return {"variant": variant, **(as_json(inner[variant]) if inner.get(variant) else {})}
    if isinstance(value, list):
        return [as_json(v) for v in value]
    if isinstance(value, (bytes, bytearray)):
        return value.hex()
    return str(value) if isinstance(value, (int, Decimal)) and not isinstance(value, bool) else value


def numbers_as_text(value):
    if isinstance(value, dict):
        return {k: numbers_as_text(v) for k, v in value.items()}
    if isinstance(value, list):
        return [numbers_as_text(v) for v in value]
    return str(value) if isinstance(value, int) and not isinstance(value, bool) else value


def test_clashing_names_and_types_without_a_column_form(spark, scratch):
    # A made-up schema: fields named like event columns, a type that contains itself, an empty struct.
    types = [{"name": "Tree", "type": {"kind": "struct", "fields": [{"name": "next", "type": {"option": {"defined": "Tree"}}}]}},
             {"name": "Nothing", "type": {"kind": "struct", "fields": []}}]
    fields = [{"name": "id", "type": "u8"}, {"name": "ID_", "type": "u64"}, {"name": "a`b.c", "type": "i128"},
              {"name": "tree", "type": {"defined": "Tree"}}, {"name": "void", "type": {"defined": "Nothing"}}]
    entries = [CatalogEntry("P", "Odd/Name", "x_Odd/Name", "01" * 8, 5, fields, types),
               CatalogEntry("P", "Bare", "x_Bare", "02" * 8, 0, [], [])]
    body = bytes([7]) + b"\xff" * 8 + b"\xff" * 16 + bytes([1, 1, 0])
    at = dt.datetime(2026, 3, 2)
    events = spark.createDataFrame(
        [("a", 1, "s", at, "P", "x_Odd/Name", "01" * 8, body), ("b", 2, "s", at, "P", "x_Odd/Name", "01" * 8, b"")],
        "id string, slot long, signature string, timestamp timestamp, program_id string, event_name string, "
        "discriminator string, body binary")
    described = write_typed_tables(events, entries, f"{scratch}/t", f"{scratch}/staged").collect()
    assert [tuple(r)[1:] for r in described] == [
        ("x_Odd/Name", f["name"], i, 1, 1) for i, f in enumerate(fields)] + [("x_Bare", None, None, 0, None)]
    table = spark.read.parquet(table_path(f"{scratch}/t", "P", "x_Odd/Name"))
    assert table.columns == ["id", "slot", "signature", "timestamp", "id_", "ID__", "a`b.c", "tree", "void"]
    assert tuple(table.first()) == ("a", 1, "s", at, 7, Decimal(2**64 - 1), "-1", '{"next":{"next":{"next":null}}}', "{}")
    bare = spark.read.parquet(table_path(f"{scratch}/t", "P", "x_Bare"))
    assert bare.columns == ["id", "slot", "signature", "timestamp"] and bare.count() == 0
    assert [r.id for r in spark.read.parquet(f"{scratch}/t/undecoded").collect()] == ["b"]


@pytest.mark.parametrize("folder, limit", [("sf0.001", 1000), ("sf0.001", 20), ("odd", 20)])
def test_omissions_complete_the_backfill(spark, folder, limit):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    stored = [r.id for r in backfill.backfill(spark, data_dir, limit=limit).select("id").collect()]
    omitted = backfill.backfill_omissions(spark, data_dir, limit=limit).collect()
    whole = Inputs(spark, data_dir).archive_matches.select("id").collect()
    assert Counter(stored) + Counter(r.id for r in omitted) == Counter(r.id for r in whole)

    status = {r.program_id: r.status for r in backfill.deployed_programs(spark, data_dir).collect()}
    listed = {(r.program_id, r.signature) for r in Inputs(spark, data_dir).listing.collect()}
    latest = {(r.program_id, r.signature) for r in backfill.latest_signatures(spark, data_dir, limit).collect()}
    for r in omitted:
        pair = r.program_id, r.signature
        assert r.reason == ("not_deployed" if status[r.program_id] != "deployed" else "not_listed" if pair not in listed
                            else "beyond_limit" if pair not in latest else "not_confirmed")
    if limit < 1000:
        assert "beyond_limit" in {r.reason for r in omitted}
