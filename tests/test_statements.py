"""Account statements, and fixed layouts read by Spark, against the Python decoder."""

import datetime as dt
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from eventloom.functions.layouts import  fixed_length, fixed_size
from eventloom.operators.catalog import CatalogEntry
from eventloom.operators.decode import error_udf, with_decode_errors
from eventloom.operators.statements import account_statements
from eventloom.plans.inputs import Inputs

TYPES = [{"name": "Pair", "type": {"kind": "struct", "fields": [{"name": "a", "type": "u16"}, {"name": "b", "type": "i128"}]}},
         {"name": "Loop", "type": {"kind": "struct", "fields": [{"name": "next", "type": {"defined": "Loop"}}]}}]


def test_sizes():
    sizes = {"u128": 16, "bool": 1, "pubkey": 32, "[u16; 3]": 6, "[u16; x]": None, "string": None, "f64": None,
             "option<u8>": None, "vec<u8>": None}
    assert {t: fixed_size(t, TYPES) for t in sizes} == sizes
    assert fixed_size({"array": [{"defined": "Pair"}, 2]}, TYPES) == 36
    assert fixed_size({"defined": {"name": "Pair"}}, TYPES) == 18
    assert [fixed_size({"defined": t}, TYPES) for t in ("Loop", "Missing")] == [None, None]
    assert fixed_length([], TYPES) == 0 and fixed_length(None, TYPES) is None and fixed_length([{"name": "x"}], TYPES) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bodies_that_skip_the_decoder_have_the_same_errors(spark, folder):
    inp = Inputs(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}")
    both = with_decode_errors(inp.archive_matches, inp.entries).withColumn(
        "full", error_udf(inp.entries)("program_id", "discriminator", "body"))
    assert both.filter(~F.col("full").eqNullSafe(F.col("decode_error"))).count() == 0
    assert both.filter("decode_error is not null").count() > 0


def as_dict(rows):
    return {(r.program_id, r.account, r.event_date): (int(r.received), int(r.sent), int(r.balance)) for r in rows}
