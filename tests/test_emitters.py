"""Payload lines are charged to the program that runs at that point of the log."""

import re

from pyspark.sql import functions as F

from eventloom.operators.emitters import emitted_payloads
from eventloom.plans import emitters
from eventloom.plans.inputs import Inputs
from eventloom.sources.transactions import read_transactions, successful_transactions
from eventloom.operators.payloads import extract_payloads

DATA = "Program data: AAAAAAAAAAAA"


def emitted(spark, logs):
    rows = spark.createDataFrame([(logs,)], "logs array<string>").select(F.explode(emitted_payloads(F.col("logs"))))
    return [(r.col.log_index, r.col.program_id, r.col.depth) for r in rows.collect()]


def test_nested_and_failed_calls(spark):
    # Made-up logs of programs A, B and C.
    logs = [DATA, "Program A invoke [1]", DATA, "Program B invoke [2]", DATA, "Program log: Program B success", None, DATA,
            "Program C invoke [3]", "Program B failed: custom error\nagain", DATA, "Program C success", DATA,
            "Program A invoke [2]", DATA, "Program A success", DATA, "Program A success ", DATA, "Program A success", DATA,
            "Program C invoke [2]", "Program B invoke [1]", "Program C success", DATA]
    assert emitted(spark, logs) == [
        (0, None, None), (2, "A", 1), (4, "B", 2), (7, "B", 2), (10, "A", 1), (12, "A", 1), (14, "A", 2), (16, "A", 1),
        (18, "A", 1), (20, None, None), (24, "B", 1)]
    assert emitted(spark, []) == emitted(spark, None) == []


def plain_emitters(logs):
    """Log index to (program, depth) of the innermost open call, for every line."""
    calls, out = [], {}
    for i, line in enumerate(logs):
        out[i] = calls[-1] if calls else (None, None)
        if opened := re.fullmatch(r"Program ([1-9A-HJ-NP-Za-km-z]+) invoke \[(\d+)\]", line or ""):
            calls = [c for c in calls if c[1] < int(opened[2])] + [(opened[1], int(opened[2]))]
        elif ended := re.fullmatch(r"(?s)Program ([1-9A-HJ-NP-Za-km-z]+) (success|failed: .*)", line or ""):
            own = [k for k, c in enumerate(calls) if c[0] == ended[1]]
            calls = calls[:own[-1]] if own else calls
    return out


def test_whole_tables_equal_plain_reading(spark, small_dir):
    inp = Inputs(spark, small_dir)
    txns = successful_transactions(read_transactions(inp.table("txn_archive").unionByName(inp.table("nested_txns"))))
    running = {r.signature: plain_emitters(r.logs) for r in txns.select("signature", "logs").collect()}
    expected = {(r.signature, r.log_index, *running[r.signature][r.log_index]) for r in extract_payloads(txns).collect()}
    rows = emitters.payload_emitters(spark, small_dir).collect()
    assert {(r.signature, r.log_index, r.program_id, r.depth) for r in rows} == expected and len(rows) == len(expected)

    coverage = emitters.schema_coverage(spark, small_dir).collect()
    assert sum(r.payloads for r in coverage) == len(rows)
    assert all(r.payloads == r.decoded + r.fallback + r.unknown for r in coverage)
    declared = {(e.program_id, e.discriminator) for e in inp.entries}
    for r in coverage:
        own = [p for p in rows if p.program_id == r.program_id]
        assert r.unknown == sum((p.program_id, p.discriminator) not in declared for p in own)
    assert [r.decoded_share for r in coverage] == sorted(r.decoded_share for r in coverage)
    assert any(r.fallback for r in coverage) and any(r.decoded for r in coverage)
