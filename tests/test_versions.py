"""Schema versions, recovered events, misattributed events and failure causes against plain Python."""

import hashlib
import json
import os
import re

import pytest
from pyspark.sql import functions as F
from eventloom.operators.failures import failure_cause
from eventloom.plans import emitters
from eventloom.plans.inputs import Inputs
from eventloom.sources.transactions import read_transactions, successful_transactions

FOLDERS = ["sf0.001", "odd"]


def both_archives(inp):
    return read_transactions(inp.table("txn_archive").unionByName(inp.table("nested_txns")))


class Call:
    def __init__(self, program, depth):
        self.program, self.depth, self.error, self.inner = program, depth, None, []


def plain_cause(logs):
    """Builds the whole tree of calls, then walks from its last failed root inwards."""
    roots, open_calls = [], []
    for line in logs or []:
        if opened := re.fullmatch(r"Program ([1-9A-HJ-NP-Za-km-z]+) invoke \[(\d+)\]", line or ""):
            call = Call(opened[1], int(opened[2]))
            open_calls = [c for c in open_calls if c.depth < call.depth]
            (open_calls[-1].inner if open_calls else roots).append(call)
            open_calls.append(call)
        elif ended := re.fullmatch(r"(?s)Program ([1-9A-HJ-NP-Za-km-z]+) (?:success|failed: (.*))", line or ""):
            own = [k for k, c in enumerate(open_calls) if c.program == ended[1]]
            if own:
                open_calls[own[-1]].error = ended[2]
                open_calls = open_calls[:own[-1]]
    cause = next((c for c in reversed(roots) if c.error is not None), None)
    nested = False
    while cause and cause.inner and cause.inner[-1].error is not None:
        cause, nested = cause.inner[-1], True
    return cause and (cause.program, cause.error, nested)


# Made-up logs of programs A, B and C.
A1, B2, C2, C3 = "Program A invoke [1]", "Program B invoke [2]", "Program C invoke [2]", "Program C invoke [3]"
A_FAILS, B_FAILS, C_FAILS = "Program A failed: a", "Program B failed: b\nmore", "Program C failed: "


@pytest.mark.parametrize("logs, cause", [
    ([A1, B2, C3, C_FAILS, B_FAILS, A_FAILS], ("C", "", True)),
    ([A1, B2, B_FAILS, C2, "Program C success", A_FAILS], ("A", "a", False)),  # A survived the failure of B
    ([A1, B2, B_FAILS, C2, A_FAILS], ("A", "a", False)),
    ([A1, B2, B_FAILS, A_FAILS, "Program B invoke [1]", "Program B success"], ("B", "b\nmore", True)),
    ([A1, B2, B_FAILS], None),
    ([A1, C_FAILS, None, "Program log: Program A failed: x"], None),
    ([B2, B_FAILS], ("B", "b\nmore", False)),
    ([], None), (None, None),
])
def test_cause_of_one_failure(spark, logs, cause):
    row = spark.createDataFrame([(logs,)], "logs array<string>").select(failure_cause(F.col("logs")).alias("c")).first()
    assert (row.c and tuple(row.c)) == cause == plain_cause(logs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_causes(spark, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    earliest = {}
    for t in both_archives(Inputs(spark, data_dir)).filter("err is not null and signature is not null").collect():
        if t.signature not in earliest or t.received_at < earliest[t.signature].received_at:
            earliest[t.signature] = t
    groups = {}
    for t in earliest.values():
        program, error, nested = plain_cause(t.logs) or (None, None, False)
        groups.setdefault((program, error), []).append((t.slot, nested))
    got = emitters.failure_causes(spark, data_dir).collect()
    assert {(r.program_id, r.error): tuple(r)[2:] for r in got} == {
        k: (len(v), sum(n for _, n in v), min(s for s, _ in v), max(s for s, _ in v)) for k, v in groups.items()}
    assert len(got) == len(groups) > 1
