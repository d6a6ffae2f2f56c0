"""Rules checked on small rows built here: commitment levels, identifiers, rates, quantiles."""

import datetime as dt

import numpy as np
import pytest

from eventloom.functions import base58
from eventloom.operators import metrics as m
from eventloom.operators.quality import invalid_identifiers
from eventloom.plans import archive, metrics
from eventloom.sources import transactions as tx


def test_commitment_levels():
    assert tx.commitment_levels_from(" Confirmed ") == ["confirmed", "finalized"]
    assert tx.commitment_levels_from("processed") == ["processed", "confirmed", "finalized"]
    with pytest.raises(ValueError):
        tx.commitment_levels_from("invalid")


def test_unknown_level_fails_before_reading(spark):
    with pytest.raises(ValueError):
        archive.at_commitment(spark, "/no/such/folder", level="max")


def test_at_commitment_is_case_and_space_insensitive(spark):
    rows = [("a", "confirmed"), ("b", " FINALIZED "), ("c", "processed"), ("d", None), ("e", "rooted")]
    df = spark.createDataFrame(rows, "signature string, commitment string")
    assert {r.signature for r in tx.at_commitment(df).collect()} == {"a", "b"}


def test_invalid_identifiers(spark):
    # Made-up keys and signatures built from counting bytes, plus malformed variants.
    key = base58.encode(bytes(range(1, 33)))
    sig = base58.encode(bytes(range(1, 65)))
    rows = [("program_id", key), ("program_id", "not-a-valid-pubkey"), ("program_id", sig),
            ("signature", sig), ("signature", key), ("signature", "0OIl" + sig[4:]), ("signature", None),
            ("program_id", "11111111111111111111111111111111"), ("program_id", "")]
    df = spark.createDataFrame(rows, "kind string, value string")
    got = {(r.kind, r.value, r.reason) for r in invalid_identifiers(df).collect()}
    assert got == {("program_id", "not-a-valid-pubkey", "bad_character"), ("program_id", sig, "bad_length"),
                   ("signature", key, "bad_length"), ("signature", "0OIl" + sig[4:], "bad_character"),
                   ("program_id", "", "bad_length")}


def test_event_rate_without_elapsed_time(spark):
    t = dt.datetime(2026, 3, 2)
    one = spark.createDataFrame([(t,), (t,)], "timestamp timestamp")
    r = m.event_rate(one).collect()[0]
    assert (r.events, r.span_seconds, r.rate) == (2, 0.0, 0.0)
    two = spark.createDataFrame([(t,), (t + dt.timedelta(seconds=4),)], "timestamp timestamp")
    r = m.event_rate(two).collect()[0]
    assert (r.events, r.span_seconds, r.rate) == (2, 4.0, 0.5)
    empty = spark.createDataFrame([], "timestamp timestamp")
    r = m.event_rate(empty).collect()[0]
    assert (r.events, r.span_seconds, r.rate) == (0, 0.0, 0.0)


def test_latency_quantiles_within_one_percent_of_rank(spark, small_dir):
    import pyarrow.parquet as pq
    from eventloom.plans.inputs import Inputs
    got = {r.subscription: r for r in metrics.ingest_latency_quantiles(spark, small_dir).collect()}
    inp = Inputs(spark, small_dir)
    blocks = {r.signature: r.block_time for r in inp.successful.collect()
              if r.block_time is not None and -62135596800 <= r.block_time <= 253402300799}
    delays = {}
    for n in pq.read_table(f"{small_dir}/log_notices.parquet").to_pylist():
        if n["signature"] in blocks:
            d = n["received_at"].timestamp() - blocks[n["signature"]]
            delays.setdefault(n["subscription"], []).append(d)
    assert set(got) == set(delays)
    for sub, values in delays.items():
        values = np.sort(np.array(values))
        r = got[sub]
        assert r.notices == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = int(np.ceil(q * len(values)))
            lo = np.searchsorted(values, v - 1e-6, side="left") + 1
            hi = np.searchsorted(values, v + 1e-6, side="right")
            tolerance = max(1, int(0.01 * len(values)))
            assert lo - tolerance <= exact_rank <= hi + tolerance, (sub, q)
