"""Write paths and jobs: insert-if-absent, backfill reruns, typed views, filters, health rules."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventloom.operators import metrics as m
from eventloom.operators.store import dedup_events, merge_sources
from eventloom.plans import backfill, queries
from eventloom.plans.inputs import Inputs
from eventloom.sinks import files


def test_write_twice_adds_nothing(spark, small_dir, scratch):
    inp = Inputs(spark, small_dir)
    table = f"{scratch}/events"
    rows = inp.archive_events
    first = files.write_events(spark, rows, table)
    n = first.count()
    assert n == rows.count() > 0
    second = files.write_events(spark, rows, table)
    assert second.count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == n and stored.select("id").distinct().count() == n
    assert sorted(stored.select("event_date").distinct().toPandas()["event_date"].astype(str)) == \
        sorted(rows.select("event_date").distinct().toPandas()["event_date"].astype(str))


def test_backfill_rerun_adds_nothing(spark, small_dir, scratch):
    inp = Inputs(spark, small_dir)
    store = f"{scratch}/store"
    added = backfill.run_backfill(inp, store).count()
    assert added > 0
    second = f"{scratch}/second-summary"
    assert backfill.run_backfill(Inputs(spark, small_dir), store, summary_path=second).count() == 0
    assert spark.read.parquet(f"{store}/events").count() == added
    summary = {r.program_id: r for r in spark.read.parquet(second).collect()}
    assert None in summary
    # A second run finds every selected signature processed.
    assert summary[None].processed == 0 and summary[None].events == 0
    processed = spark.read.parquet(f"{store}/processed")
    assert processed.filter("failed").count() > 0


def test_backfill_events_are_index_rows_of_listed_programs(spark, small_dir, scratch):
    inp = Inputs(spark, small_dir)
    cols = ["id", "slot", "signature", "event_name", "data", "timestamp", "program_id", "event_index",
            "decode_error", "event_date"]
    added = backfill.run_backfill(inp, f"{scratch}/s").select(*cols)
    assert added.count() > 0
    assert added.exceptAll(inp.archive_events.select(*cols)).count() == 0
    listed = inp.listing.select("program_id", "signature").distinct()
    assert added.join(listed, ["program_id", "signature"], "left_anti").count() == 0


def test_dedup_prefers_earliest_then_lowest_slot(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [("a", 5, t + dt.timedelta(seconds=3), "late"), ("a", 9, t, "early-high"), ("a", 4, t, "early-low"),
         ("b", 1, t, "only")] + [("c", 1, t, "copy")] * 50,
        "id string, slot bigint, received_at timestamp, tag string")
    got = {r.id: r.tag for r in dedup_events(df).collect()}
    assert got == {"a": "early-low", "b": "only", "c": "copy"}


def test_merge_prefers_archive_rows(spark):
    t = dt.datetime(2026, 3, 2)
    arch = spark.createDataFrame([("x", 7, t)], "id string, slot bigint, timestamp timestamp")
    live = spark.createDataFrame([("x", 0, t), ("y", 0, t)], "id string, slot bigint, timestamp timestamp")
    got = {(r.id, r.slot, r.source) for r in merge_sources(arch, live, ["id", "slot", "timestamp"]).collect()}
    assert got == {("x", 7, "backfill"), ("y", 0, "live")}


def test_typed_columns_agree_with_json_data(spark, small_dir):
    typed = {r.id: r for r in queries.typed_transfers(spark, small_dir).collect()}
    ev = Inputs(spark, small_dir).archive_events.filter(
        F.col("event_name").endswith("_Transfer") & F.col("decode_error").isNull()).collect()
    assert len(typed) == len(ev) > 0
    for r in ev:
        data = json.loads(r.data)
        t = typed[r.id]
        assert (t["from"], t["to"], t["amount"]) == (data["from"], data["to"], Decimal(data["amount"]))


def test_numeric_field_filter_is_not_textual(spark):
    # Made-up decoded payloads: amounts as decimal strings, one fallback row.
    rows = [("a", 1, "pay_Transfer", '{"amount":"9"}', None), ("b", 2, "pay_Transfer", '{"amount":"1000"}', None),
            ("c", 3, "pay_Transfer", '{"amount":"18446744073709551615"}', None),
            ("d", 4, "pay_Transfer", '{"hex":"00","amount":"5000"}', "Event decoding error: x"),
            ("e", 5, "other", '{"amount":true}', None), ("f", 6, "other", '{"other":1}', None)]
    ev = spark.createDataFrame(rows, "id string, slot bigint, event_name string, data string, decode_error string")
    big = {r.id for r in queries.filter_by_field(spark, "", "amount", ">", 100, events=ev).collect()}
    assert big == {"b", "c"}
    small = {r.id for r in queries.filter_by_field(spark, "", "amount", "<", 1000, events=ev).collect()}
    assert small == {"a"}


def test_health_rules(spark):
    t = dt.datetime(2026, 3, 2)

    def source(name, calls=0, failures=0, reconnects=0):
        return ([(name, "call", i < failures, t) for i in range(calls)]
                + [(name, "reconnect", None, t) for _ in range(reconnects)])

    rows = (source("quiet") + source("flaky", calls=100, failures=60) + source("bouncy", reconnects=15)
            + source("down", reconnects=25) + source("fine", calls=10, failures=5)
            + [("nulls", "call", None, t)])
    df = spark.createDataFrame(rows, "source string, kind string, failed boolean, ts timestamp")
    got = {r.source: r.status for r in m.ingest_health(df).collect()}
    assert got == {"flaky": "degraded", "bouncy": "degraded", "down": "unhealthy", "fine": "healthy",
                   "nulls": "healthy"}
    assert m.worst_health(m.ingest_health(df)).collect()[0].health == "unhealthy"


def test_transaction_totals_include_failed(spark):
    rows = [("s1", None, None), ("s2", "boom", None), ("s2", None, None)]
    df = spark.createDataFrame(rows, "signature string, err string, reject_reason string")
    r = m.transaction_stats(df).collect()[0]
    assert (r.total, r.failed) == (2, 1)


def test_memo_search_uses_case_folding(spark, small_dir):
    got = queries.settlement_memo_search(spark, small_dir, term="STRASSE").collect()
    plain = queries.settlement_memo_search(spark, small_dir, term="straße").collect()
    assert {r.id for r in got} == {r.id for r in plain}
    for r in got:
        assert "strasse" in r.memo.casefold()


def test_archive_from_rpc_json(spark, scratch):
    from eventloom.sources.transactions import archive_from_rpc_json, read_transactions
    # Made-up node responses: one success, one failure with a structured error and no signatures.
    rows = [{"slot": 5, "blockTime": 1772409600, "received_at": "2026-03-02T00:00:01Z", "commitment": "confirmed",
             "meta": {"err": None, "fee": 5000, "logMessages": ["Program log: x"]},
             "transaction": {"signatures": ["s1"], "message": {"accountKeys": ["payer", "prog"]}}},
            {"slot": 6, "blockTime": None, "received_at": "2026-03-02T00:00:02Z", "commitment": "finalized",
             "meta": {"err": {"InstructionError": [0, "Custom"]}, "fee": 5000, "logMessages": []},
             "transaction": {"signatures": [], "message": {"accountKeys": ["payer"]}}}]
    with open(f"{scratch}/a.json", "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    got = sorted(read_transactions(archive_from_rpc_json(spark, scratch)).collect(), key=lambda r: r.slot)
    assert (got[0].signature, got[0].account_keys, got[0].reject_reason) == ("s1", ["payer", "prog"], None)
    assert got[1].signature is None and json.loads(got[1].err) == {"InstructionError": [0, "Custom"]}
    assert got[1].reject_reason is None


def test_event_gaps_match_brute_force(spark):
    import random
    random.seed(7)
    slots = {"hot": sorted(random.sample(range(0, 100000), 3000)) + list(range(200000, 200050)),
             "cold": [5, 6, 7000, 7001, 20000]}
    rows = [(p, s) for p, ss in slots.items() for s in ss] + [("hot", 5)] * 200
    ev = spark.createDataFrame(rows, "program_id string, slot bigint")
    for gap in (1, 50, 999, 5000):
        got = {(r.program_id, r.first_missing_slot, r.last_missing_slot, r.slots)
               for r in m.event_gaps(ev, gap).collect()}
        expected = set()
        for p, ss in slots.items():
            ss = sorted(set(ss + ([5] if p == "hot" else [])))
            for a, b in zip(ss, ss[1:]):
                if b - a - 1 > gap:
                    expected.add((p, a + 1, b - 1, b - a - 1))
        assert got == expected, gap


def test_insert_if_absent(spark, small_dir, scratch):
    rows = Inputs(spark, small_dir).archive_events.checkpoint(eager=True)
    half = rows.filter(F.col("event_index") % 2 == 0)
    table = f"{scratch}/events"
    files.write_events(spark, half, table)
    added = files.write_events(spark, rows, table)
    assert added.count() == rows.count() - half.count()
    assert spark.read.parquet(table).select("id").distinct().count() == rows.count()


def test_few_unseen_events_are_found_without_shuffling_rows(spark, scratch, capsys):
    rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.col("id").alias("slot"))
    rows.filter("slot >= 3").write.parquet(f"{scratch}/stored")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the stored ids take
    try:
        unseen = files.unseen_events(spark, rows, spark.read.parquet(f"{scratch}/stored"))
        unseen.explain()
        assert sorted(r.slot for r in unseen.collect()) == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in capsys.readouterr().out


def test_repeated_and_null_ids_are_written_once(spark, scratch):
    day = dt.date(2026, 3, 2)
    def write(*rows):
        events = spark.createDataFrame([(*r, day) for r in rows], "id string, slot long, received_at long, event_date date")
        return sorted(r.slot for r in files.write_events(spark, events, f"{scratch}/events", "received_at").collect())
    assert write(("a", 1, 9), ("a", 2, 8), ("b", 3, 1), (None, 4, 2), (None, 5, 1)) == [2, 3, 5]
    assert write(("a", 6, 0), ("c", 7, 2), ("c", 8, 1)) == [8]
    assert spark.read.parquet(f"{scratch}/events").count() == 4


def test_stored_events_are_read_after_one_checkpoint_of_them(spark, small_dir):
    def size():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(f.stat().st_size for f in Path(root).glob("rdd-*/part-*"))
    start = size()
    Inputs(spark, small_dir).archive_events.checkpoint()
    once = size() - start
    assert queries.read_events(spark, small_dir).count() > 0
    assert 0 < size() - start - once < 1.5 * once


def test_ids_are_stored_and_compared_in_less_than_their_length(spark, scratch):
    events = spark.range(20_000).selectExpr("sha2(string(id), 256) AS id", "id AS slot", "date'2024-05-01' AS event_date")
    table = f"{scratch}/events"
    files.write_events(spark, events.filter("slot < 10000"), table)
    unseen = files.unseen_events(spark, events, spark.read.parquet(table))
    assert sorted(r.slot for r in unseen.collect()) == list(range(10_000, 20_000))
    paths = [str(p) for p in Path(table).rglob("*.parquet")]
    columns = [group.column(0) for p in paths for m in [pq.ParquetFile(p).metadata] for group in
               (m.row_group(i) for i in range(m.num_row_groups))]
    assert {c.path_in_schema for c in columns} == {"id"}
    assert sum(c.total_compressed_size for c in columns) < 0.7 * 64 * 10_000


def test_latest_signatures_exact_under_skew(spark):
    import random
    from eventloom.operators.backfill import latest_signatures
    random.seed(3)
    rows = [("hot", f"s{i:05d}", random.randrange(500)) for i in range(6000)]
    rows += [("cold", f"c{i}", i) for i in range(7)] + rows[:300]  # repeated listings
    df = spark.createDataFrame(rows, "program_id string, signature string, slot bigint").repartition(40)
    got = [(r.program_id, r.signature, r.slot, r.rank) for r in latest_signatures(df, 25).collect()]
    expected = []
    for p in ("hot", "cold"):
        best = {}
        for pid, sig, slot in rows:
            if pid == p:
                best[sig] = max(slot, best.get(sig, slot))
        ordered = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
        expected += [(p, sig, slot, i + 1) for i, (sig, slot) in enumerate(ordered)]
    assert sorted(got) == sorted(expected)


def test_metrics_snapshot_agrees_with_its_parts(spark, small_dir):
    from eventloom.plans import live, metrics
    snap = metrics.metrics_snapshot(spark, small_dir).collect()[0]
    counts = metrics.event_counts(spark, small_dir).collect()
    by_program, by_type = {}, {}
    for r in counts:
        by_program[r.program_id] = by_program.get(r.program_id, 0) + r.events
        by_type[r.event_name] = by_type.get(r.event_name, 0) + r.events
    assert snap.total_events == sum(r.events for r in counts)
    assert dict(snap.events_by_program) == by_program and dict(snap.events_by_type) == by_type
    stats = metrics.decode_stats(spark, small_dir).collect()
    assert snap.decode_failures == sum(r.failures for r in stats)
    tx = metrics.transaction_stats(spark, small_dir).collect()[0]
    assert (snap.total_transactions, snap.failed_transactions) == (tx.total, tx.failed)
    w = live.write_stats(spark, small_dir).collect()[0]
    assert (snap.inserted, snap.duplicate, snap.failed_writes) == (w.inserted, w.duplicate, w.failed)
    rate = metrics.event_rate(spark, small_dir).collect()[0]
    assert abs(snap.events_per_second - rate.rate) < 1e-9
    assert json.loads(snap.json)["events_by_type"] == by_type
