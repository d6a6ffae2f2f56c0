"""Physical plan shapes the jobs rely on at scale."""

from eventloom.operators import catalog as cat
from eventloom.plans import archive, backfill, queries
from eventloom.plans.inputs import Inputs
from eventloom.sinks import files


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_transform_has_one_shuffle_one_python_stage_and_no_join(spark, small_dir):
    p = plan(Inputs(spark, small_dir).archive_events)
    assert p.count("Exchange ") == 1  # the per-signature deduplication
    assert p.count("ArrowEvalPython") == 1
    assert "Join" not in p
    assert "PushedFilters: [IsNotNull(transaction.signatures), IsNull(meta.err)]" in p


def test_logs_are_not_shuffled(spark, small_dir):
    for df in (Inputs(spark, small_dir).archive_matches, backfill.lookup_transactions(spark, small_dir),
               queries.hot_payer_activity(spark, small_dir)):
        physical = df._jdf.queryExecution().executedPlan().toString().splitlines()
        above = [i for i, line in enumerate(physical) if "Exchange" in line]
        for i in above:  # the operator below an exchange gives the rows that it shuffles
            assert "log_messages" not in physical[i + 1].split("functions=")[0].split("keys=")[-1]
            assert "logs#" not in physical[i + 1]


def test_catalog_build_needs_no_shuffle(spark, small_dir):
    inp = Inputs(spark, small_dir)
    # Only the small local registry frame is broadcast; nothing is shuffled.
    assert "Exchange hashpartitioning" not in plan(cat.event_catalog(inp.current_idls, inp.registry))
    assert "Exchange" not in plan(cat.program_registry(inp.current_idls, inp.table("prefix_args")))


def test_catalog_matches_are_broadcast(spark, small_dir):
    for df in (archive.match_any_program(spark, small_dir), archive.match_catalog(spark, small_dir)):
        p = plan(df)
        assert "BroadcastHashJoin" in p
        assert p.count("SortMergeJoin") <= 1  # match_catalog pairs payloads with listings on signature


def test_top_n_per_program_limits_before_the_shuffle(spark, small_dir):
    p = plan(backfill.latest_signatures(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_slot_range_is_pushed_to_the_stored_table(spark, small_dir, scratch):
    table = f"{scratch}/events"
    files.write_events(spark, Inputs(spark, small_dir).archive_events, table, unique_ids=True)
    df = queries.events_by_slot_range(spark, small_dir, 251_300_000, 251_400_000, events=spark.read.parquet(table))
    p = plan(df)
    assert "GreaterThanOrEqual(slot,251300000)" in p and "LessThanOrEqual(slot,251400000)" in p
    assert "ArrowEvalPython" not in p


def test_selective_lookups_filter_before_decoding(spark, small_dir):
    p = plan(queries.events_by_slot_range(spark, small_dir))
    python_at = p.index("ArrowEvalPython")
    assert p.index("Filter", python_at) > python_at  # the slot filter sits below the decoder


def test_distinct_payer_counts_spread_a_hot_payer(spark, small_dir):
    p = plan(queries.hot_payer_activity(spark, small_dir))
    # Rows are counted per (payer, day, signature) before the shuffle on (payer, day).
    assert "partial_count(distinct signature" in p
    assert p.index("Exchange hashpartitioning(fee_payer") < p.index("keys=[fee_payer#", p.index("partial_count(distinct"))


def test_queries_without_data_do_not_decode(spark, small_dir):
    from eventloom.plans import live, metrics
    for df in (live.write_stats(spark, small_dir), live.merge_live_and_backfill(spark, small_dir),
               metrics.event_rate(spark, small_dir), queries.recent_events(spark, small_dir),
               queries.events_exist(spark, small_dir), metrics.event_gaps(spark, small_dir)):
        assert "ArrowEvalPython" not in plan(df)
