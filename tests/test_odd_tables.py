"""Every read-only query runs on the odd tables (nulls, repeated rows, repeated keys) with its columns."""

import pytest

from eventloom.plans import archive, backfill, live, maintenance, metrics, queries, schemas

READ_ONLY = [
    schemas.read_idls, schemas.idl_file_report, schemas.program_registry, schemas.event_catalog,
    schemas.with_event_name, archive.read_transactions, archive.successful_transactions, archive.at_commitment,
    archive.mentioning_programs, archive.extract_payloads, archive.split_payloads, archive.match_catalog,
    archive.match_any_program, archive.with_event_index, archive.with_event_time, archive.with_event_id,
    archive.decode_events, archive.with_decode_fallback, archive.reject_report, archive.unknown_discriminators,
    backfill.deployed_programs, backfill.latest_signatures, backfill.pending_signatures,
    backfill.lookup_transactions, live.dedup_live, live.new_live_events, live.merge_live_and_backfill,
    live.live_missed_transactions, live.write_stats, metrics.event_counts, metrics.event_totals,
    metrics.transaction_stats, metrics.event_rate, metrics.ingest_health, metrics.decode_stats,
    metrics.ingest_latency_quantiles, metrics.redelivery_stats, metrics.program_activity_summary,
    metrics.multi_program_events, metrics.event_gaps, queries.events_by_slot_range, queries.events_by_name,
    queries.recent_events, queries.events_by_program, queries.filter_by_field, queries.events_from_sender,
    queries.typed_transfers, queries.typed_events, queries.transfers_above_amount,
    queries.transfer_volume_by_sender, queries.daily_event_volume, queries.hot_payer_activity,
    queries.settlement_memo_search, queries.first_event_per_signature, queries.events_exist,
    maintenance.check_identifiers, maintenance.redecode_events,
]


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda f: f.__name__)
def test_runs_on_odd_tables(spark, odd_dir, query):
    df = query(spark, odd_dir)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
