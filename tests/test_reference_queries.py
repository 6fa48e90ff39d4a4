"""Each job against its reference SQL at sf0.01: same columns, same rows (as multisets)."""

from __future__ import annotations

import pytest

from ledgerlake.plans import commits, logs, payments, permits, reference_sql as ref, streams, trips
from table_checks import assert_same_rows

PAY = ["payment_events"]
PAY_FIX = ["payment_events", "manual_corrections"]
TRIPS = ["taxi_trips"]
LOGS = ["app_logs"]
PERMITS = ["film_permits"]
COMMITS = ["commit_batches"]
ALL = ["payment_events", "manual_corrections", "taxi_trips", "film_permits", "app_logs", "commit_batches"]

CASES = [
    ("settlement_report", payments.settlement_report, PAY),
    ("backfill", payments.backfill, PAY),
    ("bronze_event_log", payments.bronze_event_log, PAY),
    ("schema_evolution_log", payments.schema_evolution_log, PAY),
    ("state_as_of", payments.state_as_of, PAY),
    ("settlement_report_as_of", payments.settlement_report_as_of, PAY),
    ("latest_per_key", payments.latest_per_key, PAY),
    ("project_fact", payments.project_fact_rows, PAY),
    ("parse_timestamps", payments.parse_timestamps, PAY),
    ("read_daily_events", payments.read_daily_events_range, PAY),
    ("quarantine_events", payments.quarantine_events, PAY),
    ("events_by_day_and_method", payments.events_by_day_and_method, PAY),
    ("table_row_counts", payments.table_row_counts, ALL),
    ("large_bank_transfers", payments.large_bank_transfers, PAY),
    ("redelivery_report", payments.redelivery_report, PAY),
    ("correction_audit", payments.correction_audit, PAY),
    ("apply_manual_corrections", payments.apply_manual_corrections, PAY_FIX),
    ("settlement_after_corrections", payments.settlement_after_corrections, PAY_FIX),
    ("transaction_lookup", payments.transaction_lookup, PAY_FIX),
    ("first_corrected_transactions", payments.first_corrected_transactions, PAY),
    ("top_merchants_by_payout", payments.top_merchants_by_payout, PAY),
    ("lookup_audit_trail", payments.lookup_audit_trail, PAY_FIX),
    ("transaction_timeline", payments.transaction_timeline, PAY),
    ("merge_insert_only", payments.merge_insert_only_day, PAY),
    ("merge_upsert", payments.merge_upsert_day, PAY),
    ("arrival_profile", payments.arrival_profile, PAY),
    ("quality_checks", payments.quality_checks, PAY),
    ("stream_ingest", streams.stream_ingest, PAY),
    ("stream_settlement", streams.stream_settlement, PAY),
    ("stream_arrival_profile", streams.stream_arrival_profile, PAY),
    ("stream_log_counts", streams.stream_log_counts, LOGS),
    ("fare_per_distance", trips.fare_per_distance, TRIPS),
    ("fare_histogram", trips.fare_histogram, TRIPS),
    ("tip_histograms", trips.tip_histograms, TRIPS),
    ("column_profile", trips.column_profile, TRIPS),
    ("evolve_columns", trips.evolve_columns, TRIPS),
    ("short_trip_cleanup", trips.short_trip_cleanup, TRIPS),
    ("delete_where", trips.delete_where, TRIPS),
    ("update_where", trips.update_where, TRIPS),
    ("trips_per_hour", trips.trips_per_hour, TRIPS),
    ("column_moments", trips.column_moments, TRIPS),
    ("fare_zscore_filter", trips.fare_zscore_filter, TRIPS),
    ("tip_sigma_band", trips.tip_sigma_band, TRIPS),
    ("long_distance_view", trips.long_distance_view, TRIPS),
    ("negative_amounts_view", trips.negative_amounts_view, TRIPS),
    ("trips_partitioned_by_day", trips.trips_partitioned_by_day, TRIPS),
    ("compact_files", trips.compact_files, TRIPS),
    ("format_epoch_millis", logs.format_epoch_millis, LOGS),
    ("error_stack_summary", logs.error_stack_summary, LOGS),
    ("log_counts_by_hour_level", logs.log_counts_by_hour_level, LOGS),
    ("logs_partitioned_write", logs.logs_partitioned_write, LOGS),
    ("insert_values", logs.insert_values, LOGS),
    ("permits_by_borough", permits.permits_by_borough, PERMITS),
    ("distinct_boroughs", permits.distinct_boroughs, PERMITS),
    ("audit_value_set", permits.audit_value_set, PERMITS),
    ("scan_table", permits.scan_table, PERMITS),
    ("save_as_table", permits.save_as_table, PERMITS),
    ("discard_changes", permits.discard_changes, PERMITS),
    ("stage_changes", permits.stage_changes, PERMITS),
    ("write_audit_publish", permits.write_audit_publish, PERMITS),
    ("validate_schema", commits.validate_schema, COMMITS),
    ("append_rows", commits.append_rows, COMMITS),
    ("create_table", commits.create_table, COMMITS),
    ("upsert_changed", commits.upsert_changed, COMMITS),
    ("upsert_actions", commits.upsert_actions, COMMITS),
]


@pytest.mark.parametrize("name,job,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, tables):
    assert_same_rows(job(spark, sf001), sf001, ref.reference_sql()[name], tables)


@pytest.mark.parametrize("name,job,tables", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, tables):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_dir), odd_dir, ref.reference_sql()[name], tables)


def test_daily_load_equals_reference(spark, sf001):
    assert_same_rows(payments.daily_load(spark, sf001), sf001, ref.CURRENT_STATE_SQL, PAY)
