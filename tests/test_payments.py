"""The payment model on hand-built batches: ordering rules, idempotent loads, crash repair, schema
widening, corrections and settlement. All events below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.payments import audit, pipeline, settlement
from ledgerlake.payments.log import event_log
from ledgerlake.payments.state import current_state
from ledgerlake.session import work_dir
from ledgerlake.sources.payments import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def ev(event_id, txn, etype, ts, day, hour=1, merchant="m-1", amount=100.0, method="CARD", bank=None):
    """One made-up raw event row; ingested_at is inside its dt day."""
    ingested = dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)
    return (event_id, txn, etype, ts, ingested, merchant, "c-1", amount, "NPR", method, etype, bank, "RT1" if bank else None, day)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


BATCHES = [
    ev("e1", "t1", "COMPLETED", "2026-01-01T10:00:00Z", "2026-01-01"),
    ev("e1", "t1", "COMPLETED", "2026-01-01T10:00:00Z", "2026-01-01"),
    ev("e2", "t2", "INITIATED", "2026-01-01T11:00:00Z", "2026-01-01", merchant="m-2"),
    ev("e3", "t2", "COMPLETED", "2026-01-01T11:00:00Z", "2026-01-01", merchant="m-2", amount=50.0),
    ev(None, "t9", "COMPLETED", "2026-01-01T11:00:00Z", "2026-01-01"),
    ev("e8", None, "COMPLETED", "2026-01-01T11:00:00Z", "2026-01-01"),
    ev("e4", "t1", "REFUNDED", "2026-01-02T09:00:00Z", "2026-01-02"),
    ev("e1", "t1", "COMPLETED", "2026-01-01T10:00:00Z", "2026-01-02", hour=5),
    ev("e5", "t3", "COMPLETED", "bad-time", "2026-01-02", merchant="m-3"),
    ev("e6", "t4", "COMPLETED", "2026-01-03T08:00:00+05:45", "2026-01-03", method="BANK_TRANSFER_INSTANT", bank="REF1"),
    ev("e7", "t2", "CHARGEBACK", "2025-12-31T00:00:00Z", "2026-01-03", merchant="m-5", amount=70.0),
]


def test_later_batch_wins_even_with_older_event(spark):
    state = {r.transaction_id: r for r in current_state(event_log(raw_df(spark, BATCHES))).collect()}
    assert state["t2"].status == "CHARGEBACK" and state["t2"].merchant_id == "m-5"
    assert state["t1"].status == "REFUNDED"
    assert state["t3"].last_updated_at is None
    assert state["t4"].last_updated_at == dt.datetime(2026, 1, 3, 2, 15)
    assert set(state) == {"t1", "t2", "t3", "t4"}


def test_equal_times_break_on_event_id(spark):
    rows = [ev("e2", "t", "INITIATED", "2026-01-01T11:00:00Z", "2026-01-01"), ev("e3", "t", "COMPLETED", "2026-01-01T11:00:00Z", "2026-01-01")]
    assert current_state(event_log(raw_df(spark, rows))).first().status == "COMPLETED"


def test_refund_counts_as_minus_its_amount(spark):
    rows = [ev("a", "t", "COMPLETED", "2026-01-01T10:00:00Z", "2026-01-01"), ev("b", "t", "REFUNDED", "2026-01-02T10:00:00Z", "2026-01-02")]
    r = settlement.settlement_report(current_state(event_log(raw_df(spark, rows)))).first()
    assert (float(r.completed_amount), float(r.corrected_amount), float(r.net_payout)) == (0.0, 100.0, -100.0)


def test_settlement_null_amounts_and_other_statuses_add_zero(spark):
    rows = [ev("a", "t", "FAILED", "2026-01-01T10:00:00Z", "2026-01-01"), ev("b", "u", "COMPLETED", "2026-01-01T10:00:00Z", "2026-01-01", amount=None)]
    r = settlement.settlement_report(current_state(event_log(raw_df(spark, rows)))).first()
    assert (float(r.completed_amount), float(r.corrected_amount), float(r.net_payout)) == (0.0, 0.0, 0.0)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_load_equals_backfill_and_reruns_change_nothing(spark):
    raw = raw_df(spark, BATCHES)
    root = work_dir(spark, "test_daily")
    first = _rows(pipeline.daily_load(spark, raw, root))
    log_first = _rows(pipeline.read_log(spark, root))
    again = _rows(pipeline.daily_load(spark, raw, root))
    assert first == again and log_first == _rows(pipeline.read_log(spark, root))
    assert first == _rows(pipeline.backfill(spark, raw, work_dir(spark, "test_backfill")))
    assert first == _rows(current_state(event_log(raw)))
    assert len(log_first) == 7


def test_crash_between_log_and_state_is_repaired(spark):
    raw = raw_df(spark, BATCHES)
    clean_root, crash_root = work_dir(spark, "test_clean"), work_dir(spark, "test_crash")
    clean = _rows(pipeline.daily_load(spark, raw, clean_root))
    pipeline.daily_load(spark, raw, crash_root, days=["2026-01-01"])
    pipeline.load_day(spark, raw, crash_root, "2026-01-02", wide=False, write_state=False)
    assert _rows(pipeline.daily_load(spark, raw, crash_root)) == clean
    assert _rows(pipeline.read_log(spark, crash_root)) == _rows(pipeline.read_log(spark, clean_root))


def test_log_widens_once_when_bank_columns_first_appear(spark):
    raw = raw_df(spark, BATCHES)
    root = work_dir(spark, "test_widen")
    pipeline.daily_load(spark, raw, root)
    narrow = spark.read.parquet(f"{root}/log/dt=2026-01-02").columns
    wide = spark.read.parquet(f"{root}/log/dt=2026-01-03").columns
    assert len(narrow) == 11 and len(wide) == 13
    assert wide[-2:] == ["bank_reference_number", "routing_details"]
    log = pipeline.read_log(spark, root)
    assert log.where(F.col("dt") < "2026-01-03").where(F.col("bank_reference_number").isNotNull()).count() == 0


def test_manual_corrections_change_status_and_time_only(spark):
    state = current_state(event_log(raw_df(spark, BATCHES)))
    corrections = spark.createDataFrame(
        [
            (1, "t3", "REFUNDED", dt.datetime(2026, 2, 1, tzinfo=UTC), "ops-desk-01", None),
            (2, "t3", "CHARGEBACK", dt.datetime(2026, 2, 1, tzinfo=UTC), "ops-desk-01", " late "),
            (2, "t3", "CHARGEBACK", dt.datetime(2026, 2, 1, tzinfo=UTC), "ops-desk-01", " late "),
            (3, "t-missing", "REFUNDED", dt.datetime(2026, 2, 2, tzinfo=UTC), "ops-desk-02", None),
        ],
        "correction_id long, transaction_id string, status string, corrected_at timestamp, requested_by string, reason string",
    )
    out = {r.transaction_id: r for r in audit.apply_manual_corrections(state, corrections).collect()}
    assert out["t3"].status == "CHARGEBACK" and out["t3"].last_event_type == "COMPLETED"
    assert out["t3"].last_updated_at == dt.datetime(2026, 2, 1)
    assert "t-missing" not in out and len(out) == 4
    assert audit.unmatched_corrections(state, corrections).count() == 1


def test_correction_audit_lists_moved_transactions(spark):
    log = event_log(raw_df(spark, BATCHES))
    moved = {r.transaction_id: r for r in audit.correction_audit(current_state(log, "2026-01-01 23:59:59"), current_state(log)).collect()}
    assert set(moved) == {"t1", "t2"}
    assert moved["t1"].status_before == "COMPLETED" and moved["t1"].status_after == "REFUNDED"


def test_timeline_numbers_events_in_order(spark):
    rows = [(r.transaction_id, r.seq, r.event_id, r.is_current) for r in audit.transaction_timeline(event_log(raw_df(spark, BATCHES))).collect()]
    t2 = sorted(x for x in rows if x[0] == "t2")
    assert t2 == [("t2", 1, "e2", False), ("t2", 2, "e3", False), ("t2", 3, "e7", True)]


def test_empty_input(spark):
    raw = raw_df(spark, [])
    assert pipeline.daily_load(spark, raw, work_dir(spark, "test_empty")).count() == 0
    assert settlement.settlement_report(current_state(event_log(raw))).count() == 0


@pytest.mark.parametrize("day", ["2026-01-02", "2026-01-03"])
def test_read_daily_events_prunes_partitions(spark, day):
    from ledgerlake.sources.payments import read_daily_events

    root = work_dir(spark, "test_raw_days")
    raw_df(spark, BATCHES).write.partitionBy("dt").parquet(root)
    df = read_daily_events(spark, root, day, day)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert df.select("dt").distinct().count() == 1
    assert df.count() == sum(1 for r in BATCHES if r[-1] == day)


def test_one_pass_audit_equals_two_states(spark):
    log = event_log(raw_df(spark, BATCHES))
    for t in ["2026-01-01 23:59:59", "2026-01-02 23:59:59"]:
        two = audit.correction_audit(current_state(log, t), current_state(log))
        assert _rows(audit.moved_between(log, t)) == _rows(two)


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_state_merged_on_read_equals_any_compaction(spark, compact_every):
    raw = raw_df(spark, BATCHES)
    root = work_dir(spark, f"test_compact_{compact_every}")
    got = _rows(pipeline.daily_load(spark, raw, root, compact_every=compact_every))
    assert got == _rows(current_state(event_log(raw)))
    for day in ["2026-01-01", "2026-01-02"]:
        assert _rows(pipeline.read_state(spark, root, day)) == _rows(current_state(event_log(raw.where(F.col("dt") <= day))))


def test_log_table_schema_widens_once_in_the_catalog(spark):
    raw = raw_df(spark, BATCHES)
    root = work_dir(spark, "test_log_table")
    spark.sql("DROP TABLE IF EXISTS test_event_log")
    pipeline.daily_load(spark, raw, root, days=["2026-01-01", "2026-01-02"], table="test_event_log")
    assert len(spark.table("test_event_log").columns) == 12
    pipeline.daily_load(spark, raw, root, table="test_event_log")
    pipeline.daily_load(spark, raw, root, table="test_event_log")
    cols = spark.table("test_event_log").columns
    assert len(cols) == 14 and cols[-3:] == ["bank_reference_number", "routing_details", "dt"]
    assert _rows(spark.table("test_event_log").select(*cols[:-1], "dt")) == _rows(pipeline.read_log(spark, root).select(*cols))


def test_settlement_history_matches_report_as_of_each_day(spark, sf001):
    from ledgerlake.plans.payments import _raw

    raw = _raw(spark, sf001)
    log = event_log(raw)
    history = settlement.settlement_history(log).cache()
    for day in ["2026-01-05", "2026-01-16", "2026-01-30"]:
        latest = history.where(F.col("dt") <= day).groupBy("merchant_id").agg(F.max("dt").alias("dt"))
        as_of = history.join(latest, ["merchant_id", "dt"]).where(F.col("transactions") > 0)
        got = _rows(as_of.select("merchant_id", "completed_amount", "corrected_amount", "net_payout"))
        expected = settlement.settlement_report(current_state(log.where(F.col("dt") <= day)))
        assert got == _rows(expected)


def test_log_table_is_registered_when_every_day_is_loaded(spark):
    raw = raw_df(spark, BATCHES)
    root = work_dir(spark, "test_log_table_late")
    pipeline.daily_load(spark, raw, root)
    spark.sql("DROP TABLE IF EXISTS test_event_log_late")
    pipeline.daily_load(spark, raw, root, table="test_event_log_late")
    assert len(spark.table("test_event_log_late").columns) == 14
    assert spark.table("test_event_log_late").count() == pipeline.read_log(spark, root).count()


def test_later_days_replace_state_rows_without_sorting_the_state(spark, capsys):
    from ledgerlake.payments.state import TRACKED_STATE_SCHEMA, replace_touched

    def tracked(*events):
        return spark.createDataFrame([(e, t, "m", None, 1.0, "NPR", "CARD", "COMPLETED", "COMPLETED", None, None, None, dt) for e, t, dt in events], TRACKED_STATE_SCHEMA)

    base = tracked(("e9", "t1", "2026-01-01"), ("e2", "t2", "2026-01-02"))
    later = tracked(("e1", "t1", "2026-01-03"), ("e0", "t1", "2026-01-04"), ("e3", "t3", "2026-01-03"))
    merged = replace_touched(base, later)
    assert sorted((r.transaction_id, r.event_id) for r in merged.collect()) == [("t1", "e0"), ("t2", "e2"), ("t3", "e3")]
    capsys.readouterr()
    merged.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_each_new_base_about_doubles_the_last(spark):
    from ledgerlake.sources.files import list_dirs

    days = [f"2026-01-0{i}" for i in range(1, 6)]
    events = [(f"e{d}", f"t{d}", "COMPLETED", f"{d}T00:00:00Z", None, "m", None, 1.0, "NPR", "CARD", "COMPLETED", None, None, d) for d in days]
    root = work_dir(spark, "test_bases")
    state = pipeline.daily_load(spark, spark.createDataFrame(events, RAW_EVENT_SCHEMA), root, compact_every=1)
    assert sorted(r.transaction_id for r in state.collect()) == [f"t{d}" for d in days]
    assert list_dirs(spark, f"{root}/state/base") == [days[0], days[1], days[3]]
