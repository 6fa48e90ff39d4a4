"""Streams over per-day batch files: restarts from the checkpoint equal the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.payments.log import event_log
from ledgerlake.payments.profile import arrival_profile
from ledgerlake.payments.settlement import settlement_report
from ledgerlake.payments.state import current_state
from ledgerlake.session import work_dir
from ledgerlake.sources.payments import read_raw_events
from ledgerlake.streaming import logs as log_streams
from ledgerlake.streaming import payments as streams

import os


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(spark, raw, landing, days):
    for d in days:
        raw.where(F.col("dt") == d).coalesce(1).write.mode("overwrite").parquet(f"{landing}/dt={d}")


def test_ingest_restart_equals_batch(spark, odd_dir):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    days = sorted(r[0] for r in raw.select("dt").distinct().collect())
    root = work_dir(spark, "test_stream")
    landing, tables, ck = f"{root}/landing", f"{root}/tables", f"{root}/ck"
    _land(spark, raw, landing, days[:10])
    first = streams.raw_event_stream(spark, landing, files_per_batch=3)
    streams.stream_ingest(spark, first, tables, ck)
    _land(spark, raw, landing, days[10:])
    again = streams.raw_event_stream(spark, landing, files_per_batch=7)
    state = streams.stream_ingest(spark, again, tables, ck)
    assert rows(state) == rows(current_state(event_log(raw)))
    log = streams.PaymentStreamState(spark, tables).log()
    assert log.count() == log.select("event_id").distinct().count() == event_log(raw).count()


def test_files_in_any_order_give_the_batch_result(spark, odd_dir):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    days = sorted((r[0] for r in raw.select("dt").distinct().collect()), reverse=True)
    root = work_dir(spark, "test_stream_order")
    for part in (days[:12], days[12:]):
        _land(spark, raw, f"{root}/landing", part)
        stream = streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=12)
        state = streams.stream_ingest(spark, stream, f"{root}/tables", f"{root}/ck")
    assert rows(state) == rows(current_state(event_log(raw)))
    assert rows(streams.PaymentStreamState(spark, f"{root}/tables").log()) == rows(event_log(raw))


def test_settlement_and_profile_streams_equal_batch(spark, odd_dir):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    days = sorted(r[0] for r in raw.select("dt").distinct().collect())
    root = work_dir(spark, "test_stream_reports")
    _land(spark, raw, f"{root}/landing", days)
    report = streams.stream_settlement(spark, streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=4), f"{root}/s", f"{root}/sck")
    assert rows(report) == rows(settlement_report(current_state(event_log(raw))))
    profile = streams.stream_arrival_profile(spark, streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=5), f"{root}/p", f"{root}/pck")
    assert rows(profile) == rows(arrival_profile(raw).select(*profile.columns))


def test_log_counts_restart(spark, odd_dir):
    logs = spark.read.parquet(os.path.join(odd_dir, "app_logs.parquet"))
    root = work_dir(spark, "test_log_stream")
    halves = logs.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.mode("overwrite").parquet(f"{root}/landing/part=1")
    log_streams.stream_log_counts(spark, log_streams.log_stream(spark, f"{root}/landing"), f"{root}/t", f"{root}/ck")
    halves[1].write.mode("overwrite").parquet(f"{root}/landing/part=2")
    counts = log_streams.stream_log_counts(spark, log_streams.log_stream(spark, f"{root}/landing"), f"{root}/t", f"{root}/ck")
    from ledgerlake.functions import utc_hour

    expected = logs.groupBy(utc_hour("event_time").alias("event_hour"), "level").agg(F.count(F.lit(1)).alias("lines"))
    assert rows(counts) == rows(expected)


def test_settlement_stream_with_frequent_compaction(spark, odd_dir):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    days = sorted(r[0] for r in raw.select("dt").distinct().collect())
    root = work_dir(spark, "test_stream_compaction")
    _land(spark, raw, f"{root}/landing", days)
    stream = streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=3)
    report = streams.stream_settlement(spark, stream, f"{root}/s", f"{root}/ck", compact_every=2)
    assert rows(report) == rows(settlement_report(current_state(event_log(raw))))
    tables = streams.PaymentStreamState(spark, f"{root}/s")
    assert tables.epochs.committed("state_base")
    assert rows(tables.state()) == rows(current_state(event_log(raw)))


def test_settlement_is_right_for_files_in_any_order(spark, odd_dir):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    days = sorted((r[0] for r in raw.select("dt").distinct().collect()), reverse=True)
    root = work_dir(spark, "test_settlement_order")
    for part in (days[:12], days[12:]):
        _land(spark, raw, f"{root}/landing", part)
        stream = streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=12)
        report = streams.stream_settlement(spark, stream, f"{root}/tables", f"{root}/ck")
    assert rows(report) == rows(settlement_report(current_state(event_log(raw))))


def test_a_micro_batch_reads_no_log(spark, odd_dir, monkeypatch):
    raw = read_raw_events(spark, os.path.join(odd_dir, "payment_events.parquet"))
    root = work_dir(spark, "test_no_log_read")
    _land(spark, raw, f"{root}/landing", ["2026-01-02", "2026-01-03"])
    read, seen = streams.EpochTables.read, []

    def watched(self, name, schema, after=None, below=None):
        if name == "log":
            seen.append((after, below))
        return read(self, name, schema, after, below)

    append = streams.PaymentStreamState.merge_state
    inside = []

    def merged(self, events, epoch):
        inside.extend(seen)
        seen.clear()
        return append(self, events, epoch)

    monkeypatch.setattr(streams.EpochTables, "read", watched)
    monkeypatch.setattr(streams.PaymentStreamState, "merge_state", merged)
    streams.stream_ingest(spark, streams.raw_event_stream(spark, f"{root}/landing", files_per_batch=1), f"{root}/t", f"{root}/ck")
    assert inside == [(-1, 1), (0, 2)]  # each micro-batch reads back its own entries alone
