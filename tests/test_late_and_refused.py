"""Days that arrive late, interrupted and repeated loads, refused writes, and streams over folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import parse_iso_timestamp
from ledgerlake.history import ChangeTable
from ledgerlake.operators.schema import SchemaViolation, require_schema
from ledgerlake.payments import pipeline
from ledgerlake.payments.profile import quality_checks
from ledgerlake.plans import commits, payments, streams
from ledgerlake.sources.payments import RAW_EVENT_SCHEMA, read_raw_events
from ledgerlake.sources.tables import append_rows
from ledgerlake.streaming.payments import raw_event_stream


def _event(event: str, transaction: str, day: int, status: str = "COMPLETED") -> tuple:
    text = f"2026-01-{day:02d}"
    row = {
        "event_id": event, "transaction_id": transaction, "event_type": status, "event_timestamp": f"{text}T10:00:00Z",
        "ingested_at": dt.datetime(2026, 1, day, 11), "merchant_id": "m-1", "amount": 1.0, "currency": "NPR",
        "payment_method": "CARD", "status": status, "dt": text,
    }
    return tuple(row.get(f) for f in RAW_EVENT_SCHEMA.fieldNames())


def _root() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-test-") + "/tables"


def _state(df) -> list:
    return sorted(df.select("transaction_id", "status", "last_updated_at").collect())


def test_a_late_day_gives_the_state_of_loading_in_order(spark):
    rows = [_event(f"e{d}", f"t{d}", d) for d in range(1, 6)] + [_event("x", "t1", 2, "REFUNDED"), _event("y", "t2", 4, "REFUNDED")]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    days = [f"2026-01-{d:02d}" for d in range(1, 6)]
    in_order, late = _root(), _root()
    expected = _state(pipeline.daily_load(spark, raw, in_order, compact_every=2))
    for day in (days[0], days[2], days[3], days[1], days[4]):
        pipeline.daily_load(spark, raw, late, days=[day], compact_every=2)
    assert _state(pipeline.read_state(spark, late)) == expected
    assert sorted(pipeline.read_log(spark, late).select("event_id").collect()) == sorted(pipeline.read_log(spark, in_order).select("event_id").collect())
    assert os.listdir(f"{late}/state/base"), "runs of one day each are compacted too"


def test_an_event_already_logged_isnt_logged_again_by_a_late_day(spark):
    raw = spark.createDataFrame([_event("e", "t", 2), _event("e", "t", 3), _event("f", "u", 2)], RAW_EVENT_SCHEMA)
    root = _root()
    pipeline.daily_load(spark, raw, root, days=["2026-01-03"])
    state = pipeline.daily_load(spark, raw, root, days=["2026-01-02"])
    assert sorted(r.event_id for r in pipeline.read_log(spark, root).collect()) == ["e", "f"]
    assert sorted(r.transaction_id for r in state.collect()) == ["t", "u"]


def test_days_in_any_order_give_one_log_and_state(spark):
    """Events that come on several days, with copies that differ, a refund in between, and a manual correction."""
    rows = [_event("e", "t", day) for day in (1, 3, 5)] + [_event("r", "t", 2, "REFUNDED"), _event("f", "u", 2), _event("f", "u", 4, "FAILED")]
    rows += [_event(f"own{day}", f"own{day}", day) for day in range(1, 6)]
    raw, days = spark.createDataFrame(rows, RAW_EVENT_SCHEMA), [f"2026-01-{d:02d}" for d in range(1, 6)]
    in_order = _root()
    expected = _state(pipeline.daily_load(spark, raw, in_order, compact_every=2))
    log = sorted(pipeline.read_log(spark, in_order).collect(), key=repr)
    desk = spark.createDataFrame([(1, "u", "CHARGEBACK", dt.datetime(2026, 2, 1))], "correction_id long, transaction_id string, status string, corrected_at timestamp")
    for order in ((5, 4, 3, 2, 1), (3, 5, 2, 4, 1)):
        root = _root()
        for number, day in enumerate(order):
            pipeline.daily_load(spark, raw, root, days=[days[day - 1]], compact_every=2)
            if number == 1:
                before = {r.transaction_id: r.status for r in pipeline.correct_state(spark, root, desk, "desk").collect()}
        state = {r.transaction_id: r for r in pipeline.read_state(spark, root).collect()}
        assert state["u"].status == ("CHARGEBACK" if "u" in before else "COMPLETED")
        others = [(t, s, at) for t, s, at in expected if t != "u"]
        assert [(t, s, at) for t, s, at in _state(pipeline.read_state(spark, root)) if t != "u"] == others
        assert sorted(pipeline.read_log(spark, root).collect(), key=repr) == log


@pytest.mark.parametrize("backfilled", [False, True])
def test_a_late_day_that_stopped_half_way_is_loaded_again(spark, monkeypatch, backfilled):
    raw = spark.createDataFrame([_event(f"e{d}", f"t{d}", d) for d in (1, 2, 3)] + [_event("e3", "t3", 2)], RAW_EVENT_SCHEMA)
    expected, root = _state(pipeline.backfill(spark, raw, _root())), _root()
    others = raw.where("dt != '2026-01-02'")
    (pipeline.backfill if backfilled else pipeline.daily_load)(spark, others, root)

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("fold_late_day", "_day_delta"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(pipeline, step, stop)
            pipeline.daily_load(spark, raw, root)
    assert _state(pipeline.daily_load(spark, raw, root)) == expected
    assert pipeline.read_log(spark, root).count() == 3


def test_a_day_is_not_joined_with_the_log(spark):
    raw = spark.createDataFrame([_event("e", "t", 1), _event("e", "t", 2), _event("f", "u", 2)], RAW_EVENT_SCHEMA)
    root = _root()
    pipeline.daily_load(spark, raw, root, days=["2026-01-01"])
    repeated = pipeline.first_days(spark, raw, root, ["2026-01-02"]).checkpoint()
    assert [tuple(r) for r in repeated.collect()] == [("e", "2026-01-01")]
    new = pipeline.new_log_events(raw, "2026-01-02", repeated)
    assert [r.event_id for r in new.collect()] == ["f"]
    assert "FileScan" not in new._jdf.queryExecution().executedPlan().toString()


def test_a_daily_load_after_a_backfill_keeps_its_partitions(spark):
    raw = spark.createDataFrame([_event("e", "t", 1), _event("f", "u", 2)], RAW_EVENT_SCHEMA)
    root = _root()
    os.makedirs(f"{root}/log/_temporary")  # what an interrupted backfill leaves
    expected = _state(pipeline.backfill(spark, raw, root))
    files = sorted(os.listdir(f"{root}/log/dt=2026-01-01"))
    assert _state(pipeline.daily_load(spark, raw, root)) == expected
    assert sorted(os.listdir(f"{root}/log/dt=2026-01-01")) == files


def test_timestamps_with_a_line_end_are_malformed(spark):
    texts = ["2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z\n", "2026-01-01T00:00:00Z\r\n"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_timestamp("t").isNull()).collect()
    assert [r[0] for r in parsed] == [False, True, True]


@pytest.mark.parametrize("job", ["stream_ingest", "stream_log_counts"])
def test_streams_read_tables_stored_as_folders(spark, sf001, job):
    folder = tempfile.mkdtemp(prefix="ledgerlake-test-")
    for table in ("payment_events", "app_logs"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    stream, held = getattr(streams, job), spark.sparkContext._jsc.getPersistentRDDs().size()
    split, single = stream(spark, folder), stream(spark, sf001)
    assert split.count() == single.count() > 0 and split.exceptAll(single).isEmpty()
    if job == "stream_ingest":
        assert split.exceptAll(payments.backfill(spark, sf001)).isEmpty()
        assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held


def test_bad_writes_are_refused(spark):
    good = spark.createDataFrame([(1, "a", "Open", 1, 1)], commits.COMMITS_SCHEMA.fieldNames())
    assert require_schema(good, commits.COMMITS_SCHEMA).count() == 1
    for bad in (good.withColumn("other", F.lit(1)), good.withColumn("name", F.lit(None).cast("string")), good.drop("state")):
        with pytest.raises(SchemaViolation):
            require_schema(bad, commits.COMMITS_SCHEMA)
    good.write.mode("overwrite").option("path", _root()).saveAsTable("refusing")
    with pytest.raises(ValueError, match="other"):
        append_rows(good.withColumn("other", F.lit(1)), "refusing")


def test_refused_batches_are_split(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/commit_batches.parquet").toPandas()
    raw["bad"] = raw.isna().any(axis=1)
    expected = raw.groupby("load_seq").bad.agg(["sum", "size"])
    rows = commits.refuse_bad_writes(spark, sf001).orderBy("load_seq").collect()
    assert [r.rows_set_aside for r in rows] == expected["sum"].tolist()
    assert [r.rows_written for r in rows] == (expected["size"] - expected["sum"]).tolist()
    assert [r.refused for r in rows] == (expected["sum"] > 0).tolist()
    assert rows[-1].table_rows == (~raw.bad).sum()


def test_stage_names_come_again_and_expiry_keeps_fresh_stages(spark):
    table = ChangeTable(spark, _root())
    for n in range(3):
        table.append(spark.range(n, n + 1))
    table.stage("change", table.removal_of("id = 0"))
    table.discard("change")
    table.stage("change", table.removal_of("id = 1"))
    assert sorted(r.id for r in table.read_staged("change").collect()) == [0, 2]
    shorter = table.expire(_root(), dt.datetime(2100, 1, 1))
    assert sorted(r.id for r in shorter.read_staged("change").collect()) == [0, 2]


def test_a_publish_tried_again_adds_nothing(spark, monkeypatch):
    table = ChangeTable(spark, _root())
    table.append(spark.range(4))
    table.stage("more", spark.range(4, 6).withColumn("_sign", F.lit(1)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ChangeTable, "_log_stage", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        table.publish("more")
    assert table.publish("more") == 2 and table.current_version() == 2
    assert sorted(r.id for r in table.read().collect()) == list(range(6)) and table.staged().count() == 0


def test_only_removed_rows_are_grouped(spark):
    table = ChangeTable(spark, _root())
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b"), (2, "b"), (None, None)], "k long, v string")
    table.append(rows)
    table.commit(rows.where("k = 2").limit(1).withColumn("_sign", F.lit(-1)), "delete")
    assert sorted(map(tuple, table.read().collect()), key=repr) == [(1, None), (1, None), (2, "b"), (None, None)]


def test_corrections_reach_the_stored_state_once(spark):
    raw = spark.createDataFrame([_event(f"e{d}", f"t{d}", d) for d in range(1, 4)] + [_event("late", "t1", 4, "CHARGEBACK")], RAW_EVENT_SCHEMA)
    root, at = _root(), dt.datetime(2026, 2, 1)
    columns = "correction_id long, transaction_id string, status string, corrected_at timestamp"
    desk = spark.createDataFrame([(1, "t1", "REFUNDED", at), (2, "t2", "REFUNDED", at), (3, "unknown", "REFUNDED", at), (4, None, "REFUNDED", at)], columns)
    assert pipeline.correct_state(spark, root, desk, "early").count() == 0, "nothing is loaded yet"
    days = [f"2026-01-{d:02d}" for d in range(1, 5)]
    pipeline.daily_load(spark, raw, root, days=[days[0], days[2]])

    def statuses(df) -> dict:
        return {r.transaction_id: r.status for r in df.collect()}

    assert statuses(pipeline.correct_state(spark, root, desk, "first")) == {"t1": "REFUNDED", "t3": "COMPLETED"}
    pipeline.daily_load(spark, raw, root, days=[days[1]])
    assert statuses(pipeline.read_state(spark, root)) == {"t1": "REFUNDED", "t2": "COMPLETED", "t3": "COMPLETED"}
    pipeline.daily_load(spark, raw, root, days=[days[3]])
    expected = {"t1": "CHARGEBACK", "t2": "COMPLETED", "t3": "COMPLETED"}
    assert statuses(pipeline.correct_state(spark, root, desk, "first")) == expected, "a batch counts once"
    assert statuses(pipeline.correct_state(spark, root, desk, "second")) == {"t1": "REFUNDED", "t2": "REFUNDED", "t3": "COMPLETED"}
    with pytest.raises(ValueError, match="not a name"):
        pipeline.correct_state(spark, root, desk, "a~b")


def test_json_folders_load_like_parquet(spark):
    raw = spark.createDataFrame([_event(f"e{d}", f"t{d % 2}", d) for d in range(1, 5)] + [_event(None, "t1", 2)], RAW_EVENT_SCHEMA)
    folder = _root()
    raw.write.partitionBy("dt").json(folder)
    read = read_raw_events(spark, folder, "json")
    assert sorted(read.collect(), key=repr) == sorted(raw.collect(), key=repr)
    assert _state(pipeline.daily_load(spark, read, _root())) == _state(pipeline.daily_load(spark, raw, _root()))
    seen = _root()
    stream = raw_event_stream(spark, folder, file_format="json").writeStream.format("parquet")
    stream.option("checkpointLocation", f"{seen}-progress").trigger(availableNow=True).start(seen).awaitTermination()
    assert sorted(spark.read.parquet(seen).select(*raw.columns).collect(), key=repr) == sorted(raw.collect(), key=repr)


def test_an_empty_table_passes_no_row_count_check(spark):
    checks = {r.check_name: (r.observed, r.passed) for r in quality_checks(spark.createDataFrame([], RAW_EVENT_SCHEMA)).collect()}
    assert len(checks) == 8 and checks.pop("raw_rows") == (0, False)
    assert set(checks.values()) == {(0, True)}
