"""Physical plans: filters and partitions pruned at the scan, no Python in the row path, and
statistics entering row-level plans as scalar subqueries rather than joins."""

from __future__ import annotations

import pytest

from ledgerlake.plans import logs, payments, permits, trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [payments.settlement_report, payments.arrival_profile, payments.transaction_timeline, trips.fare_histogram, trips.tip_sigma_band, permits.audit_value_set],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_day_range_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(payments.read_daily_events_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-01-19), LessThanOrEqual(dt,2026-01-22)]" in text


def test_projection_reads_only_needed_columns(spark, sf001):
    text = plan_text(permits.scan_table(spark, sf001))
    assert "ReadSchema: struct<borough:string,category:string,eventid:string,startdatetime:string,subcategoryname:string>" in text
    assert "PushedFilters: [IsNotNull(borough), IsNotNull(category), EqualTo(borough,Brooklyn), EqualTo(category,Television)]" in text


def test_zscore_uses_scalar_subquery_not_join(spark, sf001):
    text = plan_text(trips.fare_zscore_filter(spark, sf001))
    assert "Subquery" in text and "Join" not in text


def test_settlement_aggregates_map_side(spark, sf001):
    text = plan_text(payments.settlement_report(spark, sf001))
    assert "partial_sum" in text
    assert text.count("WindowGroupLimit") >= 4


def test_log_window_reads_only_matching_partitions(spark, sf001):
    df = logs.logs_partitioned_write(spark, sf001)
    text = plan_text(df)
    assert "PartitionFilters: [" in text and "event_hour" in text and "level" in text
    files = df.inputFiles()
    assert files and all("level=ERROR" in f and "event_hour=2026-01-1" in f for f in files)


def test_column_comment_is_stored_with_the_table(spark, sf001):
    df = trips.evolve_columns(spark, sf001)
    assert df.schema["distance"].metadata.get("comment") == trips.DISTANCE_COMMENT


def test_view_reflects_later_appends(spark):
    from ledgerlake.session import work_dir
    from ledgerlake.sources.tables import define_view

    path = work_dir(spark, "test_view_source")
    spark.createDataFrame([(40.0, 1.0), (5.0, 2.0)], "trip_distance double, total_amount double").write.parquet(path)
    view = define_view(spark, "test_long_trips", f"SELECT trip_distance AS distance FROM parquet.`{path}` WHERE trip_distance > 35", ["distance"])
    assert view.count() == 1
    spark.createDataFrame([(50.0, 3.0)], "trip_distance double, total_amount double").write.mode("append").parquet(path)
    assert spark.table("test_long_trips").count() == 2


def test_histograms_count_all_series_in_one_scan(spark, sf001):
    for job in (trips.fare_histogram, trips.tip_histograms):
        df = job(spark, sf001)
        df.collect()
        assert df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("partial_count") == 1


def test_an_arrival_profile_reads_the_raw_rows_once(spark, odd_dir, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    from ledgerlake.payments import profile
    from ledgerlake.sources.payments import read_raw_events

    plans, checkpoint = [], DataFrame.checkpoint

    def watched(self, eager=True):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, eager)

    monkeypatch.setattr(DataFrame, "checkpoint", watched)
    result = profile.arrival_profile(read_raw_events(spark, f"{odd_dir}/payment_events.parquet"))
    assert len(plans) == 1 and plans[0].count("FileScan") == 1 and plans[0].count("Exchange hashpartitioning") == 1
    assert "FileScan" not in result._jdf.queryExecution().executedPlan().toString()
