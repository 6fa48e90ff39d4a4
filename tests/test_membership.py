"""Bloom filters as tables, and the daily load that looks events up through them."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.membership import build_filters, possible_groups
from ledgerlake.payments import pipeline
from ledgerlake.payments.log import event_log
from ledgerlake.payments.state import current_state
from ledgerlake.session import ensure_checkpoint_dir, work_dir
from ledgerlake.sources.payments import read_raw_events


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_filters_pass_every_id_held_and_few_others(spark):
    held = spark.range(20_000).select(F.when(F.col("id") < 15_000, "a").otherwise("b").alias("g"), F.concat(F.lit("e"), "id").alias("id"))
    filters = build_filters(held.unionByName(spark.createDataFrame([("a", None)], "g string, id string")), "g", "id")
    assert filters.where("g = 'a'").count() > 1
    asked = held.select("id").unionByName(spark.range(20_000).select(F.concat(F.lit("x"), "id").alias("id")))
    found = possible_groups(asked, "id", filters, "g").cache()
    assert found.join(held, ["id", "g"], "left_semi").count() == 20_000
    assert found.count() - 20_000 < 40
    assert possible_groups(asked, "id", filters.where("false"), "g").count() == 0


def test_a_later_run_reads_only_days_whose_filter_an_event_passes(spark, odd_dir):
    ensure_checkpoint_dir(spark)
    raw = read_raw_events(spark, f"{odd_dir}/payment_events.parquet")
    days = pipeline.batch_days(raw)[:6]
    raw, root = raw.where(F.col("dt").isin(days)), work_dir(spark, "test_day_filters")
    pipeline.daily_load(spark, raw, root, days=[days[1], days[2], days[4]])
    again = raw.where(F.col("dt") == days[2]).where("event_id IS NOT NULL AND transaction_id IS NOT NULL")
    logged = spark.read.parquet(f"{pipeline.log_path(root)}/dt={days[2]}").select("event_id")
    one = again.join(logged, "event_id", "left_semi").limit(1).select("event_id", "dt")
    found = pipeline.logged_copies(spark, root, one, [days[1], days[2], days[4]])
    assert rows(found) == rows(one)
    filters = [part.split("]")[0] for part in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1:]]
    assert filters and all(f"= {days[2]})" in part for part in filters)
    for day in (days[5], days[0], days[3]):  # each in a run of its own, late days included
        pipeline.daily_load(spark, raw, root, days=[day])
    assert rows(pipeline.read_log(spark, root)) == rows(event_log(raw))
    assert rows(pipeline.read_state(spark, root)) == rows(current_state(event_log(raw)))
