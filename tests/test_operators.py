"""Operators on small hand-built rows, including odd ones (NULLs, repeats, ties)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlake.functions import parse_iso_timestamp, safe_ratio, utc_date, utc_hour
from ledgerlake.operators import merge, ordering, schema, sets, stats
from ledgerlake.operators.dedup import keep_first

UTC = dt.timezone.utc


def test_parse_iso_timestamp(spark):
    # Made-up event times, several deliberately malformed, with the instants they must give.
    cases = {
        "2026-01-05T19:27:00+05:45": dt.datetime(2026, 1, 5, 13, 42),
        "2026-01-05T13:42:00Z": dt.datetime(2026, 1, 5, 13, 42),
        "2026-01-05T13:42:00.123456Z": dt.datetime(2026, 1, 5, 13, 42, 0, 123456),
        "2026-01-05T13:42:00.5-03:00": dt.datetime(2026, 1, 5, 16, 42, 0, 500000),
        "2026-13-05T10:00:00+00:00": None,
        "2026-02-30T10:00:00+00:00": None,
        "2026-01-05T25:00:00+00:00": None,
        "2026-01-05T13:42:00.1234567Z": None,
        "2026-01-05T13:42:00": None,
        "1767225600": None,
        "N/A": None,
        " 2026-01-05T13:42:00Z": None,
        "2026-01-05T13:42:00Z ": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_iso_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_utc_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 23, 59, 59, tzinfo=UTC),)], "ts timestamp")
    r = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).first()
    assert r.d == dt.date(2026, 1, 5) and r.h == dt.datetime(2026, 1, 5, 23, 0)


def test_safe_ratio_zero_and_null(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (None, 2.0), (10.0, 4.0), (-1.0, -0.0)], "n double, d double")
    got = [r.r for r in df.select(safe_ratio("n", "d", "float").alias("r")).collect()]
    assert got == [None, None, None, 2.5, None]


def test_merge_insert_only_keeps_new_duplicates_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 3), ("c", 3), (None, 9)], "k string, v int")
    once = merge.merge_insert_only(target, source, ["k"])
    assert sorted(once.collect(), key=repr) == sorted(
        [Row(k="a", v=1), Row(k="b", v=2), Row(k="c", v=3), Row(k="c", v=3), Row(k=None, v=9)], key=repr
    )
    twice = merge.merge_insert_only(once, source.where(F.col("k").isNotNull()), ["k"])
    assert twice.count() == once.count()


def test_merge_upsert_replaces_whole_row_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    source = spark.createDataFrame([("a", None, "z"), ("c", 3, None)], "k string, v int, w string")
    out = {r.k: (r.v, r.w) for r in merge.merge_upsert(target, source, ["k"]).collect()}
    assert out == {"a": (None, "z"), "b": (2, "y"), "c": (3, None)}
    bad = spark.createDataFrame([("a", 1, "p"), ("a", 2, "q")], "k string, v int, w string")
    with pytest.raises(Exception, match="repeats key"):
        merge.merge_upsert(target, bad, ["k"]).collect()


def test_update_sees_old_row_and_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(-5.0, 10.0), (3.0, 10.0), (None, 7.0)], "fare double, total double")
    out = merge.update_where(df, {"fare": F.lit(0.0), "total": F.col("total") - F.col("fare")}, F.col("fare") < 0).collect()
    assert [(r.fare, r.total) for r in out] == [(0.0, 15.0), (3.0, 10.0), (None, 7.0)]


def test_delete_keeps_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1.0, None), (-1.0, None), (1.0, 5.0)], "total double, fee double")
    out = merge.delete_where(df, (F.col("total") < 0) | (F.col("fee") > 1)).collect()
    assert [(r.total, r.fee) for r in out] == [(1.0, None)]


def test_keep_first_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("k", 1, "b"), ("k", 1, "a"), ("j", 2, "c")], "k string, n int, s string")
    out = {r.k: r.s for r in keep_first(df, ["k"], [F.col("n").asc(), F.col("s").asc()]).collect()}
    assert out == {"k": "a", "j": "c"}


def test_audit_value_set_detects_missing_and_swapped(spark):
    expected = ["A", "B", "C"]
    same = spark.createDataFrame([("A",), ("B",), ("C",), ("A",)], "v string")
    assert sets.audit_value_set(same, "v", expected).count() == 0
    swapped = spark.createDataFrame([("A",), ("B",), ("c",), (None,)], "v string")
    got = sorted((r.value, r.issue) for r in sets.audit_value_set(swapped, "v", expected).collect() if r.value is not None)
    assert got == [("C", "missing"), ("c", "unexpected")]
    assert sets.audit_value_set(swapped, "v", expected).where(F.col("value").isNull()).first().issue == "unexpected"


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    rows = stats.histogram(df, "x", 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[0]["count"] == 1 and rows[5]["count"] == 1 and rows[9]["count"] == 1
    assert rows[9].upper == 10.0
    flat = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = stats.histogram(flat, "x", 10).orderBy("bin").collect()
    assert rows[0].lower == 1.5 and rows[9].upper == pytest.approx(2.5)
    assert sum(r["count"] for r in rows) == 2


def test_zscore_filter(spark):
    values = [10.0] * 20 + [1000.0, -5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kept = [r.x for r in stats.zscore_filter(df, "x").collect()]
    assert sorted(kept) == [10.0] * 20
    constant = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert stats.zscore_filter(constant, "x").count() == 0


def test_sigma_band_is_measured_from_zero(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 3.0, 100.0]], "x double")
    s = df.select(F.stddev_pop("x")).first()[0]
    kept = sorted(r.x for r in stats.sigma_band_filter(df, "x").collect())
    assert kept == sorted(v for v in [1.0, 2.0, 3.0, 100.0] if v < 3 * s)


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g")).repartition(7)
    got = {(r.v, r.g): r.position for r in ordering.number_rows(df, [F.col("v").asc(), F.col("g").asc()]).collect()}
    assert sorted(got.values()) == list(range(1, 5001))
    ordered = sorted(got, key=lambda k: (k[0], k[1]))
    assert [got[k] for k in ordered] == list(range(1, 5001))


def test_conform_schema_adds_typed_nulls(spark):
    from pyspark.sql import types as T

    target = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()), T.StructField("c", T.StringType())])
    df = spark.createDataFrame([("x", 1)], "a string, b long")
    out = schema.conform_schema(df, target)
    assert out.schema == target and out.first() == Row(a="x", b=1.0, c=None)


def test_evolve_columns_renames_moves_and_comments(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], "id long, fare_amount double, x double, trip_distance double")
    out = schema.evolve_columns(df, rename={"fare_amount": "fare", "trip_distance": "distance"}, after={"distance": "fare"}, comments={"distance": "miles"})
    assert out.columns == ["id", "fare", "distance", "x"]
    assert out.schema["distance"].metadata["comment"] == "miles"
    assert out.first() == Row(id=1, fare=2.0, distance=4.0, x=3.0)


def test_validate_schema_reports_nulls_and_unknown_columns(spark):
    from pyspark.sql import types as T

    required = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)])
    df = spark.createDataFrame([(1, 1, None, "x"), (1, 2, "a", "y"), (2, None, None, "z")], "seq int, id long, name string, extra string")
    got = sorted((r.seq, r.column_name, r.null_rows) for r in schema.validate_schema(df, required, ["seq"]).collect())
    assert got == [(1, "extra", None), (1, "name", 1), (2, "extra", None), (2, "id", 1), (2, "name", 1)]


def test_upsert_changed_actions_and_conflicts(spark):
    rows = [
        (1, 1, "a", 10), (1, 2, "b", 20), (1, 2, "b", 20),
        (2, 1, "a", 10), (2, 2, "B", 20), (2, 3, None, 30),
        (3, 1, "a", 10), (3, 3, "c", 30),
    ]
    df = spark.createDataFrame(rows, "seq long, id long, name string, n long")
    applied = merge.upsert_changed(df, ["id"], "seq", ["id", "name", "n"])
    acts = sorted((r.seq, r.id, r.action) for r in applied.collect())
    assert acts == [(1, 1, "inserted"), (1, 2, "inserted"), (2, 1, "unchanged"), (2, 2, "updated"), (3, 1, "unchanged"), (3, 3, "inserted")]
    final = {r.id: (r.name, r.last_changed_seq) for r in merge.upsert_final(applied, ["id"], "seq").collect()}
    assert final == {1: ("a", 1), 2: ("B", 2), 3: ("c", 3)}
    conflict = spark.createDataFrame([(1, 1, "a", 10), (1, 1, "z", 10)], "seq long, id long, name string, n long")
    with pytest.raises(Exception, match="repeats key"):
        merge.upsert_changed(conflict, ["id"], "seq", ["id"]).collect()


def test_array_and_map_expressions(spark, sf001):
    from ledgerlake.plans.logs import array_map_exprs

    rows = array_map_exprs(spark, sf001).collect()
    assert rows and all(r.attribute_level == r.level == r.attributes["level"] for r in rows)
    assert all(len(r.stack_ends) in (0, 2) for r in rows)


def test_literal_collections(spark):
    from ledgerlake.functions import literal_array, literal_map, map_value

    r = spark.range(1).select(
        literal_array(["a", "b"]).alias("a"), literal_array([]).alias("e"), literal_array(None).alias("n"),
        map_value(literal_map({"added-records": "3"}), "added-records").alias("v"), map_value(literal_map({"k": "1"}), "missing").alias("m"),
    ).first()
    assert (r.a, r.e, r.n, r.v, r.m) == (["a", "b"], [], None, "3", None)


def test_number_within_groups_splits_hot_groups(spark):
    from pyspark.sql import Window

    hot = spark.range(0, 6000).select(F.lit("hot").alias("k"), (F.col("id") * 7 % 6000).alias("o"))
    cold = spark.range(0, 900).select(F.concat(F.lit("c"), (F.col("id") % 300).cast("string")).alias("k"), F.col("id").alias("o"))
    odd = spark.range(0, 3000).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("o"))
    df = hot.unionByName(cold).unionByName(odd).repartition(5)
    got = ordering.number_within_groups(df, ["k"], [F.col("o").asc()], "seq", group_size="n")
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o"))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("k"))
    )
    assert sorted(map(tuple, got.select("k", "o", "seq", "n").collect()), key=repr) == sorted(
        map(tuple, expected.select("k", "o", "seq", "n").collect()), key=repr
    )


def test_table_writers_and_by_name_appends(spark):
    from pyspark.sql import types as T

    from ledgerlake.session import work_dir
    from ledgerlake.sources.files import write_partitioned
    from ledgerlake.sources.tables import append_rows, create_table

    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)])
    create_table(spark, "ledger.test_commits", schema, replace=True, location=work_dir(spark, "test_commits_table"))
    batch = spark.createDataFrame([("b", 2), ("a", 1)], "name string, id long")
    append_rows(batch, "ledger.test_commits")
    append_rows(batch, "ledger.test_commits")
    assert sorted(map(tuple, spark.table("ledger.test_commits").collect())) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]

    path = work_dir(spark, "test_partitioned")
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 5, tzinfo=UTC), 1), (dt.datetime(2026, 1, 2, 5, tzinfo=UTC), 2)], "ts timestamp, v int")
    write_partitioned(df, path, {"day": utc_date("ts")})
    back = spark.read.parquet(path).where(F.col("day") == F.lit("2026-01-02").cast("date"))
    assert [r.v for r in back.collect()] == [2]


def test_order_rows_and_union_by_name(spark):
    a = spark.createDataFrame([(2, "x"), (1, None)], "k int, v string")
    assert [r.k for r in ordering.order_rows(a, F.col("k").asc()).collect()] == [1, 2]
    wide = spark.createDataFrame([(3, "y", 9.5)], "k int, v string, extra double")
    out = schema.union_schema_by_name(a, wide)
    assert out.columns == ["k", "v", "extra"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(2, "x", None), (1, None, None), (3, "y", 9.5)], key=repr)
