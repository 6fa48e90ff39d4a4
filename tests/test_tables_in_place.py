"""Tables changed in place: overwrites, renamed and new columns, compacted files; and the model of tips."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.history import ChangeTable
from ledgerlake.layout import compact_files, file_stats
from ledgerlake.operators.regression import feature_contributions
from ledgerlake.operators.schema import SchemaViolation
from ledgerlake.session import work_dir
from ledgerlake.sources import append_rows, create_table, overwrite_table
from ledgerlake.sources.tables import overwrite_with_column, require_columns


@pytest.fixture
def prices(spark):
    """A table of two required columns with three rows."""
    name = "prices_in_place"
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("price", T.DoubleType(), False)])
    create_table(spark, name, schema, replace=True, location=work_dir(spark, "prices"))
    append_rows(spark.createDataFrame([(1, 1.5), (2, 2.5), (2, 2.5)], "id long, price double"), name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_overwrite_by_rows_read_from_the_table(spark, prices):
    before = spark.table(prices)
    out = overwrite_table(before.where("id = 2").withColumn("price", F.col("price") * 2), prices)
    assert sorted(map(tuple, out.collect())) == [(2, 5.0), (2, 5.0)]
    assert before.count() == 3  # a query planned before still reads the old files
    assert overwrite_table(out.limit(0), prices).count() == 0


def test_refused_and_stopped_overwrites_keep_the_old_rows(spark, prices):
    rows = spark.createDataFrame([(1, None)], "id long, price double")
    for write in (append_rows, overwrite_table):
        with pytest.raises(SchemaViolation, match="price: 1 NULL"):
            write(rows, prices)
        with pytest.raises(SchemaViolation, match="unknown column"):
            write(spark.table(prices).withColumn("more", F.lit(1)), prices)
    with pytest.raises(Exception, match="stops midway"):
        overwrite_table(spark.table(prices).withColumn("id", F.when(F.col("id") > 1, F.raise_error(F.lit("stops midway")).cast("long")).otherwise(1)), prices)
    assert spark.table(prices).count() == 3


def test_a_new_column_that_writes_must_fill(spark, prices):
    overwrite_with_column(spark, prices, "half", F.col("price") / 2)
    require_columns(spark, prices, ["half"])
    assert spark.table(prices).agg(F.sum("half")).first()[0] == 3.25
    with pytest.raises(SchemaViolation, match="half: 1 NULL"):
        append_rows(spark.createDataFrame([(3, 1.0)], "id long, price double"), prices)


def test_columns_change_without_a_copy(spark):
    table = ChangeTable(spark, work_dir(spark, "columns"))
    table.append(spark.createDataFrame([(1, 10.0, "x"), (2, 20.0, None)], "id long, a double, b string"))
    files = set(glob.glob(f"{table.changes_path}/**/*.parquet", recursive=True))
    table.change_columns(rename={"a": "b", "b": "a"}, after={"id": "a"}, comments={"b": "a number"})  # the two swap names
    assert set(glob.glob(f"{table.changes_path}/**/*.parquet", recursive=True)) == files
    assert table.columns() == ["b", "a", "id"] and table.read().schema["b"].metadata["comment"] == "a number"
    table.append(spark.createDataFrame([(3, "y", 30.0)], "id long, a string, b double"))
    table.change_columns(rename={"b": "c"}, add={"b": "int"})
    table.update_where({"b": F.lit(7)}, "c >= 20")
    table.delete_where("a IS NULL")
    assert sorted(map(tuple, table.read().select("id", "a", "c", "b").collect())) == [(1, "x", 10.0, None), (3, "y", 30.0, 7)]
    assert sorted(map(tuple, table.read(2).select("id", "c", "b").collect())) == [(1, 10.0, None), (2, 20.0, None), (3, 30.0, None)]
    assert "GreaterThanOrEqual(a,20.0)" in table.read(2).where("c >= 20")._jdf.queryExecution().toString()
    table.stage("all", table.removal_of("true"))
    assert table.read_staged("all").isEmpty()
    table.publish("all")
    table.rollback(1)
    assert sorted(r["c"] for r in table.read().collect()) == [10.0, 20.0]
    with pytest.raises(ValueError, match="no column"):
        table.append(spark.range(1).withColumn("other", F.lit(1)))
    with pytest.raises(ValueError, match="same name"):
        table.change_columns(rename={"c": "a"})


def test_compaction_packs_files_without_a_shuffle(spark):
    source, target = work_dir(spark, "many_files"), work_dir(spark, "few_files")
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(20).write.parquet(source)
    total = sum(map(os.path.getsize, glob.glob(f"{source}/*.parquet")))
    out = compact_files(spark, source, target, target_bytes=total // 4)
    assert 4 <= len(glob.glob(f"{target}/*.parquet")) <= 5
    assert out.exceptAll(rows).isEmpty() and out.count() == 40_000
    one = work_dir(spark, "one_file")
    compact_files(spark, target, one)
    assert len(glob.glob(f"{one}/*.parquet")) == 1
    again = compact_files(spark, one, work_dir(spark, "split_file"), target_bytes=total // 4)  # one row group, several files
    assert again.select("_metadata.file_path").distinct().count() in (4, 5)


def test_file_statistics_by_their_definition(spark):
    path = work_dir(spark, "files")
    spark.createDataFrame([(1, None), (5, 2.0)], "a int, b double").coalesce(1).write.parquet(path)
    spark.createDataFrame([(-3, None)], "a int, b double").coalesce(1).write.mode("append").parquet(path)
    found = {r["file_name"]: r for r in file_stats(spark.read.parquet(path), ["b"], ["a", "b"]).collect()}
    assert {os.path.basename(f): os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet")} == {n: r["bytes"] for n, r in found.items()}
    assert sorted((r["rows"], r["null_b"], r["min_a"], r["max_a"]) for r in found.values()) == [(1, 1, -3, -3), (2, 1, 1, 5)]


def test_contributions_equal_those_of_plain_least_squares(spark):
    random = np.random.default_rng(5)
    rows = [(float(a), float(a * 2 if i % 50 else a), int(k), float(3 * a - k * k + e)) for i, (a, k, e) in enumerate(
        zip(random.normal(100, 3, 400), random.integers(0, 4, 400), random.normal(0, 1, 400), strict=True))]
    odd = [(None, 1.0, 1, 1.0), (1.0, float("nan"), 1, 1.0), (1.0, 1.0, None, 1.0), (1.0, 1.0, 1, float("inf"))]
    df = spark.createDataFrame(rows + odd, "a double, b double, k int, y double").withColumn("same", F.lit(0.1))
    got = {r["feature"]: r for r in feature_contributions(df, F.col("y"), ["a", "b", "same"], ["k"]).collect()}
    a, b, k, y = (np.array(c) for c in zip(*rows, strict=True))
    design = {"a": [a], "b": [b], "same": [a * 0 + 0.1], "k": [(k == v) * 1.0 for v in range(4)]}

    def error(left: str | None) -> float:
        x = np.column_stack([np.ones(len(y)), *[c for name, cs in design.items() if name != left for c in cs]])
        return float(np.mean((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2))

    for name, row in got.items():
        assert row["error_all"] == pytest.approx(error(None), rel=1e-6) and row["error_without"] == pytest.approx(error(name), rel=1e-6)
    assert len(got) == 4
    assert feature_contributions(df.limit(0), F.col("y"), ["a"], ["k"]).where("error_all IS NULL").count() == 2
