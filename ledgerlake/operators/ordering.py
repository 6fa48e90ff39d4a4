"""Sorting, top-k and global row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def order_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """``ORDER BY`` on one or more keys (range-partitioned sort)."""
    return df.orderBy(*keys)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column], where: Column | None = None, position: str = "position") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 (top-k: each task keeps its best ``n``)."""
    if where is not None:
        df = df.where(where)
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(position, F.row_number().over(w))


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows with their 1-based position in ``order_by``, computed without a single-task window.

    The rows are range-partitioned and sorted, then checkpointed so partition contents are fixed;
    each row's position is its index within its partition plus the row counts of the partitions
    before it. Only the per-partition counts (one row per partition) are broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    )
    return numbered.drop("_part", "_row", "_n", "_first", "_offset")


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on ``cols`` with NULL equal to NULL, keeping one copy of the join columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    joined = left.join(r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{c}" for c in cols])


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "seq", group_size: str | None = None
) -> DataFrame:
    """Rows numbered from 1 within each group of ``keys`` in ``order_by``, spreading every group
    over range partitions so that no task holds a whole group.

    The rows are range-partitioned and sorted on (keys, order), so a hot group spans several
    partitions, and checkpointed so partition contents are fixed. Each row's number is its index
    within its group's part in the partition, plus the rows of the same group in earlier
    partitions. Only a group that starts or ends a partition can continue across partitions, so the
    offsets come from at most two rows per partition, which are broadcast. With ``group_size``,
    the size of the whole group is added as that column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key_cols = [F.col(k) for k in keys]
    ordered = (
        df.orderBy(*[k.asc() for k in key_cols], *order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *keys).orderBy("_row")
    in_part = Window.partitionBy("_part", *keys)
    numbered = ordered.withColumn("_local", F.row_number().over(local)).withColumn("_n", F.count(F.lit(1)).over(in_part))
    ends = ordered.groupBy("_part").agg(
        F.min_by(F.struct(*key_cols), F.col("_row")).alias("_first"), F.max_by(F.struct(*key_cols), F.col("_row")).alias("_last")
    )
    edge_keys = ends.select("_part", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_k")).select("_part", "_k.*")
    edge_rows = _join_null_safe(ordered, F.broadcast(edge_keys), ["_part", *keys], "left_semi")
    edge_counts = edge_rows.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = edge_counts.select(
        "_part", *keys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"), F.sum("_cnt").over(whole).alias("_total")
    )
    out = _join_null_safe(numbered, F.broadcast(offsets), ["_part", *keys], "left")
    out = out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
    if group_size:
        out = out.withColumn(group_size, F.coalesce(F.col("_total"), F.col("_n")).cast("bigint"))
    return out.drop("_part", "_row", "_local", "_n", "_offset", "_total")
