"""Keeping one row per key: first delivery, latest event, distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order_by``.

    Planned as a top-1 window: Spark inserts a partial group limit before the shuffle, so a hot
    key (or many copies of one row) sends at most one row per map task across the network.
    ``order_by`` should be a total order on the rows that may differ, for deterministic results.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Alias of :func:`keep_first` with a descending order: each key's newest row."""
    return keep_first(df, keys, order_by)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL once if present)."""
    return df.select(column).distinct()
