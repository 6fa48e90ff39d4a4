"""Partition layouts with derived values (day, hour, identity) and reads across layouts.

A layout writes derived partition columns next to the source columns. Because the derivations are
monotone (a day or hour of a timestamp), a range ``lower <= source < upper`` maps to the partition
range ``f(lower) <= p <= f(upper)``, which the reader adds so that Spark prunes partitions while
listing; the predicate on the source column then trims the edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import time_bucket


@dataclass(frozen=True)
class Layout:
    """Partition columns derived from a source timestamp (``unit`` ``day`` or ``hour``) plus identity columns."""

    source: str
    unit: str
    name: str
    identity: Sequence[str] = field(default_factory=tuple)

    def columns(self) -> dict[str, Column]:
        return {self.name: time_bucket(self.source, self.unit)}

    def partition_names(self) -> list[str]:
        return [self.name, *self.identity]

    def window_filter(self, lower, upper) -> Column:
        lo = time_bucket(F.lit(lower).cast("timestamp"), self.unit)
        hi = time_bucket(F.lit(upper).cast("timestamp"), self.unit)
        return (F.col(self.name) >= lo) & (F.col(self.name) <= hi)


def write_layout(df: DataFrame, path: str, layout: Layout, mode: str = "errorifexists", table: str | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by the layout's columns.

    Rows are rebalanced on the partition columns: a large partition is split across tasks by size
    (adaptive execution), small ones are packed together, so few files are written per partition.
    With ``table``, the folder is also registered as a partitioned table in the session catalog
    (an earlier entry of that name is replaced; the files it pointed at are left in place), so
    readers prune partitions from the catalog before listing any files.
    """
    out = df.withColumns(layout.columns())
    writer = out.hint("rebalance", *layout.partition_names()).write.mode(mode).partitionBy(*layout.partition_names())
    if table:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
        writer.format("parquet").option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def _open(spark: SparkSession, path: str, table: str | None) -> DataFrame:
    return spark.table(table) if table else spark.read.parquet(path)


def read_window(spark: SparkSession, path: str, layout: Layout, lower, upper, table: str | None = None) -> DataFrame:
    """Rows of one layout with ``lower <= source < upper``, reading only the partitions in range.

    On a catalog table the partition range is applied to the catalog's partition list; on a bare
    folder Spark lists the folder once and prunes the listed partitions.
    """
    df = _open(spark, path, table).where(layout.window_filter(lower, upper))
    src = F.col(layout.source)
    return df.where((src >= F.lit(lower).cast("timestamp")) & (src < F.lit(upper).cast("timestamp")))


def read_layouts(
    spark: SparkSession, parts: Sequence[tuple], columns: Sequence[str], lower=None, upper=None
) -> DataFrame:
    """One table over data written in several layouts (e.g. before and after a layout change).

    ``parts`` holds ``(path, layout)`` or ``(path, layout, table)``. Each part is read with its own
    partition pruning when a window is given; the parts are stacked by column name on ``columns``.
    """
    frames = []
    for part in parts:
        path, layout = part[0], part[1]
        table = part[2] if len(part) > 2 else None
        if lower is not None:
            df = read_window(spark, path, layout, lower, upper, table)
        else:
            df = _open(spark, path, table)
        frames.append(df.select(*columns))
    return reduce(lambda a, b: a.unionByName(b), frames)
