"""Per-file and per-partition statistics, and compaction toward a target file size.

Statistics come from Spark's hidden ``_metadata`` column (file path, name and size), grouped in one
aggregation; no footer parsing or file listing happens on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import session_settings

# How many more rows than the average a compacted file may hold before another one is begun.
ROWS_SLACK = 1.1


def file_stats(df: DataFrame, null_counts: Sequence[str] = (), bounds: Sequence[str] = ()) -> DataFrame:
    """One row per data file of a file-based DataFrame: ``file_name``, ``bytes``, ``rows``, and for the
    chosen columns NULL counts (``null_<c>``) and lower/upper bounds (``min_<c>``, ``max_<c>``)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_counts]
    for c in bounds:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("bytes")
    ).agg(*aggs)


def partition_stats(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rows and data files per partition of a partitioned Parquet folder."""
    return df.groupBy(*partition_columns).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


def compact_files(spark: SparkSession, source: str, target: str, target_bytes: int = 50 * 1024 * 1024) -> DataFrame:
    """Rewrite the Parquet data at ``source`` into about ``ceil(total bytes / target_bytes)`` files at
    ``target`` (which must not exist yet); rows and schema are unchanged. Readers switch to
    ``target``; ``source`` is left as is.

    Nothing is shuffled: the scan packs small files into tasks of up to ``target_bytes``, each of which
    writes a file, and a task that reads more (one large row group) starts a new file on the way.
    """
    df = spark.read.parquet(source)
    per_file = df.groupBy(F.col("_metadata.file_path")).agg(F.max("_metadata.file_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = per_file.agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).first()
    rows_per_file = math.ceil((total["rows"] or 0) * min(1.0, target_bytes / (total["bytes"] or 1)) * ROWS_SLACK)
    packing = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, packing):
        df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(target)
    return spark.read.parquet(target)
