"""File-level sources and sinks: Parquet, JSON lines, JSON documents and partitioned layouts."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text layout for JSON sinks and sources: microseconds and an explicit offset, so values
# read back equal to what was written.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return _exists_by_read(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist); a metadata call only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def _exists_by_read(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except Exception:
        return False


def read_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """One DataFrame over one or more Parquet files or folders."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def write_json_batches(df: DataFrame, path: str, partition_by: str | Sequence[str] = ()) -> None:
    """JSON lines, one folder per partition value; NULL fields are omitted, as a source would send them.

    Timestamps keep microseconds and the offset. ``path`` must not exist yet.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", True)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.json(path)


def read_json_batch(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One folder of JSON lines; the schema is inferred unless declared."""
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _pretty_json_arrays(columns: list[str]):
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: list[str] = []
        started = False
        for pdf in batches:
            records = pdf[columns].astype(object).where(pdf[columns].notna(), None).to_dict("records")
            for rec in records:
                body = json.dumps(rec, ensure_ascii=False, indent=2)
                lines.append(("[\n" if not started else ",\n") + body)
                started = True
            if lines:
                yield pd.DataFrame({"value": lines})
                lines = []
        if started:
            yield pd.DataFrame({"value": ["]"]})

    return render


def write_json_document(df: DataFrame, path: str) -> None:
    """Pretty-printed JSON array documents (one per task), with NULL as JSON null and Unicode kept.

    Each output file is one complete document, so a multi-line reader parses each file on its
    own and the whole set in parallel. Only string, numeric and boolean columns are supported.
    ``path`` must not exist yet.
    """
    columns = df.columns
    df.mapInPandas(_pretty_json_arrays(columns), "value string").write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Multi-line JSON documents (each file one value or array of objects), schema inferred by default."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_partitioned(df: DataFrame, path: str, spec: dict[str, Column], mode: str = "errorifexists") -> None:
    """Lay rows out by derived partition columns, e.g. ``{"pickup_day": utc_date(ts)}``.

    Rows are rebalanced on the partition values: adaptive execution packs small partitions into few
    tasks and splits a large one by size, so each task writes few files and none holds a hot value
    alone.
    """
    names = list(spec)
    out = df.withColumns(spec).hint("rebalance", *names)
    out.write.mode(mode).partitionBy(*names).parquet(path)


def read_partitioned_window(
    spark: SparkSession,
    path: str,
    source: str,
    lower,
    upper,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Rows with ``lower <= source < upper`` from a layout partitioned on values derived from ``source``.

    The caller passes the matching predicate on the partition columns (``partition_filter``), which
    Spark applies while listing, so only the partitions in the window are read; the predicate on
    the source column then trims the edges.
    """
    df = spark.read.parquet(path)
    if partition_filter is not None:
        df = df.where(partition_filter)
    return df.where((F.col(source) >= F.lit(lower)) & (F.col(source) < F.lit(upper)))
