"""Session helpers: time zone pinning and work folders under the cluster's checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """All jobs interpret and render timestamps in UTC (days, hours and partition values)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; work tables are written under it.

    Read from the session only; a job never invents a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a shared folder for work tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured folder when the context has none yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of one table file in a folder of ``<table>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold session settings at other values for a while, then put the old ones back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def size_shuffles(
    spark: SparkSession, input_bytes: int, partition_bytes: int = 128 * 1024 * 1024
) -> int:
    """Set the shuffle width and file split size for an input of ``input_bytes``.

    Adaptive execution coalesces small shuffle partitions and splits skewed ones at run time; this
    sets the starting width so that a partition of a full-input shuffle holds about
    ``partition_bytes``, and reads files in splits of that size. Returns the width chosen.
    """
    width = max(200, -(-input_bytes // partition_bytes))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    return width
