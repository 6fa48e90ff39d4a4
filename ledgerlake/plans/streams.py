"""Streaming jobs: the payment table and the log table read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import pin_utc, work_dir
from ledgerlake.streaming import logs as log_streams
from ledgerlake.streaming import payments as payment_streams


def _table(data_dir: str, name: str) -> str:
    """A table as a pattern: a stream then reads it whether it is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental load over the payment batches; final current state."""
    pin_utc(spark)
    root = work_dir(spark, "stream_ingest")
    stream = payment_streams.raw_event_stream(spark, _table(data_dir, "payment_events"))
    return payment_streams.stream_ingest(spark, stream, f"{root}/tables", f"{root}/checkpoint")


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement report kept current as payment batches stream in."""
    pin_utc(spark)
    root = work_dir(spark, "stream_settlement")
    stream = payment_streams.raw_event_stream(spark, _table(data_dir, "payment_events"))
    return payment_streams.stream_settlement(spark, stream, f"{root}/tables", f"{root}/checkpoint")


def stream_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-day traffic mix computed incrementally."""
    pin_utc(spark)
    root = work_dir(spark, "stream_profile")
    stream = payment_streams.raw_event_stream(spark, _table(data_dir, "payment_events"))
    return payment_streams.stream_arrival_profile(spark, stream, f"{root}/tables", f"{root}/checkpoint")


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour, per-level log counts maintained from the log table read as a stream."""
    pin_utc(spark)
    root = work_dir(spark, "stream_log_counts")
    stream = log_streams.log_stream(spark, _table(data_dir, "app_logs"))
    return log_streams.stream_log_counts(spark, stream, f"{root}/tables", f"{root}/checkpoint")
