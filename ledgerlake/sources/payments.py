"""Raw payment event batches: one row per delivered event, batch day in ``dt``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a delivered event, as the source sends them; event_timestamp is ISO-8601 text.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bank_reference_number", T.StringType()),
        T.StructField("routing_details", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

RAW_COLUMNS = RAW_EVENT_SCHEMA.fieldNames()
# Columns that only the instant bank-transfer rail carries.
BANK_COLUMNS = ["bank_reference_number", "routing_details"]


def read_raw_events(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """All delivered events under ``path`` (a file, or a folder partitioned by ``dt``), as Parquet or ``json`` lines.

    The schema is declared, never inferred, so every batch reads with the same column types; keys
    that a JSON event lacks are NULL.
    """
    return spark.read.schema(RAW_EVENT_SCHEMA).format(file_format).load(path).select(*RAW_COLUMNS)


def read_daily_events(spark: SparkSession, path: str, start: str, end: str, file_format: str = "parquet") -> DataFrame:
    """Raw events whose ingestion day ``dt`` lies in ``[start, end]`` (inclusive, ``YYYY-MM-DD``).

    On a ``dt``-partitioned folder the predicate prunes partitions; on a flat file it is pushed to
    the Parquet reader as a row-group filter.
    """
    return read_raw_events(spark, path, file_format).where(F.col("dt").between(F.lit(start), F.lit(end)))
