"""The append-only event log derived from raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import parse_iso_timestamp
from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.schema import conform_schema
from ledgerlake.sources.files import read_json_batch
from ledgerlake.sources.payments import BANK_COLUMNS, RAW_EVENT_SCHEMA

# Event log columns: the raw columns with event_timestamp parsed to a timestamp.
LOG_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name == "event_timestamp" else f.dataType)
        for f in RAW_EVENT_SCHEMA.fields
    ]
)
LOG_COLUMNS = LOG_SCHEMA.fieldNames()
# The log before the instant bank rail: eleven data columns plus the dt partition column.
NARROW_LOG_COLUMNS = [c for c in LOG_COLUMNS if c not in BANK_COLUMNS]


def keyed_events(raw: DataFrame) -> DataFrame:
    """Raw rows the log can hold: both keys present."""
    return raw.where(F.col("event_id").isNotNull() & F.col("transaction_id").isNotNull())


# Payload columns that break ties between deliveries of one event with equal dt and ingested_at.
PAYLOAD_COLUMNS = [
    "transaction_id", "event_type", "event_timestamp", "merchant_id", "customer_id", "amount", "currency",
    "payment_method", "status", "bank_reference_number", "routing_details",
]


def delivery_order() -> list:
    """First delivery first: batch day, arrival time, then the payload with NULLs last, so copies
    that arrived together but differ resolve the same way on every run."""
    return [F.col("dt").asc(), F.col("ingested_at").asc()] + [F.col(c).asc_nulls_last() for c in PAYLOAD_COLUMNS]


def delivery_rank() -> list:
    """``delivery_order`` as fields of a struct whose minimum is the first delivery, for aggregations."""
    payload = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in PAYLOAD_COLUMNS]
    return [F.col("dt"), F.col("ingested_at"), *payload]


def delivery_row(rank: str) -> list:
    """The columns of the delivery that a struct of ``delivery_rank`` fields holds."""
    return [F.col(f"{rank}.{c}") for c in ("dt", "ingested_at")] + [F.col(f"{rank}.{c}.value").alias(c) for c in PAYLOAD_COLUMNS]


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery by ``dt``, then ``ingested_at``."""
    return keep_first(raw, ["event_id"], delivery_order())


def parse_event_times(events: DataFrame) -> DataFrame:
    """``event_timestamp`` text to a UTC timestamp; malformed or impossible values become NULL."""
    return events.withColumn("event_timestamp", parse_iso_timestamp("event_timestamp"))


def event_log(raw: DataFrame) -> DataFrame:
    """The whole event log in one pass: keyed rows, first delivery per event, times parsed."""
    return parse_event_times(first_deliveries(keyed_events(raw))).select(*LOG_COLUMNS)


def has_bank_values(events: DataFrame) -> bool:
    """Whether any row carries a value in the instant-rail bank columns (reads at most one row)."""
    cond = F.col(BANK_COLUMNS[0]).isNotNull() | F.col(BANK_COLUMNS[1]).isNotNull()
    return events.where(cond).limit(1).count() > 0


def read_json_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One ``dt`` batch of JSON lines under ``root/dt=<day>`` read with an inferred schema, conformed
    to the raw event columns (absent keys become typed NULLs) and tagged with its ``dt``."""
    batch = read_json_batch(spark, f"{root}/dt={day}").withColumn("dt", F.lit(day))
    return conform_schema(batch, RAW_EVENT_SCHEMA)
