"""Traffic and data-quality profiles of the raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_iso_timestamp, utc_date
from ledgerlake.operators.quality import checks_table, count_check, key_counts
from ledgerlake.payments.log import delivery_rank, event_log, parse_event_times
from ledgerlake.payments.state import current_state
from ledgerlake.session import ensure_checkpoint_dir



def null_key():
    """A row missing either key, which the log cannot hold."""
    return F.col("event_id").isNull() | F.col("transaction_id").isNull()


def classify_arrivals(log: DataFrame) -> DataFrame:
    """Adds ``kind`` to each logged event: correction, unknown_time, late or same_day.

    A correction is a REFUNDED or CHARGEBACK event, or a FAILED event that comes after a COMPLETED
    event of its transaction (order: dt, event time with NULL lowest, event id). The first COMPLETED
    position per transaction is an aggregation (combined map-side), joined back to FAILED events only.
    """
    pos = F.struct("dt", "event_timestamp", "event_id")
    first_completed = (
        log.where(F.col("event_type") == "COMPLETED")
        .groupBy("transaction_id")
        .agg(F.min(pos).alias("_completed_at"))
    )
    failed = log.where(F.col("event_type") == "FAILED").join(first_completed, "transaction_id", "left")
    failed = failed.withColumn("_after_completed", F.coalesce(pos > F.col("_completed_at"), F.lit(False))).drop("_completed_at")
    others = log.where(~F.col("event_type").eqNullSafe("FAILED")).withColumn("_after_completed", F.lit(False))
    events = failed.unionByName(others)
    kind = (
        F.when(F.col("event_type").isin("REFUNDED", "CHARGEBACK") | F.col("_after_completed"), "correction")
        .when(F.col("event_timestamp").isNull(), "unknown_time")
        .when(utc_date("event_timestamp") < F.to_date("dt"), "late")
        .otherwise("same_day")
    )
    return events.withColumn("kind", kind).drop("_after_completed")


def arrival_profile(raw: DataFrame) -> DataFrame:
    """Per ingestion day: raw rows, NULL-key rows, redeliveries and the mix of logged events.

    One aggregation reads the raw rows: by day it counts them, by event it finds the first delivery. Its
    result is checkpointed with the few columns that the classification needs.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    keyed = F.when(~null_key(), F.struct(*delivery_rank()))
    counted = raw.groupingSets([["dt"], ["event_id"]], "dt", "event_id").agg(
        (F.grouping("event_id") == 1).alias("by_day"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(null_key()).alias("null_key_rows"),
        F.count("event_id").alias("_with_id"),
        F.min("dt").alias("first_dt"),
        F.min(keyed).alias("_first"),
    )
    first = parse_event_times(counted.select("*", *(F.col(f"_first.{c}.value").alias(c) for c in ("transaction_id", "event_type", "event_timestamp"))))
    logged_dt = F.when(F.col("by_day"), F.col("dt")).otherwise(F.col("_first.dt"))
    first = first.withColumn("dt", logged_dt).drop("_first").checkpoint()
    delivered = first.where("by_day").select("dt", "raw_rows", "null_key_rows", "_with_id")
    events = first.where("NOT by_day AND event_id IS NOT NULL")
    firsts = events.groupBy(F.col("first_dt").alias("dt")).agg(F.count(F.lit(1)).alias("_first"))
    kinds = (
        classify_arrivals(events.where("transaction_id IS NOT NULL").select("event_id", "transaction_id", "event_type", "event_timestamp", "dt"))
        .groupBy("dt")
        .agg(
            F.count_if(F.col("kind") == "same_day").alias("same_day"),
            F.count_if(F.col("kind") == "late").alias("late"),
            F.count_if(F.col("kind") == "correction").alias("corrections"),
            F.count_if(F.col("kind") == "unknown_time").alias("unknown_time"),
        )
    )
    out = delivered.join(firsts, "dt", "left").join(kinds, "dt", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dt",
        "raw_rows",
        "null_key_rows",
        (F.col("_with_id") - F.coalesce(F.col("_first"), zero)).alias("redelivered_rows"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("same_day", "late", "corrections", "unknown_time")],
    )


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Events delivered more than once: copies, days, first and last day, and whether copies agree
    on every column except ``ingested_at`` and ``dt`` (NULL equals NULL)."""
    payload = F.struct(*[F.col(c) for c in raw.columns if c not in ("event_id", "ingested_at", "dt")])
    per_event = raw.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("dt").alias("distinct_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return per_event.where(F.col("deliveries") > 1).select(
        "event_id", "deliveries", "distinct_days", "first_dt", "last_dt", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload")
    )


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw rows the load must not trust, each with the first failing check as ``reason``."""
    reason = (
        F.when(F.col("event_id").isNull(), "null_event_id")
        .when(F.col("transaction_id").isNull(), "null_transaction_id")
        .when(parse_iso_timestamp("event_timestamp").isNull(), "bad_event_timestamp")
        .when(F.col("amount").isNull(), "null_amount")
    )
    return raw.select("event_id", "transaction_id", "event_timestamp", "ingested_at", "dt", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quality_checks(raw: DataFrame, log: DataFrame | None = None, state: DataFrame | None = None) -> DataFrame:
    """Eight row-count and duplicate-key checks over raw batches, log and state: one row each.

    The log and the state are derived from ``raw`` unless given; pass stored ones to read them as they are.
    """
    spark = raw.sparkSession
    log = event_log(raw) if log is None else log
    state = current_state(log) if state is None else state
    delivered = key_counts(raw, "event_id", valid=F.col("transaction_id").isNotNull())
    logged, current = key_counts(log, "event_id"), key_counts(state, "transaction_id")
    transactions = log.select(F.count_distinct("transaction_id")).scalar()
    checks = [
        count_check("raw_rows", delivered["rows"], lambda o: o > 0),
        count_check("null_event_id", delivered["null_keys"], lambda o: o == 0),
        count_check("null_transaction_id", delivered["invalid"], lambda o: o == 0),
        count_check("repeated_event_ids", delivered["repeated"], lambda o: o == 0),
        count_check("log_rows", logged["rows"], lambda o: o == delivered["usable"]),
        count_check("log_duplicate_keys", logged["repeated"], lambda o: o == 0),
        count_check("state_rows", current["rows"], lambda o: o == transactions),
        count_check("state_duplicate_keys", current["repeated"], lambda o: o == 0),
    ]
    return spark.range(1).select(checks_table(*checks).alias("c")).select("c.*")
