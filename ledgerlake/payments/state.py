"""Current state per transaction, at the end of the log or as of a past ingestion time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.dedup import keep_first

STATE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_event_type", T.StringType()),
        T.StructField("last_updated_at", T.TimestampType()),
        T.StructField("bank_reference_number", T.StringType()),
        T.StructField("routing_details", T.StringType()),
    ]
)
STATE_COLUMNS = STATE_SCHEMA.fieldNames()


def newest_first() -> list[Column]:
    """Order of a transaction's events, newest first: batch day, event time (NULL oldest), event id."""
    return [F.col("dt").desc(), F.col("event_timestamp").desc_nulls_last(), F.col("event_id").desc()]


def project_fact(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log rows as current-state rows (``event_type`` -> ``last_event_type``, event time ->
    ``last_updated_at``), keeping ``event_id`` to identify the row, plus any ``keep`` columns."""
    return log.select(
        "event_id",
        "transaction_id",
        "merchant_id",
        "customer_id",
        "amount",
        "currency",
        "payment_method",
        "status",
        F.col("event_type").alias("last_event_type"),
        F.col("event_timestamp").alias("last_updated_at"),
        "bank_reference_number",
        "routing_details",
        *keep,
    )


def latest_events(log: DataFrame) -> DataFrame:
    """Each transaction's newest logged event (log columns)."""
    return keep_first(log, ["transaction_id"], newest_first())


def current_state(log: DataFrame, as_of=None) -> DataFrame:
    """One row per transaction from its newest event; with ``as_of``, only events ingested by then."""
    if as_of is not None:
        log = log.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    return project_fact(latest_events(log)).select(*STATE_COLUMNS)


# State rows that keep the ordering columns of the event they came from, so partial states can be
# merged in any order: per transaction the row with the greatest (dt, last_updated_at, event_id) wins.
TRACKED_STATE_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType())] + STATE_SCHEMA.fields + [T.StructField("dt", T.StringType())]
)
TRACKED_COLUMNS = TRACKED_STATE_SCHEMA.fieldNames()


def tracked_order() -> list[Column]:
    return [F.col("dt").desc(), F.col("last_updated_at").desc_nulls_last(), F.col("event_id").desc()]


def tracked_state(log: DataFrame) -> DataFrame:
    """The current state with each row's ``event_id`` and ``dt`` kept for later merges."""
    return project_fact(latest_events(log), keep=("dt",)).select(*TRACKED_COLUMNS)


def merge_tracked(*parts: DataFrame) -> DataFrame:
    """Merge partial tracked states (e.g. a base and daily deltas): newest row per transaction."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return keep_first(union, ["transaction_id"], tracked_order())


def replace_touched(state: DataFrame, later: DataFrame) -> DataFrame:
    """Tracked ``state`` (one row per transaction) after partial states of later days only.

    A later day's row always wins, so the rows of ``state`` are looked up by transaction and never sorted.
    """
    touched = later.select("transaction_id").hint("shuffle_hash")
    return state.join(touched, "transaction_id", "left_anti").select(*TRACKED_COLUMNS).unionByName(merge_tracked(later))


def latest_per_batch(log: DataFrame) -> DataFrame:
    """Within each ``dt`` batch, each transaction's newest event (event time, NULL lowest, then id)."""
    order = [F.col("event_timestamp").desc_nulls_last(), F.col("event_id").desc()]
    return keep_first(log, ["dt", "transaction_id"], order)


def retake_moved(state: DataFrame, moved: DataFrame, log: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Tracked ``state`` whose rows from ``moved`` log entries (event_id, dt) are taken from the ``log`` again.

    An entry has moved if its event turned out to be delivered earlier. With all ``entries`` of the log,
    a manual correction of such an event, told by a status or time other than the entry's, holds as long
    as the event is its transaction's newest.
    """
    wrong = state.join(moved, ["event_id", "dt"], "left_semi")
    again = tracked_state(log.join(wrong, "transaction_id", "left_semi"))
    if entries is not None:
        logged = project_fact(entries.join(moved, ["event_id", "dt"], "left_semi"), keep=("dt",))
        logged = logged.select("event_id", "dt", F.struct("status", "last_updated_at").alias("_logged"))
        corrected = wrong.withColumn("_corrected", F.struct("status", "last_updated_at")).join(logged, ["event_id", "dt"])
        corrected = corrected.where(~F.col("_corrected").eqNullSafe(F.col("_logged"))).select("event_id", "_corrected")
        kept = F.col("_corrected").isNotNull()
        again = again.join(corrected, "event_id", "left").withColumns(
            {c: F.when(kept, F.col("_corrected")[c]).otherwise(F.col(c)) for c in ("status", "last_updated_at")}
        )
    return state.join(moved, ["event_id", "dt"], "left_anti").select(*TRACKED_COLUMNS).unionByName(again.select(*TRACKED_COLUMNS))
