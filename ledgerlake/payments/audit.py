"""Audits over the current state: manual corrections, before/after comparisons, lookups, timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.ordering import first_rows, number_within_groups
from ledgerlake.payments.settlement import CORRECTION_STATUSES


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per transaction, the desk's latest request: greatest ``corrected_at``, then ``correction_id``."""
    order = [F.col("corrected_at").desc(), F.col("correction_id").desc()]
    return keep_first(corrections.where(F.col("transaction_id").isNotNull()), ["transaction_id"], order)


def apply_manual_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """Set ``status`` and ``last_updated_at`` from each transaction's latest manual correction.

    Everything else, ``last_event_type`` included, stays; ids not in the state change nothing. The
    corrections are a separate input, so they can be re-applied after a rebuild of the state.
    """
    latest = latest_corrections(corrections).select(
        "transaction_id", F.col("status").alias("_new_status"), F.col("corrected_at").alias("_corrected_at")
    )
    joined = state.join(latest, "transaction_id", "left")
    hit = F.col("_corrected_at").isNotNull()
    return joined.withColumns(
        {
            "status": F.when(hit, F.col("_new_status")).otherwise(F.col("status")),
            "last_updated_at": F.when(hit, F.col("_corrected_at")).otherwise(F.col("last_updated_at")),
        }
    ).select(*state.columns)


def correction_trail(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every logged event of the transactions that the desk corrected, each with the transaction's status and

    time of last update before and after its latest correction. Corrections of unknown transactions give no row.
    """
    latest = latest_corrections(corrections).select(
        "transaction_id", F.col("status").alias("status_after"), F.col("corrected_at").alias("updated_after")
    )
    events = log.select("transaction_id", "event_id", "dt", "event_type", F.col("event_timestamp").alias("event_time"), "amount", "status")
    events = events.join(latest, "transaction_id")
    newest = F.max_by(F.struct("status", "event_time"), F.struct("dt", "event_time", "event_id"))
    before = events.groupBy("transaction_id").agg(newest.alias("_state"))
    return events.drop("status").join(before, "transaction_id").select(
        "transaction_id", "event_id", "dt", "event_type", "event_time", "amount", F.col("_state.status").alias("status_before"),
        "status_after", F.col("_state.event_time").alias("updated_before"), "updated_after",
    )


def unmatched_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correction requests whose transaction is not in the state."""
    return corrections.join(state.select("transaction_id"), "transaction_id", "left_anti")


def correction_audit(before: DataFrame, after: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Transactions in both states whose status, amount or update time moved (NULLs compare equal)."""
    b = before.select(*keys, F.col("status").alias("status_before"), F.col("amount").alias("amount_before"), F.col("last_updated_at").alias("updated_before"))
    a = after.select(*keys, F.col("status").alias("status_after"), F.col("amount").alias("amount_after"), F.col("last_updated_at").alias("updated_after"))
    same = (
        F.col("status_before").eqNullSafe(F.col("status_after"))
        & F.col("amount_before").eqNullSafe(F.col("amount_after"))
        & F.col("updated_before").eqNullSafe(F.col("updated_after"))
    )
    return b.join(a, list(keys), "inner").where(~same).select(
        *keys, "status_before", "status_after", "amount_before", "amount_after", "updated_before", "updated_after"
    )


def lookup_transactions(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Point lookups: state rows whose ``transaction_id`` is among ``ids`` (a semi join)."""
    return state.join(ids.select("transaction_id").distinct(), "transaction_id", "left_semi")


def first_corrected(state: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` refunded or charged-back transactions by ``transaction_id``, numbered."""
    top = first_rows(state, n, [F.col("transaction_id").asc()], where=F.col("status").isin(*CORRECTION_STATUSES))
    return top.select(F.col("position").cast("int"), "transaction_id", "merchant_id", "amount", "status", "last_updated_at")


def transaction_timeline(log: DataFrame) -> DataFrame:
    """Every logged event of every transaction, numbered in order (``dt``, event time with NULL
    first, ``event_id``); ``is_current`` marks the event the current state reflects.

    Numbering splits a transaction with very many events across tasks (``number_within_groups``).
    """
    order = [F.col("dt").asc(), F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc()]
    events = log.select("transaction_id", "event_id", "event_type", "event_timestamp", "dt", "merchant_id", "amount")
    numbered = number_within_groups(events, ["transaction_id"], order, "seq", group_size="_events")
    return numbered.select(
        "transaction_id",
        "seq",
        "event_id",
        "event_type",
        F.col("event_timestamp").alias("event_time"),
        "dt",
        "merchant_id",
        "amount",
        (F.col("seq") == F.col("_events")).alias("is_current"),
    )


def moved_between(log: DataFrame, before, after=None) -> DataFrame:
    """``correction_audit`` of the states as of ``before`` and ``after`` (default: the end of the
    log), computed in one aggregation per transaction instead of two state derivations and a join.

    Each state's row is the ``max_by`` of the event under the newest-first key (``dt``, event time
    with NULL lowest, ``event_id``), restricted to events ingested by that time; a transaction
    without events by ``before`` is not listed.
    """
    key = F.struct("dt", "event_timestamp", "event_id")
    values = F.struct(F.col("status"), F.col("amount"), F.col("event_timestamp").alias("updated"))
    ingested = F.col("ingested_at")
    upto_before = ingested <= F.lit(before).cast("timestamp")
    upto_after = F.lit(True) if after is None else ingested <= F.lit(after).cast("timestamp")
    states = log.groupBy("transaction_id").agg(
        F.max_by(values, F.when(upto_before, key)).alias("b"),
        F.max_by(values, F.when(upto_after, key)).alias("a"),
        F.count_if(upto_before).alias("_n_before"),
        F.count_if(upto_after).alias("_n_after"),
    )
    same = F.col("b.status").eqNullSafe(F.col("a.status")) & F.col("b.amount").eqNullSafe(F.col("a.amount")) & F.col("b.updated").eqNullSafe(F.col("a.updated"))
    return states.where((F.col("_n_before") > 0) & (F.col("_n_after") > 0) & ~same).select(
        "transaction_id",
        F.col("b.status").alias("status_before"),
        F.col("a.status").alias("status_after"),
        F.col("b.amount").alias("amount_before"),
        F.col("a.amount").alias("amount_after"),
        F.col("b.updated").alias("updated_before"),
        F.col("a.updated").alias("updated_after"),
    )
