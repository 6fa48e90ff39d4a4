"""Payment jobs over ``payment_events`` (and ``manual_corrections``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_iso_timestamp
from ledgerlake.operators.merge import merge_insert_only, merge_upsert
from ledgerlake.operators.stats import count_by, row_count
from ledgerlake.payments import audit, pipeline, profile
from ledgerlake.payments.log import event_log
from ledgerlake.payments.settlement import settlement_history as merchant_history
from ledgerlake.payments.settlement import settlement_report as merchant_settlement
from ledgerlake.payments.settlement import top_merchants
from ledgerlake.payments.state import STATE_COLUMNS, current_state, latest_per_batch, project_fact
from ledgerlake.session import pin_utc, table_path, work_dir
from ledgerlake.sources.payments import read_daily_events, read_raw_events

# Ingestion-time cut-offs used by the "as of" jobs: the end of 2026-01-15 and of 2026-01-20 (UTC).
END_OF_JAN_15 = "2026-01-15 23:59:59.999999"
END_OF_JAN_20 = "2026-01-20 23:59:59.999999"
# The day the insert-only and upsert merges load on top of the days before it.
MERGE_DAY = "2026-01-16"
# Range of ingestion days read by the day-range reader.
READ_START, READ_END = "2026-01-19", "2026-01-22"
# Tables counted by the row-count job.
RAW_TABLES = ["payment_events", "manual_corrections", "taxi_trips", "film_permits", "app_logs", "commit_batches"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_raw_events(spark, table_path(data_dir, "payment_events"))


def _corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "manual_corrections"))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(event_log(_raw(spark, data_dir)))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day load into a fresh log and state; the final current state."""
    raw = _raw(spark, data_dir)
    return pipeline.daily_load(spark, raw, work_dir(spark, "daily_load"))


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All batches in one pass; the current state, equal to the day-by-day load."""
    raw = _raw(spark, data_dir)
    return pipeline.backfill(spark, raw, work_dir(spark, "backfill"))


def bronze_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log written partitioned by ``dt`` and read back."""
    raw = _raw(spark, data_dir)
    root = work_dir(spark, "event_log")
    event_log(raw).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(pipeline.log_path(root))
    return pipeline.read_log(spark, root)


EVENT_LOG_TABLE = "payment_event_log"


def schema_evolution_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log loaded day by day into a catalog table created with eleven data columns and widened
    (``ALTER TABLE ADD COLUMNS``) by the bank columns when a batch first carries them."""
    raw = _raw(spark, data_dir)
    root = work_dir(spark, "evolving_log")
    spark.sql(f"DROP TABLE IF EXISTS {EVENT_LOG_TABLE}")
    pipeline.daily_load(spark, raw, root, table=EVENT_LOG_TABLE)
    return spark.table(EVENT_LOG_TABLE).select(*pipeline.LOG_COLUMNS)


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing validation, with a reason, written apart from the loaded tables."""
    out = work_dir(spark, "quarantine")
    profile.quarantine_events(_raw(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_daily_events_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of ingestion days 2026-01-19 to 2026-01-22, declared schema."""
    pin_utc(spark)
    return read_daily_events(spark, table_path(data_dir, "payment_events"), READ_START, READ_END)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text parsed to UTC timestamps, malformed values NULL."""
    raw = _raw(spark, data_dir)
    return raw.select("event_id", "event_timestamp", parse_iso_timestamp("event_timestamp").alias("event_time"), "dt")


def merge_insert_only_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the 2026-01-16 batch into the raw rows of the days before."""
    raw = _raw(spark, data_dir).where(F.col("event_id").isNotNull())
    target = raw.where(F.col("dt") < MERGE_DAY)
    source = raw.where(F.col("dt") == MERGE_DAY)
    return merge_insert_only(target, source, ["event_id"])


def merge_upsert_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of 2026-01-16's newest event per transaction into the state as of the day before."""
    log = event_log(_raw(spark, data_dir))
    target = current_state(log, as_of=END_OF_JAN_15)
    source = project_fact(latest_per_batch(log.where(F.col("dt") == MERGE_DAY))).select(*STATE_COLUMNS)
    return merge_upsert(target, source, ["transaction_id"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's newest event within each day's batch."""
    log = event_log(_raw(spark, data_dir))
    return latest_per_batch(log).select(
        "dt", "transaction_id", "event_id", "event_type", F.col("event_timestamp").alias("event_time"), "merchant_id", "amount"
    )


def project_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged event projected to the current-state columns."""
    return project_fact(event_log(_raw(spark, data_dir)))


def arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion day: raw rows, NULL keys, redeliveries, same-day, late, corrections, unknown time."""
    return profile.arrival_profile(_raw(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight row-count and duplicate-key checks; the log is derived once, written and read back for its checks."""
    raw, out = _raw(spark, data_dir), work_dir(spark, "checked_log")
    event_log(raw).write.parquet(out)
    return profile.quality_checks(raw, log=spark.read.parquet(out))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once."""
    return profile.redelivery_report(_raw(spark, data_dir))


def events_by_day_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per ingestion day and payment method."""
    return count_by(_raw(spark, data_dir), "dt", "payment_method", name="events")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows of each raw table."""
    pin_utc(spark)
    parts = [row_count(spark.read.parquet(table_path(data_dir, t))).select(F.lit(t).alias("table_name"), "row_count") for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def large_bank_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large bank transfers, and corrections without a customer."""
    raw = _raw(spark, data_dir)
    pred = (F.col("payment_method").like("BANK_TRANSFER%") & (F.col("amount") >= 10000)) | (
        F.col("event_type").isin("REFUNDED", "CHARGEBACK") & F.col("customer_id").isNull()
    )
    return raw.where(pred).select("event_id", "transaction_id", "event_type", "merchant_id", "customer_id", "amount", "payment_method", "dt")


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant settlement over the current state of all transactions."""
    return merchant_settlement(_state(spark, data_dir))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state as known at the end of 2026-01-20."""
    return current_state(event_log(_raw(spark, data_dir)), as_of=END_OF_JAN_20)


def settlement_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement report as it read at the end of 2026-01-20."""
    return merchant_settlement(current_state(event_log(_raw(spark, data_dir)), as_of=END_OF_JAN_20))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose state moved between the end of 2026-01-15 and the end of the input."""
    return audit.moved_between(event_log(_raw(spark, data_dir)), END_OF_JAN_15)


def apply_manual_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current state after the desk's manual refunds, which are applied to it as a new version;
    the corrections that matched no transaction are written next to it (``unmatched``)."""
    corrections, out = _corrections(spark, data_dir), work_dir(spark, "corrected_state")
    state = pipeline.backfill(spark, _raw(spark, data_dir), out)
    audit.unmatched_corrections(state, corrections).write.parquet(f"{out}/unmatched")
    return pipeline.correct_state(spark, out, corrections, "desk")


def settlement_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement over the manually corrected state."""
    return merchant_settlement(audit.apply_manual_corrections(_state(spark, data_dir), _corrections(spark, data_dir)))


def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """State rows of every transaction named in a manual correction."""
    found = audit.lookup_transactions(_state(spark, data_dir), _corrections(spark, data_dir))
    return found.select("transaction_id", "status", "amount", "last_updated_at")


def first_corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten refunded or charged-back transactions by id."""
    return audit.first_corrected(_state(spark, data_dir), 10)


def top_merchants_by_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest net payout."""
    return top_merchants(merchant_settlement(_state(spark, data_dir)), 10)


def settlement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and ingestion day with a change: the day's change and the running settlement
    totals as of the end of that day, for reconciling daily payouts."""
    return merchant_history(event_log(_raw(spark, data_dir)))


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's logged events in order."""
    return audit.transaction_timeline(event_log(_raw(spark, data_dir)))


def lookup_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged events of every manually corrected transaction next to its state before and after the correction."""
    return audit.correction_trail(event_log(_raw(spark, data_dir)), _corrections(spark, data_dir))
