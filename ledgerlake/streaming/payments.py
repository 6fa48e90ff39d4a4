"""Streaming payment ingestion, settlement and arrival profile over arriving batch files.

Each micro-batch may hold one or several ``dt`` batches. Log, current state and settlement are right for
files in any order; the arrival profile expects them in day order, as a daily source delivers them.

Spark's keyed state store holds each event's first delivery, so no micro-batch reads the log. Per micro-batch:

1. the events whose first delivery so far lies in this micro-batch are written to the event log. If earlier
   files had the event too, from a later delivery, their entries don't count any more;
2. these events give the state delta: per transaction the newest of them by (``dt``, event time,
   ``event_id``). The current state is every delta merged by that same order, which is order-independent;
   deltas are folded into a base every few micro-batches so reads stay short.

All tables are append-only per micro-batch, so a micro-batch writes in proportion to its own size, and a
replayed one keeps what it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import utc_date
from ledgerlake.functions.numeric import MONEY, money
from ledgerlake.operators.dedup import keep_first
from ledgerlake.payments.log import LOG_COLUMNS, LOG_SCHEMA, delivery_rank, delivery_row, first_deliveries, keyed_events, parse_event_times
from ledgerlake.payments.settlement import CORRECTION_STATUSES, settlement_report
from ledgerlake.payments.state import STATE_COLUMNS, TRACKED_STATE_SCHEMA, merge_tracked, project_fact, retake_moved, tracked_order
from ledgerlake.session import session_settings
from ledgerlake.sources.payments import RAW_EVENT_SCHEMA
from ledgerlake.streaming.epochs import EpochTables

#: Log entries with their micro-batch and whether earlier micro-batches had the event too.
ENTRY_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("epoch", T.LongType()), T.StructField("again", T.BooleanType())])
#: Keeps the state of large streams on the executors' disks instead of in their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("completed_amount", T.DecimalType(18, 2)),
        T.StructField("corrected_amount", T.DecimalType(18, 2)),
        T.StructField("transactions", T.LongType()),
    ]
)
PROFILE_COUNTS = ["raw_rows", "null_key_rows", "redelivered_rows", "same_day", "late", "corrections", "unknown_time"]
PROFILE_SCHEMA = T.StructType([T.StructField("dt", T.StringType())] + [T.StructField(c, T.LongType()) for c in PROFILE_COUNTS])
SEEN_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("dt", T.StringType()), T.StructField("ingested_at", T.TimestampType())])
COMPLETED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField(
            "_completed_at",
            T.StructType([T.StructField("dt", T.StringType()), T.StructField("event_timestamp", T.TimestampType()), T.StructField("event_id", T.StringType())]),
        ),
    ]
)


def raw_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, file_format: str = "parquet") -> DataFrame:
    """Raw event files under ``source`` (a folder, or a pattern of files or folders) as a stream with the declared raw schema; Parquet or ``json`` lines."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(file_format).load(source).select(*RAW_EVENT_SCHEMA.fieldNames())


def new_first_deliveries(stream: DataFrame) -> DataFrame:
    """Per micro-batch, the log rows of events whose first delivery so far came with it.

    The state store holds the first delivery of every event. ``again`` marks events that earlier
    micro-batches had from a later delivery.
    """
    arrived = F.current_timestamp()  # one value per micro-batch, also when it is replayed
    kept = keyed_events(stream).withColumn("_arrived", arrived).groupBy("event_id").agg(
        F.min(F.struct(*delivery_rank(), "_arrived")).alias("_first"), F.min("_arrived").alias("_from"), F.max("_arrived").alias("_to")
    )
    new = kept.where(F.col("_first._arrived") == arrived)
    return parse_event_times(new.select("event_id", *delivery_row("_first"), (F.col("_from") < F.col("_to")).alias("again")))


class PaymentStreamState:
    """Tables a payment stream keeps under ``root``: the event log, and per micro-batch the state
    delta (each touched transaction's newest event in the batch), folded into a base every
    ``compact_every`` micro-batches. The current state is the base merged with the later deltas."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.epochs = EpochTables(spark, f"{self.root}/epochs")
        self.compact_every = compact_every

    def _replaced(self) -> DataFrame | None:
        """The log entries of events that a later micro-batch delivered earlier; None if there are none."""
        entries = self.epochs.read("log", ENTRY_SCHEMA)
        later = entries.where("again").select("event_id", F.col("epoch").alias("_later"))
        if later.isEmpty():
            return None
        later = later.groupBy("event_id").agg(F.max("_later").alias("_later"))
        return entries.join(later, "event_id").where(F.col("epoch") < F.col("_later")).select("event_id", "epoch", "dt")

    def log(self) -> DataFrame:
        """The event log: each event's first delivery in the files read so far."""
        entries, replaced = self.epochs.read("log", ENTRY_SCHEMA), self._replaced()
        if replaced is not None:
            entries = entries.join(replaced, ["event_id", "epoch"], "left_anti")
        return entries.select(*LOG_COLUMNS)

    def append_log(self, firsts: DataFrame, epoch: int) -> DataFrame:
        """Write a micro-batch of ``new_first_deliveries`` to the log and return its rows as written."""
        self.epochs.write("log", epoch, firsts.withColumn("epoch", F.lit(epoch).cast("bigint")).select(*ENTRY_SCHEMA.fieldNames()))
        return self.epochs.read("log", ENTRY_SCHEMA, after=epoch - 1, below=epoch + 1).select(*LOG_COLUMNS)

    def state_before(self, epoch: int, keys: DataFrame | None = None) -> DataFrame:
        """The tracked state before ``epoch``; with ``keys``, only those transactions' rows."""
        base = self.epochs.last_before("state_base", epoch)
        parts = []
        if base is not None:
            parts.append(self.epochs.read("state_base", TRACKED_STATE_SCHEMA, after=base - 1, below=base + 1))
        parts.append(self.epochs.read("state", TRACKED_STATE_SCHEMA, after=base, below=epoch))
        if keys is not None:
            parts = [p.join(keys, "transaction_id", "left_semi") for p in parts]
        return merge_tracked(*parts)

    def merge_state(self, events: DataFrame, epoch: int) -> tuple[DataFrame, DataFrame]:
        """Write ``epoch``'s state delta; returns (previous rows of touched transactions, new rows)."""
        incoming = keep_first(project_fact(events, keep=("dt",)).select(*TRACKED_STATE_SCHEMA.fieldNames()), ["transaction_id"], tracked_order())
        self.epochs.write("state", epoch, incoming)
        written = self.epochs.read("state", TRACKED_STATE_SCHEMA, after=epoch - 1, below=epoch + 1)
        touched = written.select("transaction_id")
        old_rows = self.state_before(epoch, touched)
        new_rows = merge_tracked(old_rows, written)
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            self.epochs.write("state_base", epoch, self.state_before(epoch + 1))
        return old_rows, new_rows

    def state(self) -> DataFrame:
        """The current state; transactions whose newest event was delivered earlier by a later file are taken from the log."""
        state, replaced = self.state_before(1 << 62), self._replaced()
        if replaced is not None:
            state = retake_moved(state, replaced.select("event_id", "dt").distinct(), self.log())
        return state.select(*STATE_COLUMNS)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    with session_settings(stream.sparkSession, STATE_STORE):
        writer = stream.writeStream.outputMode("update").foreachBatch(handler)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, compact_every: int = 10) -> DataFrame:
    """Run the incremental load to the end of the available input; returns the current state."""
    tables = PaymentStreamState(spark, root, compact_every)

    def handle(firsts: DataFrame, epoch: int) -> None:
        tables.merge_state(tables.append_log(firsts, epoch), epoch)

    _run(new_first_deliveries(stream), handle, checkpoint)
    return tables.state()


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    status, amount = F.col("status"), money("amount")
    return rows.select(
        "merchant_id",
        (F.lit(sign) * F.coalesce(F.when(status == "COMPLETED", amount), F.lit(0))).cast(MONEY).alias("completed_amount"),
        (F.lit(sign) * F.coalesce(F.when(status.isin(*CORRECTION_STATUSES), amount), F.lit(0))).cast(MONEY).alias("corrected_amount"),
        F.lit(sign).cast("bigint").alias("transactions"),
    )


def _add_report(contributions: DataFrame) -> DataFrame:
    """Sum signed per-transaction contributions per merchant."""
    return contributions.groupBy("merchant_id").agg(
        F.sum("completed_amount").cast(MONEY).alias("completed_amount"),
        F.sum("corrected_amount").cast(MONEY).alias("corrected_amount"),
        F.sum("transactions").alias("transactions"),
    )


def stream_settlement(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, compact_every: int = 10) -> DataFrame:
    """Keep the settlement report current per micro-batch by retracting each touched transaction's
    old contribution and adding its new one. Each micro-batch appends its per-merchant change; the
    report is their sum (one row per merchant per micro-batch). If a file delivered events earlier than the
    files before it, the report is taken from the current state instead. Returns the final report."""
    tables = PaymentStreamState(spark, root, compact_every)

    def handle(firsts: DataFrame, epoch: int) -> None:
        old_rows, new_rows = tables.merge_state(tables.append_log(firsts, epoch), epoch)
        delta = _contribution(old_rows, -1).unionByName(_contribution(new_rows, 1))
        tables.epochs.write("report", epoch, _add_report(delta))

    _run(new_first_deliveries(stream), handle, checkpoint)
    if not tables.epochs.read("log", ENTRY_SCHEMA).where("again").isEmpty():
        return settlement_report(tables.state())
    report = _add_report(tables.epochs.read("report", REPORT_SCHEMA)).where(F.col("transactions") > 0)
    return report.select(
        "merchant_id", "completed_amount", "corrected_amount", (F.col("completed_amount") - F.col("corrected_amount")).cast(MONEY).alias("net_payout")
    ).orderBy(F.col("net_payout").desc(), F.col("merchant_id").asc())


def stream_arrival_profile(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Per-day traffic mix maintained per micro-batch. Stream state is append-only: the event ids
    first seen in each micro-batch and each transaction's COMPLETED positions; each micro-batch
    appends its per-day counts, and the profile is their sum. Returns the final profile."""
    epochs = EpochTables(spark, f"{root.rstrip('/')}/epochs")

    def new_events(rows: DataFrame, seen: str, epoch: int) -> DataFrame:
        """First deliveries of events that no earlier micro-batch listed under ``seen``; lists them."""
        before = epochs.read(seen, SEEN_SCHEMA, below=epoch).select("event_id")
        firsts = first_deliveries(rows).join(before, "event_id", "left_anti")
        epochs.write(seen, epoch, firsts.select(*SEEN_SCHEMA.fieldNames()))
        return firsts

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.cache()
        new_events(batch.where(F.col("event_id").isNotNull()), "seen", epoch)
        delivered = batch.groupBy("dt").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("event_id").isNull() | F.col("transaction_id").isNull()).alias("null_key_rows"),
            F.count("event_id").alias("_with_id"),
        )
        first_n = epochs.read("seen", SEEN_SCHEMA, after=epoch - 1, below=epoch + 1).groupBy("dt").agg(F.count(F.lit(1)).alias("_first"))
        events = parse_event_times(new_events(keyed_events(batch), "logged", epoch)).cache()
        pos = F.struct("dt", "event_timestamp", "event_id")
        new_completed = events.where(F.col("event_type") == "COMPLETED").groupBy("transaction_id").agg(F.min(pos).alias("_completed_at"))
        epochs.write("completed", epoch, new_completed)
        failed_txns = events.where(F.col("event_type") == "FAILED").select("transaction_id").distinct()
        completed = (
            epochs.read("completed", COMPLETED_SCHEMA, below=epoch + 1)
            .join(failed_txns, "transaction_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.min("_completed_at").alias("_completed_at"))
        )
        joined = events.join(completed, "transaction_id", "left")
        after_completed = (F.col("event_type") == "FAILED") & F.coalesce(pos > F.col("_completed_at"), F.lit(False))
        kind = (
            F.when(F.col("event_type").isin("REFUNDED", "CHARGEBACK") | after_completed, "correction")
            .when(F.col("event_timestamp").isNull(), "unknown_time")
            .when(utc_date("event_timestamp") < F.to_date("dt"), "late")
            .otherwise("same_day")
        )
        kinds = joined.withColumn("kind", kind).groupBy("dt").agg(
            F.count_if(F.col("kind") == "same_day").alias("same_day"),
            F.count_if(F.col("kind") == "late").alias("late"),
            F.count_if(F.col("kind") == "correction").alias("corrections"),
            F.count_if(F.col("kind") == "unknown_time").alias("unknown_time"),
        )
        zero = F.lit(0).cast("bigint")
        delta = delivered.join(first_n, "dt", "left").join(kinds, "dt", "left").select(
            "dt",
            "raw_rows",
            "null_key_rows",
            (F.col("_with_id") - F.coalesce(F.col("_first"), zero)).alias("redelivered_rows"),
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("same_day", "late", "corrections", "unknown_time")],
        )
        epochs.write("profile", epoch, delta)
        events.unpersist()
        batch.unpersist()

    _run(stream, handle, checkpoint)
    profile = epochs.read("profile", PROFILE_SCHEMA)
    return profile.groupBy("dt").agg(*[F.sum(c).cast("bigint").alias(c) for c in PROFILE_COUNTS])
