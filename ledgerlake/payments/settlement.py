"""Merchant settlement: completed volume, corrected volume and net payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import MONEY, money
from ledgerlake.payments.state import latest_per_batch

# Statuses that take money back from a merchant after completion.
CORRECTION_STATUSES = ["REFUNDED", "CHARGEBACK"]


def settlement_report(state: DataFrame) -> DataFrame:
    """Per merchant of the state: ``completed_amount`` (COMPLETED), ``corrected_amount`` (REFUNDED,
    CHARGEBACK) and ``net_payout`` = their difference, in descending payout then merchant order.

    A refunded transaction is no longer COMPLETED, so it counts only as minus its amount. Amounts
    are taken to two decimals before summing; other statuses and NULL amounts add 0.
    """
    status, amount = F.col("status"), money("amount")
    completed = F.sum(F.when(status == "COMPLETED", amount))
    corrected = F.sum(F.when(status.isin(*CORRECTION_STATUSES), amount))
    report = state.groupBy("merchant_id").agg(
        F.coalesce(completed, F.lit(0)).cast(MONEY).alias("completed_amount"),
        F.coalesce(corrected, F.lit(0)).cast(MONEY).alias("corrected_amount"),
    )
    report = report.withColumn("net_payout", (F.col("completed_amount") - F.col("corrected_amount")).cast(MONEY))
    return report.orderBy(F.col("net_payout").desc(), F.col("merchant_id").asc())


def top_merchants(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the highest net payout, ranked from 1 (ties by merchant id)."""
    order = [F.col("net_payout").desc(), F.col("merchant_id").asc()]
    top = report.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "merchant_id", "net_payout")


def settlement_history(log: DataFrame) -> DataFrame:
    """Per merchant and ingestion day with any change: the day's change to completed and corrected
    volume and transactions, and the running totals as of the end of that day.

    A transaction's state after day d is its newest event of the latest day up to d, so its
    contribution changes only on days with events. Each such day retracts the previous day's
    contribution (possibly at another merchant, as a correction may carry a new merchant) and adds
    the new one. The per-transaction window spans its days with events, and the per-merchant
    running sum spans days, so no window group grows with the data.
    """
    daily = latest_per_batch(log).select("transaction_id", "dt", "merchant_id", "status", "amount")
    by_day = Window.partitionBy("transaction_id").orderBy("dt")
    with_prev = daily.withColumn("_prev", F.lag(F.struct("merchant_id", "status", "amount")).over(by_day))

    def contribution(merchant, status, amount, sign):
        m = money(amount)
        return F.struct(
            merchant.alias("merchant_id"),
            (F.lit(sign) * F.coalesce(F.when(status == "COMPLETED", m), F.lit(0))).cast(MONEY).alias("completed"),
            (F.lit(sign) * F.coalesce(F.when(status.isin(*CORRECTION_STATUSES), m), F.lit(0))).cast(MONEY).alias("corrected"),
            F.lit(sign).cast("bigint").alias("transactions"),
        )

    new = contribution(F.col("merchant_id"), F.col("status"), F.col("amount"), 1)
    old = contribution(F.col("_prev.merchant_id"), F.col("_prev.status"), F.col("_prev.amount"), -1)
    parts = F.when(F.col("_prev").isNull(), F.array(new)).otherwise(F.array(old, new))
    changes = with_prev.select("dt", F.explode(parts).alias("c")).select("dt", "c.*")
    per_day = changes.groupBy("merchant_id", "dt").agg(
        F.sum("completed").cast(MONEY).alias("completed_change"),
        F.sum("corrected").cast(MONEY).alias("corrected_change"),
        F.sum("transactions").alias("transactions_change"),
    )
    running = Window.partitionBy("merchant_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    out = per_day.select(
        "merchant_id",
        "dt",
        "completed_change",
        "corrected_change",
        "transactions_change",
        F.sum("completed_change").over(running).cast(MONEY).alias("completed_amount"),
        F.sum("corrected_change").over(running).cast(MONEY).alias("corrected_amount"),
        F.sum("transactions_change").over(running).alias("transactions"),
    )
    return out.withColumn("net_payout", (F.col("completed_amount") - F.col("corrected_amount")).cast(MONEY))
