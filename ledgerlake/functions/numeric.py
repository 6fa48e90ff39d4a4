"""Numeric expressions: ratios that never fail and exact money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column, as_type: str = "double") -> Column:
    """numerator / denominator, NULL when the denominator is 0 or either side is NULL.

    Never an error, infinity or NaN, whatever the ANSI setting.
    """
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, F.try_divide(n, d)).cast(as_type)


def money(amount: str | Column) -> Column:
    """An amount taken to two decimals, so sums are exact and independent of partitioning."""
    return _col(amount).cast(MONEY)
