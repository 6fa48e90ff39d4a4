"""Distributed statistics: row counts, moments, histograms, column profiles and outlier filters.

Every statistic is a Spark aggregate with map-side combining; values needed per row (mean,
deviation, histogram range) enter the row-level plan as scalar subqueries, computed once and
shipped as one value, never as a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """``SELECT COUNT(*)``: one row, column ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per group (``GROUP BY keys``); NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean and population standard deviation, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"mean__{c}"), F.stddev_pop(c).alias(f"sd__{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `mean__{c}`, `sd__{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, n, mean, stddev_pop)")


def column_profile(df: DataFrame) -> DataFrame:
    """``df.info()`` as rows: position, column name, SQL type name, non-NULL count and total rows."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"nn__{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString().lower()}', `nn__{i}`" for i, f in enumerate(fields)
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) AS (position, column_name, data_type, non_null)", "__rows AS rows"
    ).selectExpr("CAST(position AS INT) AS position", "column_name", "data_type", "non_null", "rows")


def zscore_condition(df: DataFrame, column: str, k: float = 3.0, positive: bool = True) -> Column:
    """True for rows of ``df`` that ``zscore_filter`` keeps."""
    moments = df.select(F.struct(F.avg(column).alias("m"), F.stddev_pop(column).alias("s"))).scalar()
    m, s = moments["m"], moments["s"]
    x = F.col(column)
    kept = (s > 0) & (F.abs(x - m) / s < F.lit(k))
    return kept & (x > 0) if positive else kept


def zscore_filter(df: DataFrame, column: str, k: float = 3.0, positive: bool = True) -> DataFrame:
    """Rows with ``|x - mean| / stddev_pop < k``, then (if ``positive``) ``x > 0``.

    Mean and deviation are over all rows, NULLs ignored, before the positivity test. NULL values,
    and every row when the deviation is 0, are dropped.
    """
    return df.where(zscore_condition(df, column, k, positive))


def sigma_band_condition(df: DataFrame, column: str, k: float = 3.0) -> Column:
    """True for rows of ``df`` that ``sigma_band_filter`` keeps."""
    x = F.col(column)
    return (x > 0) & (x < F.lit(k) * df.select(F.stddev_pop(column)).scalar())


def sigma_band_filter(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Rows with ``0 < x < k * stddev_pop(x)``: a band measured from zero, not from the mean."""
    return df.where(sigma_band_condition(df, column, k))


def histograms(df: DataFrame, series: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """Equal-width histograms of several ``series`` (name: values, bins): ``series, bin, lower, upper, count``.

    ``lo``/``hi`` are a series' min and max (NULLs ignored); bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``
    and the last bin also holds ``hi``. If ``lo == hi`` the range is ``[lo - 0.5, hi + 0.5]``.
    Empty bins are listed with count 0. One scan finds all ranges, another counts all series; give rows
    that a series leaves out as NULL.
    """
    values = df.select(*[x.cast("double").alias(f"_{i}") for i, (x, _) in enumerate(series.values())])
    ends = values.agg(*[F.struct(F.min(c), F.max(c)) for c in values.columns]).first()
    places, listed = [], []
    for i, ((name, (_, bins)), (lo, hi)) in enumerate(zip(series.items(), ends, strict=True)):
        if lo is None:
            listed += [(i, name, b, None, None) for b in range(bins)]
            continue
        lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        width = (hi - lo) / bins
        listed += [(i, name, b, lo + b * width, lo + (b + 1) * width) for b in range(bins)]
        place = F.least(F.floor((F.col(f"_{i}") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        places.append(F.struct(F.lit(i).alias("_series"), F.when(F.col(f"_{i}").isNotNull(), place).alias("bin")))
    bins = df.sparkSession.createDataFrame(listed, "_series int, series string, bin int, lower double, upper double")
    if not places:
        return bins.drop("_series").withColumn("count", F.lit(0).cast("long"))
    counts = values.select(F.inline(F.array(*places))).where("bin IS NOT NULL").groupBy("_series", "bin").agg(F.count("*").alias("count"))
    return bins.join(counts, ["_series", "bin"], "left").select("series", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))


def histogram(df: DataFrame, column: str | Column, bins: int = 10) -> DataFrame:
    """The equal-width histogram of one column: ``bin, lower, upper, count``, as in ``histograms``."""
    x = F.col(column) if isinstance(column, str) else column
    return histograms(df, {"": (x, bins)}).drop("series")
