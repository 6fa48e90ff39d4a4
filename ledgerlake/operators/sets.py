"""Set operations: stacking batches and auditing a column's value set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Positional ``UNION ALL`` of batches with the same layout; duplicates are kept."""
    return reduce(lambda a, b: a.union(b), dfs)


def audit_value_set(df: DataFrame, column: str, expected: Sequence[str]) -> DataFrame:
    """Values in exactly one of {distinct observed values} and ``expected``: ``value, issue``.

    ``issue`` is ``missing`` (expected, not observed) or ``unexpected`` (observed, not expected; a NULL
    value is always unexpected). Values compare as exact text. No rows means the sets are equal.
    """
    spark = df.sparkSession
    observed = df.select(F.col(column).alias("value")).distinct()
    wanted = spark.createDataFrame([(v,) for v in dict.fromkeys(expected)], "value string")
    missing = wanted.join(observed, "value", "left_anti").withColumn("issue", F.lit("missing"))
    unexpected = observed.join(F.broadcast(wanted), "value", "left_anti").withColumn("issue", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def audit_passes(findings: DataFrame) -> bool:
    """True when an audit produced no findings (reads at most one row)."""
    return findings.limit(1).count() == 0
