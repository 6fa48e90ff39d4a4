"""Row-count and duplicate-key assertions, one result row per check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_check(name: str, observed: Column, passed) -> Column:
    """One check as a struct of (check_name, observed, passed); ``passed`` is a function of observed."""
    obs = observed.cast("bigint")
    return F.struct(F.lit(name).alias("check_name"), obs.alias("observed"), passed(obs).alias("passed"))


def key_counts(df: DataFrame, key: str, valid: Column | None = None) -> Column:
    """Counts over ``df`` from one aggregation by ``key``, as a struct column usable in any query:

    ``rows``, ``null_keys`` (rows without a key), ``repeated`` (keys on more than one row), ``invalid``
    (rows where ``valid`` is not true) and ``usable`` (keys with a valid row). All are 0 for an empty table.
    """
    ok = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(ok).alias("_ok"))
    keyed = F.col("_key").isNotNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    return per_key.select(
        F.struct(
            total(F.col("_n")).alias("rows"),
            total(F.when(~keyed, F.col("_n"))).alias("null_keys"),
            F.count_if(keyed & (F.col("_n") > 1)).alias("repeated"),
            total(F.col("_n") - F.col("_ok")).alias("invalid"),
            F.count_if(keyed & (F.col("_ok") > 0)).alias("usable"),
        )
    ).scalar()


def checks_table(*checks: Column) -> Column:
    """Explode a list of check structs into rows."""
    return F.explode(F.array(*checks))
