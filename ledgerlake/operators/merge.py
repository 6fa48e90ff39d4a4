"""Row-level changes expressed as joins: insert-only merge, upsert, changed-row upsert, update, delete.

Each function returns the new contents of the target; writing them is left to the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _expr(c: str | Column) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def fail_on_repeated_keys(source: DataFrame, keys: Sequence[str], what: str = "merge source") -> DataFrame:
    """Pass ``source`` through, raising at run time if any non-NULL key occurs on more than one row.

    The key count is an aggregation with map-side combining, so a hot key costs one row per task;
    the anti join against the (normally empty) repeated keys shares the key shuffle of the merge.
    The error is raised from the aggregated count, so it cannot be evaluated before the count.
    """
    msg = F.concat(F.lit(f"{what} repeats key "), F.to_json(F.struct(*keys)))
    repeated = (
        source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.when(F.col("_n") > 1, F.raise_error(msg)).isNotNull())
        .select(*keys)
    )
    return source.join(repeated, list(keys), "left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``MERGE ... WHEN NOT MATCHED THEN INSERT *``: target plus source rows whose key is not in target.

    Matching is on the target only: several new source rows with one key are all inserted, and a
    NULL key never matches. Re-running with the result as target inserts nothing. The target's keys
    are made distinct before the join, so a key with very many target rows costs one row per task.
    """
    new_rows = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """``MERGE`` with ``UPDATE SET *`` and ``INSERT *``: a source row replaces the whole target row.

    There is no recency test; NULLs in the source overwrite values. A key repeated in the source is
    an error when ``check_unique`` (skip it only when the source is unique by construction).
    """
    src = fail_on_repeated_keys(source, keys) if check_unique else source
    src = src.select(*target.columns)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def update_where(df: DataFrame, assignments: Mapping[str, str | Column], where: str | Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e [WHERE p]``: every assignment is computed from the row before the update.

    Rows where ``p`` is false or NULL are unchanged.
    """
    cond = F.lit(True) if where is None else F.coalesce(_expr(where), F.lit(False))
    new_values = {c: F.when(cond, _expr(e)).otherwise(F.col(c)) for c, e in assignments.items()}
    return df.withColumns(new_values)


def delete_where(df: DataFrame, where: str | Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: removes rows where ``p`` is true; NULL or false survive."""
    return df.where(~F.coalesce(_expr(where), F.lit(False)))


def upsert_changed(batches: DataFrame, keys: Sequence[str], seq: str, required: Sequence[str]) -> DataFrame:
    """Apply ordered change batches to a keyed table in one pass; returns every accepted row with its
    ``action`` and the stored row it replaced.

    Rules: rows with a NULL in ``required`` are rejected (``action`` = ``rejected``); identical
    copies in a batch count once; two different rows for one key in a batch are an error. A key not
    stored yet is ``inserted``; a row differing from the stored one in any column (NULLs equal) is
    ``updated`` and replaces it whole; an equal row is ``unchanged``.

    The stored row before batch *k* is the key's accepted row from its latest earlier batch, so the
    whole sequence is one window over each key's rows in batch order. A key has at most one row per
    batch, so each window group is bounded by the number of batches.
    """
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    values = [c for c in batches.columns if c not in (seq, *keys)]
    accepted = fail_on_repeated_keys(batches.where(ok).dropDuplicates(), [seq, *keys], "change batch")
    w = Window.partitionBy(*keys).orderBy(F.col(seq))
    prev = F.lag(F.struct(*values)).over(w)
    same = reduce(lambda a, b: a & b, [F.col("_prev")[c].eqNullSafe(F.col(c)) for c in values]) if values else F.lit(True)
    action = F.when(F.col("_prev").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    return accepted.withColumn("_prev", prev).withColumn("action", action).withColumnRenamed("_prev", "previous")


def upsert_final(applied: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The table after all batches: each key's latest accepted row, with ``last_changed_<seq>`` the
    batch of its last insert or update."""
    changed = F.when(F.col("action") != "unchanged", F.col(seq))
    w = Window.partitionBy(*keys)
    last = applied.withColumn("_last_change", F.max(changed).over(w)).withColumn("_latest", F.max(seq).over(w))
    return last.where(F.col(seq) == F.col("_latest")).withColumnRenamed("_last_change", f"last_changed_{seq}").drop(
        "_latest", "action", "previous", seq
    )
