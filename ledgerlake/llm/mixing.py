"""Mixing sources to target weights by Pareto order sampling, in DataFrame functions only.

Every source has a target in words. Whole copies that each document is certain to get come first;
what is then left of the target is filled with whole documents in the order of their random odds
divided by their inclusion odds. A document's chance grows with the number of binary digits of its size,
so that fragments come again less often than whole articles. The place where the order is cut is found
from sums over ranges of it, so no source is ever sorted or held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.linking import look_up

RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs without blanks, tabs or line ends; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _named(source: Column) -> Column:
    """A source as text that is never null and keeps the order by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("\U0010ffff"))


def _digits(size: Column) -> Column:
    """Binary digits of a size: the relative chance of its documents."""
    return F.length(F.bin(size))


def _shared_out(rows: DataFrame, amount: Column, tie: str, *within: str) -> DataFrame:
    """``rows`` with ``_share``: ``amount`` shared out by ``_weight`` among the rows of each ``within``, none above its ``_cap``.

    The excess goes to the others by weight. That is one level for all: a share is the weight times the
    level, or the cap if that is lower. Each group is sorted in one task, so groups must have few rows.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    by_cap = group.orderBy(F.try_divide("_cap", "_weight"), F.col(tie))
    capped = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.withColumn("_amount", amount).withColumn("_level", F.try_divide(F.col("_amount") - capped, open_weight))
    level = F.max("_level").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("_share", F.least("_cap", F.coalesce(level, F.lit(0.0)) * F.col("_weight"))).drop("_amount", "_level")


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per source and number of digits of ``sized`` (_source, size): the source's size and target, the copies that each

    document is certain to get (``_whole``), its chance of one more, and the source's words still ``_missing``.
    Sources take the ``weights`` in turn, by code point, null last. No target is above ``max_repeats``
    times its source; the excess goes to the others by weight.
    """
    classes = sized.groupBy("_source", _digits(F.col("size")).alias("_digits")).agg(F.sum("size").alias("_words")).checkpoint()
    totals = classes.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("_source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(max_repeats))
    every = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    targets = _shared_out(totals, F.sum("source_size").over(every), "_source").withColumnRenamed("_share", "target")
    evenly = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12)
    targets = targets.select("_source", "source_size", "target", evenly.alias("_evenly"))
    classes = classes.join(targets, "_source").withColumn("_cap", F.col("_words").cast("double")).withColumn("_weight", F.col("_cap") * F.col("_digits"))
    left = F.greatest(F.col("target") - F.col("_evenly") * F.col("source_size"), F.lit(0.0))
    chances = _shared_out(classes, left, "_digits", "_source").withColumn("_chance", F.coalesce(F.try_divide("_share", "_words"), F.lit(0.0)))
    certain = F.when(F.col("_chance") > 1 - 1e-12, 1).otherwise(0)
    chances = chances.withColumn("_whole", F.col("_evenly") + certain).withColumn("_chance", F.when(certain == 0, F.col("_chance")).otherwise(0.0))
    missing = F.col("target") - F.sum(F.col("_whole") * F.col("_words")).over(Window.partitionBy("_source"))
    return chances.select("_source", "_digits", "source_size", "target", "_whole", "_chance", missing.alias("_missing"))


def _order(seed: int) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1: one half is where the cut is expected."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key", "size"), 12) + 0.5) / float(1 << 52)
    odds = random / (1 - random)
    chance = F.col("_chance") / (1 - F.col("_chance"))
    return F.when(F.col("_chance") > 0, odds / (odds + chance)).otherwise(1.0)


def _range(order: Column, level: int) -> Column:
    """The order's first or second digit to the base ``RANGES``."""
    scaled = F.floor(order * float(RANGES**level))
    return F.least(scaled, F.lit(RANGES**level - 1)) % RANGES


def sampling_plan(sized: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """``source_targets`` with, per source, the range (``_first``, ``_second``) of the order that reaches a source's target, and ``_last``:

    of the documents from there on, the one whose size is nearest to what is then still missing.
    """
    targets = source_targets(sized, weights, max_repeats).checkpoint()
    drawn = _with_plan(sized, targets).where("_chance > 0 AND size > 0").withColumn("_order", _order(seed))

    def cut(ranges: DataFrame) -> DataFrame:
        """Of each source's ranges, the one in which the sum, from ``_start`` on, passes what is missing; with the sum before it."""
        before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        summed = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)) + F.col("_start"))
        last = Window.partitionBy("_source").orderBy(F.desc("_range"))
        return summed.where("_before < _missing").withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n")

    first = drawn.groupBy("_source", "_missing", F.lit(0).alias("_start"), _range(F.col("_order"), 1).alias("_range")).agg(F.sum("size").alias("_words"))
    first = cut(first).select("_source", F.col("_range").alias("_first"), F.col("_before").alias("_start")).checkpoint()
    inside = _with_plan(drawn, first).where(_range(F.col("_order"), 1) == F.col("_first"))
    second = inside.groupBy("_source", "_missing", "_first", "_start", _range(F.col("_order"), 2).alias("_range")).agg(F.sum("size").alias("_words"))
    second = cut(second).select("_source", "_first", F.col("_range").alias("_second"), (F.col("_missing") - F.col("_before")).alias("_gap"))
    second = second.checkpoint()
    waiting = _with_plan(drawn, second).where(~_drawn(F.col("_order")))
    fit = F.struct(F.abs(F.col("size") - F.col("_gap")).alias("off"), F.col("_order").alias("order"), F.col("_key").alias("key"))
    last = waiting.where("abs(size - _gap) < _gap").groupBy("_source").agg(F.min(fit).alias("_last"))
    return targets.join(second, "_source", "left").join(last, "_source", "left").checkpoint()


def _drawn(order: Column) -> Column:
    """Whether a place in the order comes before the range in which its source's target is reached."""
    first, second = _range(order, 1), _range(order, 2)
    return (first < F.col("_first")) | ((first == F.col("_first")) & (second < F.col("_second")))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join columns per source, or per source and number of digits, to rows."""
    if "_digits" not in plan.columns:
        return look_up(rows, plan, ["_source"], F.col("_key"), "inner")
    return look_up(rows.withColumn("_digits", _digits(F.col("size"))), plan, ["_source", "_digits"], F.col("_key"), "inner")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 11,
    key: str = "doc_id", source: str = "source", size: str = "size",
) -> DataFrame:
    """``documents`` (key, source, size in words) with ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted).

    The last document of a source is the one that fits its target best. Rows that repeat a key stand or
    fall together. Runs over the same rows agree. Documents without words are not taken. Columns of
    ``documents`` that have the new ones' names are replaced.
    """
    new = ["source_size", "target", "copies", "taken"]
    kept = [c for c in documents.columns if c not in new]
    named = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(key).alias("_key"),
        _named(F.col(source)).alias("_source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
    )
    sized = named.drop("_row").checkpoint()  # the plan passes over it several times, and sizes may be costly to count
    planned = _with_plan(named, sampling_plan(sized, weights, max_repeats, seed))
    order = _order(seed)
    last = F.col("_key").eqNullSafe(F.col("_last.key")) & (order == F.col("_last.order"))
    extra = F.when((F.col("_chance") > 0) & F.coalesce(_drawn(order) | last, _drawn(order), F.lit(False)), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("_whole") + extra).otherwise(0).cast("int")
    planned = planned.withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
    return planned.select("_row.*", *new)
