"""Comparing rows within groups of any size, and joining the links found into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

SALTS = 16
SHARES = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, how: str = "left", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` with a ``table`` that has one row per key; a key with very many rows is spread over tasks.

    ``spread`` is an expression that differs between rows of one key; ``table`` is repeated ``salts`` times.
    """
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    return dealt.join(salted, [*keys, "_salt"], how).drop("_salt")


def look_up_by_share(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, weight: str) -> DataFrame:
    """Inner join of ``rows`` with a stored ``table`` of one row per key, whose ``weight`` is the key's number of rows.

    A key is dealt to as many tasks as it has thousandths of the rows, told apart by ``spread``; fewer
    than a thousand keys have more than one, so only these are broadcast.
    """
    total = table.agg(F.sum(weight)).first()[0] or 1
    tasks = F.greatest(F.ceil(F.col(weight) * SHARES / total), F.lit(1)).cast("int")
    hot = table.select(*keys, tasks.alias("_tasks")).where("_tasks > 1")
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), tasks - 1))).drop(weight)
    dealt = rows.join(F.broadcast(hot), keys, "left")
    dealt = dealt.withColumn("_salt", F.pmod(F.xxhash64(spread), F.coalesce("_tasks", F.lit(1))).cast("int")).drop("_tasks")
    return dealt.join(salted, [*keys, "_salt"]).drop("_salt")


def deal_groups(rows: DataFrame, keys: list[str], unique: str, chunk: int, guest: str | None = None) -> DataFrame:
    """Deal each group's rows to tasks that together compare every pair once, in chunks of about ``chunk`` rows.

    Adds ``_a``, ``_b`` (the pair of chunks to compare) and ``_chunk`` (the row's own). Rows of which
    ``guest`` is true are compared with the group's other rows only, never with each other. Groups
    without a pair to compare are left out.
    """
    is_guest = F.col(guest) if guest else F.lit(False)
    sizes = rows.groupBy(*keys).agg(F.count_if(~is_guest).alias("_own"), F.count_if(is_guest).alias("_guests"))
    sizes = sizes.where((F.col("_own") > 0) & (F.col("_own") + F.col("_guests") > 1))
    own, guests = (F.ceil(F.col(c) / chunk).cast("int") for c in ("_own", "_guests"))
    sizes = sizes.select(*keys, own.alias("_own"), guests.alias("_guests"))
    place = F.xxhash64(F.lit("chunk"), F.col(unique))
    chunk_of = F.when(is_guest, F.col("_own") + F.pmod(place, F.greatest("_guests", F.lit(1)))).otherwise(F.pmod(place, F.col("_own")))
    dealt = look_up(rows, sizes, keys, F.col(unique), "inner").withColumn("_chunk", chunk_of.cast("int"))
    last = F.when(is_guest, F.col("_own")).otherwise(F.col("_own") + F.col("_guests")) - 1
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), last)))
    return dealt.select(
        *rows.columns, F.least("_chunk", "_other").alias("_a"), F.greatest("_chunk", "_other").alias("_b"), "_chunk"
    )


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, read in order from sorted partitions, one group in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        held_key = None
        done: list[pa.Table] = []
        count = 0

        def finish() -> None:
            nonlocal count
            if held and (out := function(pa.concat_tables(held))) is not None and out.num_rows:
                done.append(out)
                count += out.num_rows

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
            changed = np.zeros(batch.num_rows - 1, dtype=bool)
            for values in columns:
                changed |= values[1:] != values[:-1]
            edges = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                key = tuple(values[start] for values in columns)
                if key != held_key:
                    finish()
                    held, held_key = [], key
                held.append(table.slice(start, end - start))
            if count > 50_000:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
                done, count = [], 0
        finish()
        if done:
            yield from pa.concat_tables(done).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the points 0..n-1 with links a-b, the smallest point that each one reaches."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(before, label):
            return label


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), both long: the smallest node it is connected to.

    Alternates two steps until nothing moves: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours. The number of links never grows, and each turn is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where(F.col("a") != F.col("b")).select(high, low).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        far = look_up(both, least, ["a"], F.col("b"), "inner").where(F.col("b") > F.col("a"))
        links = far.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = look_up(links, least, ["a"], F.col("b"), "inner").where(F.col("b") != F.col("least"))
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = near.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
