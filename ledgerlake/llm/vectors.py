"""Near-duplicate embeddings: spherical k-means cells, exact cosine products within cells, one kept per group.

A vector also visits those neighbouring cells that can hold a partner of it, by its angle to the
border between the cells; so every pair above the threshold meets in exactly one cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import lowest_hashes
from ledgerlake.llm.linking import components, deal_groups, look_up, map_groups, smallest_reachable

CHUNK = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_cells(sample: np.ndarray, cells: int, turns: int = 12) -> np.ndarray:
    """Unit centres of a spherical k-means over the rows of ``sample``."""
    points = _unit(sample)
    centres = points[np.random.default_rng(4).permutation(len(points))[:cells]]
    for _ in range(turns):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _cells_of(centres: dict[int, np.ndarray], threshold: float):
    """A function giving each vector its cell first, then the lower-numbered cells it visits."""
    reach = np.sqrt(max(0.0, 1 - threshold**2)) + 1e-9

    def cells(vectors: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in vectors])
        lists: list[list[int]] = [[0]] * len(sizes)
        for size in np.unique(sizes):
            middles, rows = centres.get(int(size)), np.flatnonzero(sizes == size)
            if middles is None:
                continue
            near = _unit(_matrix(vectors.take(pa.array(rows)))) @ middles.T
            home = near.argmax(axis=1)
            apart = np.linalg.norm(middles[home][:, None, :] - middles[None, :, :], axis=2)
            visits = near.max(axis=1, keepdims=True) - near <= reach * apart
            visits &= np.arange(len(middles))[None, :] < home[:, None]
            for row, own, other in zip(rows, home, visits, strict=True):
                lists[row] = [int(own), *np.flatnonzero(other).tolist()]
        return pa.array(lists, pa.list_(pa.int32()))

    return cells


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table | None:
        group = group.combine_chunks()
        chunk, ids, copies = (group.column(c).to_numpy() for c in ("_chunk", "_id", "_copies"))
        a, b = group.column("_a")[0].as_py(), group.column("_b")[0].as_py()
        left, right = np.flatnonzero(chunk == a), np.flatnonzero(chunk == b)
        if not len(left) or not len(right):
            return None
        points = _unit(_matrix(group.column("_vector").chunk(0)))
        near = points[left] @ points[right].T >= threshold
        if a == b:
            np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        links[left] += near @ copies[right]
        if a != b:
            links[right] += copies[left] @ near
        x, y = np.nonzero(near)
        order = np.argsort(ids)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        least = ids[order][smallest_reachable(len(ids), rank[left[x]], rank[right[y]])][rank]
        linked = links > 0
        return pa.table({"_id": ids[linked], "_links": links[linked], "_least": least[linked]})

    return compare


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.98, cells: int = 16, max_sample: int = 16_384,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors of one label, and of one length, are linked if their cosine is at least ``threshold``.
    A vector that is null, zero or has a null or non-finite component, or no label, has no link.
    Equal vectors are compared once and count as often as they occur. The cells are fitted on at
    most ``max_sample`` vectors; they only divide the work, so the result doesn't depend on them.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("_key"), F.col(label).alias("_label"), F.col(vector).cast("array<double>").alias("_vector"))
    usable = rows.where(F.col("_label").isNotNull() & F.col("_key").isNotNull() & _usable(F.col("_vector")))
    distinct = usable.groupBy("_label", "_vector").agg(F.min("_key").alias("_id"), F.count("*").alias("_copies")).checkpoint()

    sample: dict[int, list] = {}
    for row in lowest_hashes(distinct.select("_id", "_vector"), max_sample, "_id").collect():
        sample.setdefault(len(row._vector), []).append(row._vector)
    centres = {size: fit_cells(np.array(found), cells) for size, found in sample.items()}
    placed = distinct.withColumn("_cells", F.arrow_udf(_typed(_cells_of(centres, threshold)), "array<int>")("_vector"))
    placed = placed.select("*", F.size("_vector").alias("_size"), F.posexplode("_cells").alias("_visit", "_cell"))
    placed = placed.select("_label", "_size", "_cell", (F.col("_visit") > 0).alias("_guest"), "_id", "_copies", "_vector")
    keys = ["_label", "_size", "_cell"]
    dealt = deal_groups(placed, keys, "_id", CHUNK, guest="_guest")
    found = map_groups(dealt, [*keys, "_a", "_b"], _compare(threshold), "_id long, _links long, _least long").checkpoint()

    links = found.groupBy("_id").agg(F.sum("_links").alias("_links"))
    roots = components(found.select(F.col("_id").alias("a"), F.col("_least").alias("b"))).withColumnRenamed("node", "_id")
    classes = distinct.join(links, "_id", "left").join(roots, "_id", "left").select(
        "_label", "_vector", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"), F.coalesce("component", "_id").alias("component_id")
    )
    joined = look_up(rows, classes, ["_label", "_vector"], F.col("_key"))
    component = F.coalesce("component_id", "_key")
    return joined.select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("_key"), F.lit(True)).alias("kept"),
    )


def _typed(function):
    """``function`` with the type hints by which Spark recognises one array in, one array out."""

    def run(values: pa.Array) -> pa.Array:
        return function(values)

    return run
