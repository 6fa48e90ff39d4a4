"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits are linked.

Fingerprints are cut into blocks; two that differ in at most ``distance`` bits agree in the other
blocks, so only those that share these are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, slices, utf8
from ledgerlake.llm.linking import components, deal_groups, look_up, map_groups, smallest_reachable

SEED = 42
CHUNK = 512


def _shingle_hashes(text: bytes, width: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - width, 0) + 1
    ends = ends[min(width, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends.tolist(), strict=True)]


def fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is set if more than half of the shingles' hashes have it."""
    found = np.zeros(len(texts), np.uint64)
    for at, some in slices(texts):
        hashes = [_shingle_hashes(t, width) for t in some]
        sizes = np.array([len(h) for h in hashes])
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        joined = np.array([x for h in hashes for x in h], dtype=np.uint64)
        bits = np.unpackbits(joined.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        packed = np.packbits(counts * 2 > sizes[full][:, None], axis=1, bitorder="little")
        found[at + full] = packed.view(np.uint64).ravel()
    return found


def fingerprint(text: Column | str = "text", width: int = 3) -> Column:
    """The fingerprint of a whole text as a long; a text without words, or a null, has 0.

    A-Z count as a-z, words are runs without blanks, tabs or line ends, and repeated shingles count
    each time. A text shorter than ``width`` words is one shingle.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts.to_pylist(), width).view(np.int64))

    return F.arrow_udf(of, "long")(utf8(text))


def _blocks(column: str, distance: int, spare: int) -> Column:
    """One key for each choice of ``spare`` blocks out of ``distance + spare``: close pairs agree in at least one."""
    n = distance + spare
    edges = [round(64 * i / n) for i in range(n + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(n), spare)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        mask -= (1 << 64) * (mask >> 63)
        keys.append(F.struct(F.lit(number).alias("_block"), F.col(column).bitwiseAND(F.lit(mask)).alias("_bits")))
    return F.array(*keys)


def near_fingerprints(prints: DataFrame, distance: int = 2, spare: int = 2) -> DataFrame:
    """(node, component) for the fingerprints of ``prints`` (fingerprint, distinct) that have a close one."""

    def compare(group: pa.Table) -> pa.Table | None:
        values = group.column("fingerprint").to_numpy()
        chunk = group.column("_chunk").to_numpy()
        left, right = np.flatnonzero(chunk == chunk.min()), np.flatnonzero(chunk == chunk.max())
        differ = np.bitwise_count(values[left][:, None] ^ values[right][None, :])
        a, b = np.nonzero(differ <= distance)
        order = np.argsort(values)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        least = values[order][smallest_reachable(len(values), rank[left[a]], rank[right[b]])]
        moved = least != values[order]
        return pa.table({"a": values[order][moved], "b": least[moved]}) if moved.any() else None

    keyed = prints.select("fingerprint", F.explode(_blocks("fingerprint", distance, spare)).alias("_key")).select("fingerprint", "_key.*")
    dealt = deal_groups(keyed, ["_block", "_bits"], "fingerprint", CHUNK)
    return components(map_groups(dealt, ["_block", "_bits", "_a", "_b"], compare, "a long, b long"))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest key that links lead to. Rows that repeat a key are each returned.
    """
    bound_batches(documents.sparkSession)
    printed = documents.select(F.col(key), fingerprint(documents[text], width).alias("fingerprint")).checkpoint()
    least = printed.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    linked = near_fingerprints(least.select("fingerprint"), distance).withColumnsRenamed({"node": "fingerprint", "component": "_root"})
    joined = least.join(linked, "fingerprint", "left").withColumn("_root", F.coalesce("_root", "fingerprint")).checkpoint()
    roots = joined.groupBy("_root").agg(F.min("_least").alias("component_id"))
    classes = look_up(joined.select("fingerprint", "_root"), roots, ["_root"], F.col("fingerprint"), "inner")
    return look_up(printed, classes.drop("_root"), ["fingerprint"], F.col(key), "inner").select(key, "fingerprint", "component_id")
