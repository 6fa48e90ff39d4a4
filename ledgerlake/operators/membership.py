"""Bloom filters as tables: which groups of rows may hold an id, without reading the groups.

A group's filter has one row per block of 32,768 bits. An id belongs to one block of each group and sets
:data:`PROBES` of its bits. With :data:`BITS_PER_ID` bits an id, about one foreign id in 20,000 passes a
group's filter; an id that the group holds always does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap of Spark's bitmap functions.
BLOCK_BITS = 32_768
BITS_PER_ID = 24
PROBES = 8


def _block(column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(column), F.lit("block")), blocks)


def _probes(column: str) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(column), F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def _words(bits: Column) -> Column:
    """A bitmap as 64-bit words, the first byte highest."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS // 64 - 1)), lambda i: F.conv(F.hex(F.substr(bits, i * 8 + 1, F.lit(8))), 16, -10).cast("long"))


def _is_set(words: Column, position: Column) -> Column:
    """Whether a bit is set; a byte's first bit is its lowest."""
    bit = (7 - F.floor(position / 8) % 8) * 8 + position % 8
    return F.getbit(F.get(words, F.floor(position / 64).cast("int")), bit.cast("int")) == 1


def build_filters(rows: DataFrame, group: str, column: str) -> DataFrame:
    """Filters (``group``, blocks, block, bits) of the non-NULL ids in ``column``, for every ``group`` of ``rows``.

    The number of blocks is a power of two, so that groups of about one size share it and are asked together.
    """
    keys = [group, "blocks", "block"]
    ids = rows.where(F.col(column).isNotNull()).select(group, column)
    needed = F.floor(F.count("*") * BITS_PER_ID / BLOCK_BITS) + 1
    sizes = ids.groupBy(group).agg(F.pow(F.lit(2), F.ceil(F.log2(needed))).cast("long").alias("blocks"))
    placed = ids.join(F.broadcast(sizes), group).select(group, "blocks", _block(column, F.col("blocks")).alias("block"), *(p.alias(f"_p{i}") for i, p in enumerate(_probes(column))))
    # One bitmap per probe, united afterwards: an id stays one row.
    bitmaps = placed.groupBy(*keys).agg(*(F.bitmap_construct_agg(f"_p{i}").alias(f"_b{i}") for i in range(PROBES)))
    each = bitmaps.select(*keys, F.explode(F.array(*(f"_b{i}" for i in range(PROBES)))).alias("_bits"))
    return each.groupBy(*keys).agg(F.bitmap_or_agg("_bits").alias("bits"))


def possible_groups(ids: DataFrame, column: str, filters: DataFrame, group: str) -> DataFrame:
    """(``column``, ``group``) for each distinct id and each group whose filter it passes.

    An id meets all groups of one size in one row, so the rows shuffled grow with the ids, not with the groups.
    The sizes are read to the driver: a few powers of two.
    """
    sizes = [r[0] for r in filters.select("blocks").distinct().collect()]
    if not sizes:
        return ids.select(column, F.lit(None).cast(filters.schema[group].dataType).alias(group)).where("false")
    filled = filters.select("blocks", "block", F.struct(F.col(group).alias("name"), _words(F.col("bits")).alias("words")).alias("_f"))
    by_block = filled.groupBy("blocks", "block").agg(F.collect_list("_f").alias("_filters"))
    asked = ids.select(column).where(F.col(column).isNotNull()).distinct().select(column, F.explode(F.array(*map(F.lit, sizes))).alias("blocks"))
    asked = asked.select(column, "blocks", _block(column, F.col("blocks")).alias("block"), F.array(*_probes(column)).alias("_at"))
    met = asked.join(by_block, ["blocks", "block"])
    passed = F.filter("_filters", lambda f: F.forall("_at", lambda at: _is_set(f["words"], at)))
    return met.select(column, F.explode(F.transform(passed, lambda f: f["name"])).alias(group))
