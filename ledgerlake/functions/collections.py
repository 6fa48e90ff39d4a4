"""Array and map expressions used by log rows and metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[str] | None) -> Column:
    """An ``array<string>`` literal; ``None`` gives a typed NULL and ``[]`` an empty array."""
    if values is None:
        return F.lit(None).cast("array<string>")
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def literal_map(entries: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal, as used for commit summaries and options."""
    if not entries:
        return F.create_map().cast("map<string,string>")
    parts: list[Column] = []
    for k, v in entries.items():
        parts += [F.lit(k), F.lit(v)]
    return F.create_map(*parts)


def map_of(entries: Mapping[str, Column]) -> Column:
    """``map(k1, v1, ...)`` from literal keys to column values."""
    parts: list[Column] = []
    for k, v in entries.items():
        parts += [F.lit(k), v]
    return F.create_map(*parts)


def map_value(m: str | Column, key: str) -> Column:
    """``m[key]``, NULL when the key is absent."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(mc, F.lit(key))


def array_bounds(arr: str | Column) -> tuple[Column, Column, Column]:
    """(size, first element, last element) of an array; NULL size for NULL, NULL ends when empty."""
    a = F.col(arr) if isinstance(arr, str) else arr
    depth = F.when(a.isNotNull(), F.size(a))
    first = F.when(F.size(a) > 0, F.get(a, 0))
    last = F.when(F.size(a) > 0, F.get(a, F.size(a) - 1))
    return depth, first, last
