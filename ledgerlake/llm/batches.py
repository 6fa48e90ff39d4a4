"""Helpers of the Arrow functions: bounded batches, sampling, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1_000
BATCH_BYTES = 16 * 1024 * 1024
SLICE_BYTES = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small, so that a Python worker holds a few long texts at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes; a null text is empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def slices(texts: list, size: int = SLICE_BYTES) -> Iterator[tuple[int, list]]:
    """Consecutive runs of ``texts`` of about ``size`` in all, each with its first position; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > size:
            yield start, texts[start:i]
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, texts[start:]


def lowest_hashes(df: DataFrame, rows: int, *keys: str, seed: int = 7) -> DataFrame:
    """A repeatable random sample of at most ``rows`` rows: those whose hashed ``keys`` are lowest."""
    return df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(rows)


def sum_arrays(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum the arrays of each ``block``, over the tasks first; ``parts`` has (block int, amounts binary of doubles).

    The result has one array per block, so its size is that of the model, whatever the input.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, amounts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                array = np.frombuffer(amounts)
                sums[block] = sums[block] + array if block in sums else array
        yield pa.record_batch(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["block", "amounts"],
        )

    summed = parts.repartition("block").mapInArrow(add, "block int, amounts binary")
    return {row.block: np.frombuffer(row.amounts) for row in summed.collect()}


def in_blocks(array: np.ndarray, blocks: int) -> pa.RecordBatch:
    """An array cut into ``blocks`` equal parts, as rows for ``sum_arrays``."""
    parts = array.astype(np.float64).reshape(blocks, -1)
    return pa.record_batch(
        [pa.array(np.arange(blocks, dtype=np.int32)), pa.array([x.tobytes() for x in parts], pa.binary())],
        names=["block", "amounts"],
    )
