"""Documents that the tests share."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with nulls, empty and very long texts, copies, repeated rows and clashing column names."""
    plain = "the quick brown fox jumps over the lazy dog near the old stone bridge while rain keeps falling on quiet fields {}"
    rows = [(i, plain.format(f"number {i} tells another story of {i * 7} and {i * 13}"), "a" if i % 3 else "b") for i in range(60)]
    rows += [(100, None, "a"), (101, "", None), (102, " \n\t ", "b"), (103, "word " * 30_000, "a"), (104, rows[5][1], None)]
    rows += [(104, rows[5][1], None), (None, "no id here", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.selectExpr("*", "source AS kept", "1 AS copies", "'x' AS fingerprint", "'y' AS size")
