"""Keyed tables: ordered change batches rewrite only the partitions that they change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.history import KeyedTable
from ledgerlake.operators.merge import upsert_changed, upsert_final
from ledgerlake.plans import commits
from ledgerlake.session import work_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(batches):
    applied = upsert_changed(batches, ["id"], "load_seq", commits.REQUIRED)
    return rows(upsert_final(applied, ["id"], "load_seq").select(*commits.VALUE_COLUMNS, "last_changed_load_seq"))


def open_table(spark, root):
    return KeyedTable(spark, root, commits.COMMITS_SCHEMA, ["id"], "load_seq")


def test_one_more_batch_rewrites_only_what_it_changes(spark, odd_dir):
    batches, root = commits.batches(spark, odd_dir), work_dir(spark, "test_keyed")
    open_table(spark, root).apply(batches)
    table = open_table(spark, root)
    before, last = table.partition_loads(), batches.agg(F.max("load_seq")).first()[0]
    assert rows(table.read()) == expected(batches)
    kept = table.read().orderBy("id").first()
    more = spark.createDataFrame(
        [(last + 1, -5, "new", "open", 1, 1), (last + 1, kept.id, kept.name, kept.state, kept.additions, kept.deletes)],
        "load_seq long, id long, name string, state string, additions long, deletes long",
    )
    table.apply(more)
    changed = {p for p, load in table.partition_loads().items() if before.get(p) != load}
    assert len(changed) == 1 < len(before)
    assert rows(table.read()) == expected(batches.select(*more.columns).unionByName(more))
    assert rows(table.read(version=last)) == expected(batches)
    after = table.partition_loads()
    table.apply(more)  # applied already
    assert table.partition_loads() == after


def test_batch_by_batch_equals_all_at_once_and_keeps_versions(spark, odd_dir):
    batches = commits.batches(spark, odd_dir).where("load_seq <= 4")
    table = open_table(spark, work_dir(spark, "test_keyed_steps"))
    assert table.read().count() == 0
    for number in range(1, 5):
        table.apply(batches.where(F.col("load_seq") == number))
        assert rows(table.read()) == expected(batches.where(F.col("load_seq") <= number))
    assert rows(table.read(version=2)) == expected(batches.where("load_seq <= 2"))
    applied = upsert_changed(batches, ["id"], "load_seq", commits.REQUIRED)
    counts = [F.count_if(F.col("action") == a) for a in ("inserted", "updated")]
    assert rows(table.versions()) == rows(applied.where("action != 'unchanged'").groupBy("load_seq").agg(*counts))


def test_a_stopped_load_changes_nothing_until_it_is_finished(spark, odd_dir, monkeypatch):
    from ledgerlake.history import keyed

    batches, root = commits.batches(spark, odd_dir), work_dir(spark, "test_keyed_stop")
    open_table(spark, root).apply(batches.where("load_seq <= 2"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "keep_first", stop)  # after the changes are written, before the partitions are
        with pytest.raises(RuntimeError, match="stopped"):
            open_table(spark, root).apply(batches.where("load_seq <= 3"))
    table = open_table(spark, root)
    assert rows(table.read()) == expected(batches.where("load_seq <= 2"))
    table.apply(batches)
    assert rows(table.read()) == expected(batches)
    with pytest.raises(ValueError, match="other partitions"):
        KeyedTable(spark, root, commits.COMMITS_SCHEMA, ["id"], "load_seq", partitions=8)
