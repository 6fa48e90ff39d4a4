"""Versioned change tables: time travel, rollback, expiry, staged changes and publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.history import ChangeTable
from ledgerlake.session import work_dir

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 4, day, tzinfo=UTC)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def table(spark):
    """Keyless rows with a duplicate and a NULL: v1 and v2 append, v3 deletes negatives."""
    t = ChangeTable(spark, work_dir(spark, "test_history"))
    t.append(spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None)], "k int, x double"), committed_at=at(1))
    t.append(spark.createDataFrame([(3, -1.0), (4, 2.0)], "k int, x double"), committed_at=at(2))
    t.delete_where(F.col("x") < 0, committed_at=at(3))
    return t


def test_read_versions_and_times(spark, table):
    assert rows(table.read(1)) == [(1, 5.0), (1, 5.0), (2, None)]
    assert rows(table.read(2)) == [(1, 5.0), (1, 5.0), (2, None), (3, -1.0), (4, 2.0)]
    assert rows(table.read()) == [(1, 5.0), (1, 5.0), (2, None), (4, 2.0)]
    assert rows(table.read(as_of=dt.datetime(2026, 4, 2, 12, tzinfo=UTC))) == rows(table.read(2))
    with pytest.raises(ValueError):
        table.read(as_of=dt.datetime(2026, 3, 1, tzinfo=UTC))


def test_history_counts(spark, table):
    h = [(r.version, r.parent, r.operation, r.added_rows, r.removed_rows, r.total_rows) for r in table.history().orderBy("version").collect()]
    assert h == [(1, None, "append", 3, 0, 3), (2, 1, "append", 2, 0, 5), (3, 2, "delete", 0, 1, 4)]


def test_rollback_restores_rows_as_new_version(spark, table):
    v = table.rollback(1, committed_at=at(4))
    assert v == 4 and rows(table.read()) == rows(table.read(1))
    assert rows(table.read(3)) == [(1, 5.0), (1, 5.0), (2, None), (4, 2.0)]
    last = table.history().orderBy(F.col("version").desc()).first()
    assert last.parent == 3 and "1" in last.label


def test_versions_after_large_changes_read_without_comparing_rows(spark, capsys):
    """Copies and NULLs survive updates, deletes and a rollback, and no such version is read through a shuffle of its rows."""
    t = ChangeTable(spark, work_dir(spark, "test_large_changes"))
    t.append(spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None)], "k int, x double"), committed_at=at(1))
    t.append(spark.createDataFrame([(3, -1.0), (4, 2.0)], "k int, x double"), committed_at=at(2))
    t.update_where({"x": "x + 1"}, "k < 4", committed_at=at(3))
    t.delete_where("x > 5", committed_at=at(4))
    t.rollback(2, committed_at=at(5))
    t.append(spark.createDataFrame([(1, 5.0)], "k int, x double"), committed_at=at(6))
    first = [(1, 5.0), (1, 5.0), (2, None), (3, -1.0), (4, 2.0)]
    expected = {2: first, 3: [(1, 6.0), (1, 6.0), (2, None), (3, 0.0), (4, 2.0)], 4: [(2, None), (3, 0.0), (4, 2.0)], 5: first, 6: [*first, (1, 5.0)]}
    for version, wanted in expected.items():
        read = t.read(version)
        assert rows(read) == sorted(wanted, key=repr)
        capsys.readouterr()
        read.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
    assert [(h.added_rows, h.removed_rows, h.total_rows) for h in t.history().orderBy("version").collect()][2:] == [(4, 4, 5), (0, 2, 3), (6, 4, 5), (1, 0, 6)]
    kept = t.expire(work_dir(spark, "test_large_expired"), older_than=at(4))
    assert {v: rows(kept.read(v)) for v in (4, 5, 6)} == {v: sorted(expected[v], key=repr) for v in (4, 5, 6)}


def test_expire_keeps_current_rows(spark, table):
    kept = table.expire(work_dir(spark, "test_expired"), older_than=at(3), retain_last=1)
    assert [r.version for r in kept.history().collect()] == [3]
    assert rows(kept.read()) == rows(table.read())
    with pytest.raises(ValueError):
        kept.read(1)


def test_stage_publish_and_discard(spark, table):
    before = rows(table.read())
    table.stage("drop-ones", table.removal_of(F.col("k") == 1))
    assert rows(table.read()) == before
    assert [r.stage for r in table.staged().collect()] == ["drop-ones"]
    assert rows(table.read_staged("drop-ones")) == [(2, None), (4, 2.0)]
    table.publish("drop-ones")
    assert rows(table.read()) == [(2, None), (4, 2.0)]
    assert table.staged().count() == 0

    table.stage("drop-all", table.removal_of(F.lit(True)))
    assert table.read_staged("drop-all").count() == 0
    table.discard("drop-all")
    assert table.staged().count() == 0 and rows(table.read()) == [(2, None), (4, 2.0)]


def test_publish_checks_rows_still_exist(spark, table):
    table.stage("drop-four", table.removal_of(F.col("k") == 4))
    table.delete_where(F.col("k") == 4, committed_at=at(5))
    with pytest.raises(ValueError, match="no longer holds"):
        table.publish("drop-four")


def test_net_rows_spreads_hot_rows(spark):
    from ledgerlake.history.changes import SIGN, net_rows

    hot = spark.range(2500).select(F.lit("hot").alias("v"), F.lit(1).alias(SIGN))
    cold = spark.createDataFrame([("a", 1), ("a", 1), ("a", -1), ("b", -1)], f"v string, {SIGN} int")
    out = net_rows(hot.unionByName(cold), ["v"], chunk=1000)
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"hot": 2500, "a": 1}


def test_size_shuffles(spark):
    from ledgerlake.session import size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffles(spark, 100 * 1024**4) == 819_200
        assert size_shuffles(spark, 1024**4) == 8192
        assert size_shuffles(spark, 10) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))


def write_versions(table, applied):
    """One version per batch with inserts or updates: the new rows added, replaced rows removed."""
    from ledgerlake.history.changes import SIGN, VERSION
    from ledgerlake.plans import commits

    spark = table.spark
    changing = applied.where(F.col("action") != "unchanged")
    seqs = [r[0] for r in changing.select("load_seq").distinct().orderBy("load_seq").collect()]
    if not seqs:
        return
    version_of = {s: i + 1 for i, s in enumerate(seqs)}
    mapping = spark.createDataFrame(list(version_of.items()), "load_seq long, " + VERSION + " int")
    added = changing.select("load_seq", *commits.VALUE_COLUMNS, F.lit(1).alias(SIGN))
    removed = changing.where(F.col("action") == "updated").select(
        "load_seq", "id", *[F.col("previous")[c].alias(c) for c in commits.VALUE_COLUMNS if c != "id"], F.lit(-1).alias(SIGN)
    )
    rows = added.unionByName(removed).join(F.broadcast(mapping), "load_seq").drop("load_seq")
    table.commit_all(rows, [(v, f"load_seq {s}") for s, v in version_of.items()], operation="upsert")


def test_upsert_writes_one_version_per_changing_batch(spark, sf001):
    from ledgerlake.operators.merge import upsert_changed, upsert_final
    from ledgerlake.plans import commits

    applied = upsert_changed(commits.batches(spark, sf001), ["id"], "load_seq", commits.REQUIRED).cache()
    table = ChangeTable(spark, work_dir(spark, "test_commit_versions"))
    write_versions(table, applied)
    changing = applied.where(F.col("action") != "unchanged").select("load_seq").distinct().count()
    history = table.history().orderBy("version").collect()
    assert len(history) == changing and [r.version for r in history] == list(range(1, changing + 1))
    final = upsert_final(applied, ["id"], "load_seq").select(*commits.VALUE_COLUMNS)
    assert rows(table.read()) == rows(final)
    assert history[-1].total_rows == final.count()
