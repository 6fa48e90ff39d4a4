"""A keyed table that takes ordered change batches and rewrites only the partitions they change.

Layout under ``root``, where ``load=N`` is one call of :meth:`KeyedTable.apply` whose last batch is N:

* ``changes/load=N/``          the rows that its batches inserted or updated, with their batch number;
* ``current/load=N/part=P/``   the whole current contents of each partition that they change.

Partitions go by a hash of the key. A partition's current contents are those of the last load that has it, so
a load costs the partitions it changes, not the table. It counts once its ``current`` folder is committed: a
stopped one leaves the table as it was, and the next call finishes it. Nothing is rewritten in place, and
every batch that changed something stays readable as a version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.merge import upsert_changed
from ledgerlake.sources.files import list_dirs, path_exists


class KeyedTable:
    """Rows of ``schema``, one per ``keys``, changed by batches numbered in the column ``seq``.

    ``partitions`` is fixed for a table's life: choose it so that one partition of the full-grown table is
    a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], seq: str, partitions: int = 16):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/by={partitions}"
        others = [d for d in list_dirs(spark, root) if d.startswith("by=") and d != f"by={partitions}"]
        if others:
            raise ValueError(f"{root} holds a table with other partitions: {others[0]}")
        self.keys, self.seq = list(keys), seq
        self.columns = schema.fieldNames()
        self.required = [f.name for f in schema.fields if not f.nullable]
        self.stored_schema = T.StructType([*schema.fields, T.StructField(seq, T.LongType())])
        self.change_schema = T.StructType([*self.stored_schema.fields, T.StructField("action", T.StringType())])
        self.part = F.pmod(F.xxhash64(*self.keys), F.lit(partitions)).cast("int")

    def _loads(self) -> list[int]:
        """Committed loads, newest first."""
        folder = f"{self.root}/current"
        loads = [d for d in list_dirs(self.spark, folder) if path_exists(self.spark, f"{folder}/{d}/_SUCCESS")]
        return sorted((int(d.split("=")[1]) for d in loads), reverse=True)

    def partition_loads(self) -> dict[int, int]:
        """For each partition, the load that holds its current contents."""
        newest: dict[int, int] = {}
        for load in self._loads():
            for folder in list_dirs(self.spark, f"{self.root}/current/load={load}"):
                if folder.startswith("part="):
                    newest.setdefault(int(folder.split("=")[1]), load)
        return newest

    def _stored(self, parts: Iterable[int] | None = None) -> DataFrame:
        wanted = None if parts is None else set(parts)
        paths = [f"{self.root}/current/load={n}/part={p}" for p, n in self.partition_loads().items() if wanted is None or p in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(*paths)

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def apply(self, batches: DataFrame) -> None:
        """Apply the batches numbered above the last one applied, in ascending order.

        Rules are those of :func:`~ledgerlake.operators.merge.upsert_changed`. Batches applied before are
        skipped, so a repeated call changes nothing.
        """
        loads = self._loads()
        pending = batches.select(*self.columns, F.col(self.seq).cast("bigint").alias(self.seq)).where(F.col(self.seq).isNotNull())
        if loads:
            pending = pending.where(F.col(self.seq) > loads[0])
        last = pending.agg(F.max(self.seq)).first()[0]
        if last is None:
            return
        written = f"{self.root}/changes/load={last}"
        if not path_exists(self.spark, f"{written}/_SUCCESS"):
            before = self._stored(self._parts_of(pending)) if loads else self._stored([])
            applied = upsert_changed(before.unionByName(pending), self.keys, self.seq, self.required)
            if loads:
                applied = applied.where(F.col(self.seq) > loads[0])
            applied.where("action != 'unchanged'").select(*self.change_schema.fieldNames()).write.mode("overwrite").parquet(written)
        changes = self.spark.read.schema(self.change_schema).parquet(written).drop("action")
        before = self._stored(self._parts_of(changes)) if loads else self._stored([])
        current = keep_first(before.unionByName(changes), self.keys, [F.col(self.seq).desc()]).withColumn("part", self.part)
        current.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/current/load={last}")

    def _changes(self) -> DataFrame:
        paths = [f"{self.root}/changes/load={n}" for n in self._loads()]
        if not paths:
            return self.spark.createDataFrame([], self.change_schema)
        return self.spark.read.schema(self.change_schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The table now, or as it was after batch ``version``; ``seq`` is the batch of a row's last change."""
        if version is None:
            return self._stored()
        return keep_first(self._changes().where(F.col(self.seq) <= version).drop("action"), self.keys, [F.col(self.seq).desc()])

    def versions(self) -> DataFrame:
        """One row per batch that changed something, with the rows it inserted and updated."""
        counts = [F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated")]
        return self._changes().groupBy(self.seq).agg(*counts)
