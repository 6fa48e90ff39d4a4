"""Append-only tables written once per micro-batch: ``root/<name>/epoch=N/``, committed when
``_SUCCESS`` exists.

A micro-batch writes only its own epoch folder (a replay keeps the committed folder, whose rows
are the ones it would write) and reads the committed epochs before it, so its writes cost the size of the batch, not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import list_dirs, path_exists


class EpochTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, epoch: int) -> str:
        return f"{self.root}/{name}/epoch={epoch}"

    def committed(self, name: str) -> list[int]:
        epochs = []
        for d in list_dirs(self.spark, f"{self.root}/{name}"):
            if d.startswith("epoch=") and path_exists(self.spark, f"{self.root}/{name}/{d}/_SUCCESS"):
                epochs.append(int(d.split("=", 1)[1]))
        return sorted(epochs)

    def read(self, name: str, schema, after: int | None = None, below: int | None = None) -> DataFrame:
        """Rows of the committed epochs ``after < epoch < below`` (open ends when None), as one DataFrame."""
        epochs = [e for e in self.committed(name) if (after is None or e > after) and (below is None or e < below)]
        if not epochs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(name, e) for e in epochs])

    def last_before(self, name: str, below: int | None = None) -> int | None:
        epochs = [e for e in self.committed(name) if below is None or e < below]
        return epochs[-1] if epochs else None

    def write(self, name: str, epoch: int, df: DataFrame) -> None:
        """Write one epoch's rows. A committed epoch is kept as it is (a replay would write the same
        rows); only a folder left uncommitted by an interrupted write is written again."""
        path = self.path(name, epoch)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
