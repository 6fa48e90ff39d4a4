"""Streaming log counts per UTC hour and level, kept in Spark's state store.

No watermark is set, so a line arriving late or out of order still counts in its own hour; the
state holds one count per (hour, level), which grows with time covered, not with line volume.
Each micro-batch emits the changed counts (update mode) and appends them, tagged with the batch
number, to the counts table; the current count of a key is its row from the latest batch. A
replayed micro-batch writes the same absolute counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import utc_hour
from ledgerlake.operators.dedup import keep_first
from ledgerlake.streaming.epochs import EpochTables

LOG_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("message", T.StringType()),
        T.StructField("call_stack", T.ArrayType(T.StringType())),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [T.StructField("event_hour", T.TimestampType()), T.StructField("level", T.StringType()), T.StructField("lines", T.LongType())]
)


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_log_counts(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the counting stream to the end of the available input; returns the counts table."""
    tables = EpochTables(spark, root)
    counts = stream.groupBy(utc_hour("event_time").alias("event_hour"), "level").agg(F.count(F.lit(1)).alias("lines"))

    def handle(changed: DataFrame, epoch: int) -> None:
        tables.write("counts", epoch, changed.select(*COUNTS_SCHEMA.fieldNames()).withColumn("batch", F.lit(epoch).cast("bigint")))

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    stored = tables.read("counts", T.StructType(COUNTS_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
    latest = keep_first(stored, ["event_hour", "level"], [F.col("batch").desc()])
    return latest.select(*COUNTS_SCHEMA.fieldNames())
