"""Jobs over the job log table ``app_logs``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import array_bounds, epoch_millis, format_epoch_millis as render_millis, map_value, utc_hour
from ledgerlake.functions.collections import map_of as literal_map_of
from ledgerlake.layout import Layout
from ledgerlake.layout.partitioning import read_window, write_layout
from ledgerlake.session import pin_utc, table_path, work_dir
from ledgerlake.sources.tables import insert_values as insert_rows
from ledgerlake.sources.tables import save_as_table

# Window of error lines read back from the hour/level layout.
ERROR_WINDOW = ("2026-01-10 00:00:00", "2026-01-11 00:00:00")
# Literal rows inserted by the insert job: level, UTC time, message, call stack.
LITERAL_LOG_ROWS = [
    ("ERROR", _dt.datetime(2026, 1, 31, 10, 0, 0, tzinfo=_dt.timezone.utc), "literal failure", ["frame-a", "frame-b"]),
    ("INFO", _dt.datetime(2026, 1, 31, 10, 5, 0, tzinfo=_dt.timezone.utc), "literal start", None),
    ("WARN", _dt.datetime(2026, 1, 31, 10, 10, 0, tzinfo=_dt.timezone.utc), "literal slow", []),
]


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, "app_logs"))


def format_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log times as epoch milliseconds and as ``YYYY-MM-DD HH:MM:SS UTC`` text."""
    df = logs(spark, data_dir).select("event_time", "level", epoch_millis("event_time").alias("epoch_ms"))
    return df.withColumn("formatted", render_millis("epoch_ms"))


def logs_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs written by UTC hour and level; error lines of one day read back through the layout."""
    layout = Layout("event_time", "hour", "event_hour", identity=("level",))
    out = work_dir(spark, "logs_by_hour_level")
    write_layout(logs(spark, data_dir), out, layout, table="logs_by_hour_level")
    errors = read_window(spark, out, layout, *ERROR_WINDOW, table="logs_by_hour_level").where(F.col("level") == "ERROR")
    return errors.select("level", "event_time", "message", "call_stack")


def error_stack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and warning lines with call-stack depth and first and last frames."""
    depth, top, bottom = array_bounds("call_stack")
    df = logs(spark, data_dir).where(F.col("level").isin("ERROR", "WARN"))
    return df.select("level", "event_time", depth.cast("int").alias("depth"), top.alias("top_frame"), bottom.alias("bottom_frame"))


def insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the log table with three literal rows inserted (arrays, NULL and empty stacks)."""
    table = "app_logs_copy"
    save_as_table(logs(spark, data_dir), table, location=work_dir(spark, table))
    insert_rows(spark, table, LITERAL_LOG_ROWS)
    return spark.table(table).select("level", "event_time", "message", "call_stack")


def array_map_exprs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log line, its attributes as a map (level, UTC hour, stack depth) and the ends of its call
    stack as an array, with one attribute read back by key."""
    depth, top, bottom = array_bounds("call_stack")
    df = logs(spark, data_dir)
    attributes = literal_map_of(
        {"level": F.col("level"), "hour": F.date_format(utc_hour("event_time"), "yyyy-MM-dd HH:00"), "depth": depth.cast("string")}
    )
    ends = F.filter(F.array(top, bottom), lambda x: x.isNotNull())
    return df.select("event_time", "level", attributes.alias("attributes"), ends.alias("stack_ends")).withColumn(
        "attribute_level", map_value("attributes", "level")
    )


def log_counts_by_hour_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per UTC hour and level."""
    return logs(spark, data_dir).groupBy(utc_hour("event_time").alias("event_hour"), "level").agg(F.count(F.lit(1)).alias("lines"))

