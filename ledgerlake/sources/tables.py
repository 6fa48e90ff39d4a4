"""Named tables in the session catalog, stored as Parquet.

These wrap what a Spark user writes (``CREATE TABLE``, ``saveAsTable``, ``insertInto``) and add what
a table format would otherwise provide: required columns, overwriting a table from a plan that reads
it, and attaching existing files without copying.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.schema import add_columns, require_schema

# Table property that lists the columns which writes must fill (Spark keeps no NOT NULL for Parquet tables).
REQUIRED_PROPERTY = "ledgerlake.required"


def _ddl(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        part = f"`{f.name}` {f.dataType.simpleString()}"
        if not f.nullable:
            part += " NOT NULL"
        comment = f.metadata.get("comment") if f.metadata else None
        if comment:
            part += " COMMENT '" + comment.replace("'", "\\'") + "'"
        parts.append(part)
    return ", ".join(parts)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    replace: bool = False,
    partitioned_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create the namespace and an empty typed Parquet table if absent; ``replace`` drops it first.

    Fields that aren't nullable are required: ``append_rows`` and ``overwrite_table`` refuse rows without them.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    sql = f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet"
    if partitioned_by:
        sql += f" PARTITIONED BY ({', '.join(partitioned_by)})"
    if location:
        sql += f" LOCATION '{location}'"
    if required := [f.name for f in schema.fields if not f.nullable]:
        sql += f" TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{json.dumps(required)}')"
    spark.sql(sql)


def _describe(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def require_columns(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Refuse rows without these columns in later writes; stored rows stay as they are."""
    required = json.loads(_describe(spark, table).get("table_properties", {}).get(REQUIRED_PROPERTY, "[]"))
    names = json.dumps(list(dict.fromkeys([*required, *columns])))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{names}')")


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    """The table's columns; those that writes must fill aren't nullable."""
    required = json.loads(_describe(spark, table).get("table_properties", {}).get(REQUIRED_PROPERTY, "[]"))
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in required, f.metadata) for f in spark.table(table).schema.fields])


def save_as_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Create (or replace) a table from a DataFrame's own schema and rows; returns the table."""
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def append_rows(df: DataFrame, table: str, by_name: bool = True) -> None:
    """Append rows to an existing table, matching columns by name (or by position). Not idempotent.

    Raises ``SchemaViolation`` before writing if a required column has a NULL or, by name, if the table
    lacks a column. Columns that ``df`` lacks are NULL.
    """
    schema = table_schema(df.sparkSession, table)
    if not by_name:
        df = df.toDF(*schema.fieldNames())
    require_schema(df, schema).write.insertInto(table, overwrite=False)


def insert_values(spark: SparkSession, table: str, rows: Sequence[tuple]) -> None:
    """Insert literal rows (arrays, NULLs and timestamps included), typed by the table's schema."""
    schema = spark.table(table).schema
    spark.createDataFrame(list(rows), schema).write.insertInto(table, overwrite=False)


def overwrite_table(df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of a table by ``df``, which may be computed from the table; returns the table.

    The rows are written once, to a new folder beside the table's own, and the table then points there.
    Whoever reads it sees the old rows until then, also if the write stops midway; the old folder is
    kept for running queries. Rows that break the table's schema raise ``SchemaViolation`` and change
    nothing. Tables with partitions keep a folder for each of these and are refused.
    """
    spark = df.sparkSession
    about = _describe(spark, table)
    if about.get("partition_columns"):
        raise ValueError(f"{table} has partitions; overwrite these instead")
    schema = table_schema(spark, table)
    rows = require_schema(df, schema).select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields])
    folder = about["location"].rstrip("/").split("~")[0] + f"~{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def attach_table(spark: SparkSession, table: str, path: str, schema: T.StructType, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Expose existing (partitioned) Parquet files under a name without copying them.

    Re-attaching an attached name discovers partitions written since and drops cached listings.
    """
    if spark.catalog.tableExists(table):
        if partitioned_by:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    else:
        create_table(spark, table, schema, partitioned_by=partitioned_by, location=path)
        if partitioned_by:
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def define_view(spark: SparkSession, name: str, query: str, columns: Sequence[str] | None = None, comment: str | None = None, temporary: bool = False) -> DataFrame:
    """``CREATE OR REPLACE [TEMPORARY] VIEW name (columns) AS query``. The view stores the query
    text, so every read plans it again and sees rows appended to the underlying files since."""
    cols = f" ({', '.join(columns)})" if columns else ""
    note = f" COMMENT '{comment}'" if comment else ""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name}{cols}{note} AS {query}")
    return spark.table(name)


def scan_table(df: DataFrame, where=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``where`` is true (a Column or SQL text), limited to ``columns`` in that order."""
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    if columns:
        df = df.select(*columns)
    return df


def append_widening(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` to the Parquet table at ``path`` by column name, widening the table's
    schema with the columns it lacks (added at the end; older rows read NULL in them)."""
    current = spark.read.option("mergeSchema", True).parquet(path)
    new_fields = [f for f in incoming.schema.fields if f.name not in current.columns]
    widened = T.StructType(current.schema.fields + new_fields)
    aligned = incoming.select(*[F.col(f.name) if f.name in incoming.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in widened.fields])
    aligned.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path).select(*widened.fieldNames())


def overwrite_with_column(spark: SparkSession, table: str, name: str, value: Column) -> DataFrame:
    """Replace a table's rows by themselves plus a new column ``name``, which its schema gains first."""
    widened = spark.table(table).withColumn(name, value)
    add_columns(spark, table, [widened.schema[name]])
    return overwrite_table(widened, table)
