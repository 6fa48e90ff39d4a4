"""Schema operations: conforming batches, adding, renaming and reordering columns, widening and checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly ``schema``'s columns, in its order and types; absent columns become typed NULLs.

    Columns of ``df`` not in ``schema`` are dropped. Casts use ``try_cast`` so a value that does not
    fit becomes NULL instead of failing the batch.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def add_columns(spark: SparkSession, table: str, fields: Sequence[T.StructField]) -> list[str]:
    """``ALTER TABLE ADD COLUMNS`` for the fields the table lacks; returns the names added.

    Safe to repeat: existing names are skipped, so a re-run never fails on a second ``ADD``.
    """
    existing = {c.lower() for c in spark.table(table).columns}
    new = [f for f in fields if f.name.lower() not in existing]
    if new:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
    return [f.name for f in new]


def evolve_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename, widen, move and comment columns; values are unchanged.

    ``after`` maps a (new) column name to the column it should follow. Comments are stored in the
    column metadata, so they reach the table schema when the DataFrame is saved.
    """
    out = df.withColumnsRenamed(dict(rename or {}))
    for c, t in (cast or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    order = list(out.columns)
    for c, anchor in (after or {}).items():
        order.remove(c)
        order.insert(order.index(anchor) + 1, c)
    out = out.select(*order)
    for c, text in (comments or {}).items():
        out = out.withMetadata(c, {**out.schema[c].metadata, "comment": text})
    return out


def union_schema_by_name(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stack ``incoming`` under ``target`` by column name; new columns are appended to the schema
    and read NULL on the older rows, columns missing from ``incoming`` read NULL on its rows."""
    return target.unionByName(incoming, allowMissingColumns=True)


class SchemaViolation(ValueError):
    """Rows that a table's schema does not allow."""


def require_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in order; raises ``SchemaViolation`` before any write if it has a

    column that the schema lacks, or a NULL (or no column at all) in a required field.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    aligned = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name in missing})
    if found := validate_schema(aligned, schema).collect():
        says = (f"{r.column_name}: " + ("unknown column" if r.null_rows is None else f"{r.null_rows} NULL") for r in found)
        raise SchemaViolation("; ".join(says))
    return aligned.select(*schema.fieldNames())


def validate_schema(df: DataFrame, schema: T.StructType, group_by: Sequence[str] = ()) -> DataFrame:
    """Violations of ``schema`` by ``df``'s rows, before any write: one row per (group, column).

    * a column of ``df`` that ``schema`` does not declare (apart from ``group_by``) gives a row with
      ``null_rows`` NULL;
    * a required (non-nullable) field with NULLs gives a row with the number of such rows.

    All NULL counts come from one aggregation pass. No rows means the write may proceed.
    """
    declared = set(schema.fieldNames())
    unknown = [c for c in df.columns if c not in declared and c not in group_by]
    required = [f.name for f in schema.fields if not f.nullable]
    spark = df.sparkSession
    group_schema = T.StructType([df.schema[g] for g in group_by])
    out_schema = T.StructType(group_schema.fields + [T.StructField("column_name", T.StringType()), T.StructField("null_rows", T.LongType())])
    parts: list[DataFrame] = []
    if required:
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in required]
        counts = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}`" for c in required)
        long = counts.selectExpr(*[f"`{g}`" for g in group_by], f"stack({len(required)}, {stack}) AS (column_name, null_rows)")
        parts.append(long.where(F.col("null_rows") > 0))
    if unknown:
        groups = df.select(*group_by).distinct() if group_by else spark.range(1).select()
        names = F.explode(F.array(*[F.lit(c) for c in unknown]))
        parts.append(groups.select(*group_by, names.alias("column_name"), F.lit(None).cast("bigint").alias("null_rows")))
    if not parts:
        return spark.createDataFrame([], out_schema)
    return reduce(lambda a, b: a.unionByName(b), parts).select(*out_schema.fieldNames())
