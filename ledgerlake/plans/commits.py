"""Jobs over keyed change batches ``commit_batches``: schema checks, keyed upserts and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.history import ChangeTable, KeyedTable
from ledgerlake.operators.merge import upsert_changed as apply_batches
from ledgerlake.operators.schema import SchemaViolation, require_schema
from ledgerlake.operators.schema import validate_schema as schema_violations
from ledgerlake.session import pin_utc, table_path, work_dir
from ledgerlake.sources.files import path_exists
from ledgerlake.sources.tables import create_table as create

# The keyed table's schema: every field required, ``id`` the identifier.
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("additions", T.LongType(), False),
        T.StructField("deletes", T.LongType(), False),
    ]
)
VALUE_COLUMNS = COMMITS_SCHEMA.fieldNames()
REQUIRED = [f.name for f in COMMITS_SCHEMA.fields if not f.nullable]


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, "commit_batches"))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and column: rows with NULL in a required field (or unknown columns)."""
    return schema_violations(batches(spark, data_dir), COMMITS_SCHEMA, group_by=["load_seq"])


def upsert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after all batches, with the batch of each row's last change. Each batch that
    changes something is a version of the table."""
    table = KeyedTable(spark, work_dir(spark, "commits"), COMMITS_SCHEMA, ["id"], "load_seq")
    table.apply(batches(spark, data_dir))
    return table.read().withColumnRenamed("load_seq", "last_changed_seq")


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows inserted, updated, unchanged and rejected by the keyed upsert."""
    raw = batches(spark, data_dir)
    applied = apply_batches(raw, ["id"], "load_seq", REQUIRED)
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    rejected = raw.groupBy("load_seq").agg(F.count_if(~ok).alias("rejected"))
    actions = applied.groupBy("load_seq").agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated", "unchanged")]
    )
    out = rejected.join(actions, "load_seq", "left")
    return out.select("load_seq", *[F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(a) for a in ("inserted", "updated", "unchanged")], "rejected")


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends by name of batch 1, batch 2 and batch 2 again: rows stored per batch (not idempotent)."""
    raw = batches(spark, data_dir)
    table = ChangeTable(spark, work_dir(spark, "appended_commits"))
    for seq in (1, 2, 2):
        table.append(raw.where(F.col("load_seq") == seq).select(*VALUE_COLUMNS), label=f"load_seq {seq}")
    hist = table.history().withColumn("load_seq", F.regexp_extract("label", r"(\d+)$", 1).cast("bigint"))
    return hist.groupBy("load_seq").agg(F.sum("added_rows").cast("bigint").alias("stored_rows"))


COMMITS_TABLE = "ledger.commits"


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create (or reset) the typed ``ledger.commits`` table with required fields, load every batch's
    rows that satisfy the schema, and read the table back."""
    create(spark, COMMITS_TABLE, COMMITS_SCHEMA, replace=True, location=work_dir(spark, "ledger_commits"))
    rows = batches(spark, data_dir)
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    require_schema(rows.where(ok).select(*VALUE_COLUMNS), COMMITS_SCHEMA).write.insertInto(COMMITS_TABLE)
    return spark.table(COMMITS_TABLE)


OFFERED_SCHEMA = T.StructType([T.StructField("load_seq", T.LongType(), False), *COMMITS_SCHEMA.fields])


def refuse_bad_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer each batch as one append to a table whose fields are all required.

    A batch that breaks the schema is refused whole; then its bad rows go to a table of their own and
    the rest is written. One row per batch, counted from the two tables.
    """
    offered = batches(spark, data_dir)
    root = work_dir(spark, "checked_commits")
    written, aside = f"{root}/written", f"{root}/set_aside"
    complete = F.lit(True)
    for name in OFFERED_SCHEMA.fieldNames():
        complete = complete & F.col(name).isNotNull()
    numbers = [r[0] for r in offered.select("load_seq").distinct().orderBy("load_seq").collect()]
    for number in numbers:
        batch = offered.where(F.col("load_seq") == number)
        try:
            require_schema(batch, OFFERED_SCHEMA).write.mode("append").parquet(written)
        except SchemaViolation:
            batch.where(~complete).write.mode("append").parquet(aside)
            require_schema(batch.where(complete), OFFERED_SCHEMA).write.mode("append").parquet(written)
    read = spark.read.schema(offered.schema).option("ignoreMissingFiles", True)
    empty = spark.createDataFrame([], offered.schema)
    kinds = ((written, "rows_written"), (aside, "rows_set_aside"))
    stored = {name: read.parquet(path) if path_exists(spark, path) else empty for path, name in kinds}
    counts = [rows.groupBy("load_seq").agg(F.count("*").alias(name)) for name, rows in stored.items()]
    seen = offered.select("load_seq").distinct().join(counts[0], "load_seq", "left").join(counts[1], "load_seq", "left").na.fill(0)
    so_far = Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, 0)
    return seen.select(
        "load_seq", (F.col("rows_set_aside") > 0).alias("refused"), "rows_set_aside", "rows_written", F.sum("rows_written").over(so_far).alias("table_rows")
    )
