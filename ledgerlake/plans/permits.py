"""Jobs over the film permit table ``film_permits``: tables, audits and write-audit-publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.history import ChangeTable
from ledgerlake.operators.dedup import distinct_values
from ledgerlake.history.changes import SIGN
from ledgerlake.operators.sets import audit_passes, audit_value_set as value_set_audit
from ledgerlake.operators.stats import count_by
from ledgerlake.session import pin_utc, table_path, work_dir
from ledgerlake.sources.tables import save_as_table as save_table
from ledgerlake.sources.tables import scan_table as scan

# The five boroughs a permit may name.
EXPECTED_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island"]
# Borough set expected once Manhattan permits are deleted.
BOROUGHS_WITHOUT_MANHATTAN = ["Brooklyn", "Queens", "Bronx", "Staten Island"]
PERMITS_TABLE = "permits"


def permits(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, "film_permits"))


def save_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A named permits table created from the rows' own schema, read back."""
    table = save_table(permits(spark, data_dir), PERMITS_TABLE, location=work_dir(spark, PERMITS_TABLE))
    return table.select("borough", "eventid", "category", "startdatetime", "parkingheld")


def permits_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits per exact borough value."""
    return count_by(permits(spark, data_dir), "borough", name="permits")


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct borough values."""
    return distinct_values(permits(spark, data_dir), "borough")


def audit_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough values missing from, or unexpected in, the five-borough set."""
    return value_set_audit(permits(spark, data_dir), "borough", EXPECTED_BOROUGHS)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brooklyn television permits, three columns."""
    pred = (F.col("borough") == "Brooklyn") & (F.col("category") == "Television")
    return scan(permits(spark, data_dir), pred, ["eventid", "startdatetime", "subcategoryname"])


def published_permits(spark: SparkSession, data_dir: str, name: str) -> ChangeTable:
    """A fresh versioned permits table whose first version holds every permit row."""
    table = ChangeTable(spark, work_dir(spark, name))
    table.append(permits(spark, data_dir), label="initial load")
    return table


def stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delete of Manhattan permits; the published table is untouched. The staged rows."""
    table = published_permits(spark, data_dir, "permits_staged")
    table.stage("delete-manhattan", table.removal_of(F.col("borough") == "Manhattan"))
    staged = table.staged_changes("delete-manhattan")
    change = F.when(F.col(SIGN) < 0, "removed").otherwise("added")
    rows = staged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(F.col(SIGN)))))
    return rows.select(change.alias("change"), "borough", "eventid", "category", "startdatetime")


def write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the Manhattan delete, audit the staged borough set, publish only if it passes."""
    table = published_permits(spark, data_dir, "permits_wap")
    rows_before = table.read().count()
    table.stage("delete-manhattan", table.removal_of(F.col("borough") == "Manhattan"))
    staged = table.read_staged("delete-manhattan")
    rows_staged = staged.count()
    passed = audit_passes(value_set_audit(staged, "borough", BOROUGHS_WITHOUT_MANHATTAN))
    if passed:
        table.publish("delete-manhattan", operation="delete")
    else:
        table.discard("delete-manhattan")
    rows_after = table.read().count()
    return spark.createDataFrame(
        [(passed, rows_before, rows_staged, rows_after)], "audit_passed boolean, rows_before bigint, rows_staged bigint, rows_after bigint"
    )


def discard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a delete of every permit, fail its audit (no rows left), discard it; published rows."""
    table = published_permits(spark, data_dir, "permits_discard")
    table.stage("delete-all", table.removal_of(F.lit(True)))
    if table.read_staged("delete-all").limit(1).count() == 0:
        table.discard("delete-all")
    return table.read().select("borough", "eventid", "category", "startdatetime")
