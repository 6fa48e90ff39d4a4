"""Change tables: signed rows per version, a version table, and staged change sets.

Layout under ``root``:

* ``changes/_version=N/``  signed rows of version N (business columns + ``_sign``);
* ``versions/version=N/``  one row per committed version: parent, commit time, operation, label,
  and whether it can still be read;
* ``stages/seq=N/``         signed rows of the change staged by entry N of the stage log;
* ``stage_log/seq=N/``     one row per stage event (staged, published, discarded);
* ``columns/seq=N/``       one row with the columns as of their Nth change, each with its name in the files.

A row's sign is 1 if the version added it and -1 if it removed it. A version that removes much of the table
also lists the rows that it left alone, with sign 0. It is then whole: reading it, or a later version, starts
there. A rollback names the version that it restores, and reads start at that one's rows.

Columns are renamed, moved and added in that list alone. Files keep the names that a column had first,
so all of them are read in one scan, with filters pushed down, whenever they were written.

A version counts once its version row exists; the version row is written after its changes, so
a write that dies half-way leaves rows no reader lists. There is a single writer per table.
Nothing is ever deleted in place: expiry writes a new, shorter history to another root.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.merge import update_where
from ledgerlake.sources.files import path_exists

SIGN = "_sign"
VERSION = "_version"

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("parent", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("stage", T.LongType()),  # number of the staged change that the version published
        T.StructField("whole", T.BooleanType()),  # whether the version's changes list all of its rows
        T.StructField("restores", T.LongType()),  # the version that a rollback went back to
        T.StructField("version", T.LongType()),
    ]
)
STAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("base_version", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
COLUMNS_SCHEMA = "columns array<struct<name:string,stored:string,type:string,comment:string>>"

# Copies of one row that a single task expands.
COPIES_PER_TASK = 100_000
# An update or delete of at least this share of the rows writes a whole version.
WHOLE_SHARE = 0.05


def net_rows(changes: DataFrame, columns: Sequence[str], chunk: int = COPIES_PER_TASK) -> DataFrame:
    """The multiset that signed rows add up to: each distinct row as often as its net count (> 0).

    One aggregation on the row values (combined map-side, so many copies of a row cost one row
    per task), then each surviving row is repeated by its count, in chunks of ``chunk`` copies that
    are hashed across tasks.
    """
    counted = changes.groupBy(*columns).agg(F.sum(SIGN).alias("_n")).where(F.col("_n") > 0)
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("int"))))
    chunks = chunks.withColumn("_n", F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk)).repartition(*columns, "_chunk")
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*columns)


def apply_removals(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that signed rows add up to, counting only those that some removal names; all others pass through.

    A few removed rows are joined by broadcast, so the table's other rows aren't shuffled.
    """
    removed = changes.where(F.col(SIGN) < 0).select(*[F.col(c).alias(f"_r_{c}") for c in columns]).distinct()
    same = [changes[c].eqNullSafe(removed[f"_r_{c}"]) for c in columns]
    untouched = changes.where(F.col(SIGN) > 0).join(removed, same, "left_anti").select(*columns)
    return untouched.unionByName(net_rows(changes.join(removed, same, "left_semi"), columns))


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


class ChangeTable:
    """A versioned table at ``root``. All reads are lazy DataFrames; writes append new folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths -------------------------------------------------------------------------------
    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def stages_path(self) -> str:
        return f"{self.root}/stages"

    @property
    def stage_log_path(self) -> str:
        return f"{self.root}/stage_log"

    @property
    def columns_path(self) -> str:
        return f"{self.root}/columns"

    # ---- metadata ----------------------------------------------------------------------------
    def versions(self) -> DataFrame:
        """All committed version rows (readable or folded by expiry)."""
        if not path_exists(self.spark, self.versions_path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path)

    def current_version(self) -> int | None:
        """The newest committed version, or None for an empty history."""
        return self.versions().agg(F.max("version")).first()[0]

    def _version_info(self, version: int):
        row = self.versions().where(F.col("version") == version).first()
        if row is None:
            raise ValueError(f"version {version} does not exist")
        return row

    def version_at(self, ts) -> int:
        """The last readable version committed at or before ``ts``; an error before the first commit."""
        ts_col = F.lit(ts).cast("timestamp")
        v = self.versions().where(F.col("readable") & (F.col("committed_at") <= ts_col)).agg(F.max("version")).first()[0]
        if v is None:
            raise ValueError(f"no version committed at or before {ts}")
        return v

    def _changes(self, upto: int | None = None) -> DataFrame:
        df = self.spark.read.option("mergeSchema", True).parquet(self.changes_path)
        committed = self.versions().select(F.col("version").alias(VERSION))
        if upto is not None:
            df = df.where(F.col(VERSION) <= upto)
            committed = committed.where(F.col(VERSION) <= upto)
        # Only listed versions count; the version list is small, so it is broadcast (one row per commit).
        return self._named(df.join(F.broadcast(committed), VERSION, "left_semi"))

    def _rows_at(self, version: int) -> tuple[DataFrame, bool]:
        """Signed rows that add up to ``version``, from as few versions as possible, and whether any of them are removals."""
        listed = self.versions().where(F.col("version") <= version).select("version", "operation", "whole", "restores").collect()
        start, removals, used = 0, False, F.lit(False)
        top = version
        for v in sorted(listed, key=lambda v: -v["version"]):
            if v["version"] > top:
                continue
            if v["whole"]:
                start = v["version"]
                break
            if v["restores"] is not None:
                used = used | F.col(VERSION).between(v["version"] + 1, top)
                top = v["restores"]
                continue
            removals = removals or v["operation"] not in ("append", "expired")
        used = used | F.col(VERSION).between(start + 1, top)
        signed = self._changes(version)
        if not start:
            return signed.where(used & (F.col(SIGN) != 0)), removals
        first = (F.col(VERSION) == start) & (F.col(SIGN) >= 0)
        signed = signed.where((F.col(VERSION) == start) | used)  # by itself, so that only these versions' folders are read
        return signed.where(first | (used & (F.col(SIGN) != 0))).withColumn(SIGN, F.when(first, F.lit(1)).otherwise(F.col(SIGN))), removals

    def columns(self) -> list[str]:
        """Business columns of the table (all versions' columns, by name)."""
        return [c["name"] for c in self._column_list()[1]]

    # ---- columns -----------------------------------------------------------------------------
    def _column_list(self) -> tuple[int, list[dict]]:
        """How often the columns were changed, and the present ones in order (those of the files if never)."""
        if path_exists(self.spark, self.columns_path):
            changes = self.spark.read.schema(COLUMNS_SCHEMA + ", seq long").parquet(self.columns_path)
            if last := changes.orderBy(F.desc("seq")).first():
                return last["seq"], [c.asDict() for c in last["columns"]]
        stored = self.spark.read.option("mergeSchema", True).parquet(self.changes_path).schema.fields
        return 0, [{"name": f.name, "stored": f.name, "type": f.dataType.simpleString(), "comment": None} for f in stored if f.name not in (SIGN, VERSION)]

    def _save_columns(self, seq: int, columns: Sequence[dict]) -> None:
        rows = [([(c["name"], c["stored"], c["type"], c["comment"]) for c in columns],)]
        self.spark.createDataFrame(rows, COLUMNS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.columns_path}/seq={seq}")

    def _named(self, stored: DataFrame) -> DataFrame:
        """Rows as stored, under the present column names; a column they were written without is NULL."""
        seq, columns = self._column_list()
        if not seq:
            return stored
        values = [(F.col(f"`{c['stored']}`") if c["stored"] in stored.columns else F.lit(None)).cast(c["type"]).alias(c["name"]) for c in columns]
        return stored.select(*values, *[c for c in (SIGN, VERSION) if c in stored.columns])

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        """Rows under the names that the files use; an error for a column that the table lacks once its columns are listed."""
        if not path_exists(self.spark, self.columns_path):
            return rows
        stored = {c["name"]: c["stored"] for c in self._column_list()[1]} | {SIGN: SIGN, VERSION: VERSION}
        if unknown := [c for c in rows.columns if c not in stored]:
            raise ValueError(f"the table has no column {', '.join(unknown)}")
        return rows.select(*[F.col(f"`{c}`").alias(stored[c]) for c in rows.columns])

    def change_columns(
        self,
        rename: Mapping[str, str] | None = None,
        add: Mapping[str, str] | None = None,
        after: Mapping[str, str] | None = None,
        comments: Mapping[str, str] | None = None,
    ) -> None:
        """Rename columns (old name to new), add some (name to type; NULL in stored rows), move and comment them.

        ``after`` and ``comments`` go by the new names. No stored row is read or written, every version
        reads under the new columns, and later writes use them.
        """
        seq, columns = self._column_list()
        names = [c["name"] for c in columns]
        if missing := [c for c in rename or {} if c not in names]:
            raise ValueError(f"the table has no column {', '.join(missing)}")
        taken = {c["stored"] for c in columns}
        columns = [c | {"name": (rename or {}).get(c["name"], c["name"])} for c in columns]
        for name, kind in (add or {}).items():
            stored = name if name not in taken else f"{name}_{seq + 1}"
            columns.append({"name": name, "stored": stored, "type": kind, "comment": None})
        by_name = {c["name"]: c for c in columns}
        if len(by_name) < len(columns):
            raise ValueError("two columns would have the same name")
        order = list(by_name)
        for name, anchor in (after or {}).items():
            order.remove(name)
            order.insert(order.index(anchor) + 1, name)
        for name, text in (comments or {}).items():
            by_name[name]["comment"] = text
        self._save_columns(seq + 1, [by_name[name] for name in order])

    def _commented(self, rows: DataFrame) -> DataFrame:
        for c in self._column_list()[1]:
            if c["comment"]:
                rows = rows.withMetadata(c["name"], {"comment": c["comment"]})
        return rows

    # ---- reads -------------------------------------------------------------------------------
    def read(self, version: int | None = None, as_of=None) -> DataFrame:
        """Rows of the table at ``version`` (default: current), or at the last commit not after ``as_of``."""
        if as_of is not None:
            version = self.version_at(as_of)
        if version is None:
            version = self.current_version()
            if version is None:
                raise ValueError("the table has no versions")
        info = self._version_info(version)
        if not info["readable"]:
            raise ValueError(f"version {version} has been expired")
        cols = self.columns()
        changes, removals = self._rows_at(version)
        return self._commented(apply_removals(changes, cols) if removals else changes.select(*cols))

    def history(self) -> DataFrame:
        """One row per readable version: parent, commit time, operation, label, rows added and removed
        (copies counted each time) and total rows after it."""
        per_version = self._changes().groupBy(VERSION).agg(
            F.sum(F.when(F.col(SIGN) > 0, F.col(SIGN)).otherwise(0)).alias("added_rows"),
            F.sum(F.when(F.col(SIGN) < 0, -F.col(SIGN)).otherwise(0)).alias("removed_rows"),
        )
        v = self.versions().join(per_version.withColumnRenamed(VERSION, "version"), "version", "left")
        running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
        out = v.select(
            "version",
            "parent",
            "committed_at",
            "operation",
            "label",
            "readable",
            F.coalesce("added_rows", F.lit(0)).cast("bigint").alias("added_rows"),
            F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"),
        ).withColumn("total_rows", F.sum(F.col("added_rows") - F.col("removed_rows")).over(running).cast("bigint"))
        return out.where("readable").drop("readable")

    # ---- writes ------------------------------------------------------------------------------
    def commit(
        self,
        changes: DataFrame,
        operation: str,
        label: str | None = None,
        committed_at=None,
        stage: int | None = None,
        whole: bool = False,
        restores: int | None = None,
    ) -> int:
        """Append signed rows as the next version and record it; returns the version number.

        With ``whole``, ``changes`` also hold the rows that stay, with sign 0. ``restores`` is the version
        whose rows the changes lead back to.

        The version's folder is new; only rows left by an interrupted commit of that number (which
        no reader lists, as its version row is missing) are replaced."""
        parent = self.current_version()
        version = 1 if parent is None else parent + 1
        self._as_stored(changes).write.mode("overwrite").parquet(f"{self.changes_path}/{VERSION}={version}")
        row = (parent, committed_at or _now(), operation, label, True, stage, whole, restores)
        self.spark.createDataFrame([row], T.StructType(VERSION_SCHEMA.fields[:-1])).write.mode("overwrite").parquet(
            f"{self.versions_path}/version={version}"
        )
        return version

    def commit_all(self, changes: DataFrame, versions: Sequence[tuple[int, str]], operation: str, committed_at=None) -> None:
        """Append several consecutive versions in one write. ``changes`` carries ``_version``;
        ``versions`` lists ``(version, label)`` in order, numbered on from the current version."""
        base = self.current_version() or 0
        numbers = [v for v, _ in versions]
        if numbers != list(range(1, len(numbers) + 1)):
            raise ValueError("versions must be numbered 1..n relative to the current version")
        shifted = self._as_stored(changes).withColumn(VERSION, F.col(VERSION) + F.lit(base))
        replace = {"partitionOverwriteMode": "dynamic"}  # a retry replaces what an interrupted commit left
        shifted.write.mode("overwrite").options(**replace).partitionBy(VERSION).parquet(self.changes_path)
        at = committed_at or _now()
        rows = [(base + v - 1 if base + v > 1 else None, at, operation, label, True, None, False, None, base + v) for v, label in versions]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).write.mode("overwrite").options(**replace).partitionBy("version").parquet(self.versions_path)

    def append(self, df: DataFrame, label: str | None = None, committed_at=None) -> int:
        """Plain append: every row is added, copies included (not idempotent)."""
        return self.commit(df.withColumn(SIGN, F.lit(1)), "append", label, committed_at)

    def removal_of(self, where: str | Column, version: int | None = None) -> DataFrame:
        """Signed rows that would delete the rows where ``where`` is true (NULL keeps the row)."""
        pred = F.expr(where) if isinstance(where, str) else where
        current = self.read(version)
        return current.where(F.coalesce(pred, F.lit(False))).withColumn(SIGN, F.lit(-1))

    def delete_where(self, where: str | Column, label: str | None = None, committed_at=None) -> int:
        """``DELETE FROM t WHERE p`` as a new version."""
        pred = F.coalesce(F.expr(where) if isinstance(where, str) else where, F.lit(False))
        current = self.read()
        if not self._is_much(current, pred):
            return self.commit(self.removal_of(where), "delete", label, committed_at)
        return self.commit(current.withColumn(SIGN, F.when(pred, -1).otherwise(0)), "delete", label, committed_at, whole=True)

    @staticmethod
    def _is_much(rows: DataFrame, pred: Column) -> bool:
        """Whether ``pred`` holds for so many of the rows that the next version should be whole."""
        total, hit = rows.agg(F.count(F.lit(1)), F.count_if(pred)).first()
        return hit > 0 and hit >= WHOLE_SHARE * total

    def update_where(self, assignments: Mapping[str, str | Column], where: str | Column | None = None, label: str | None = None, committed_at=None) -> int:
        """``UPDATE t SET c = e [WHERE p]`` as a new version; every assignment sees the old row."""
        pred = F.lit(True) if where is None else F.expr(where) if isinstance(where, str) else where
        pred = F.coalesce(pred, F.lit(False))
        current = self.read()
        old = current.where(pred)
        new = update_where(old, assignments)
        changes = old.withColumn(SIGN, F.lit(-1)).unionByName(new.withColumn(SIGN, F.lit(1)))
        whole = self._is_much(current, pred)
        if whole:
            changes = changes.unionByName(current.where(~pred).withColumn(SIGN, F.lit(0)))
        return self.commit(changes, "update", label, committed_at, whole=whole)

    def rollback(self, version: int, committed_at=None) -> int:
        """Restore ``version``'s rows as a new version: later committed changes are negated.

        Earlier versions stay readable; the schema is the current one.
        """
        self._version_info(version)
        later = self._changes().where((F.col(VERSION) > version) & (F.col(SIGN) != 0)).withColumn(SIGN, -F.col(SIGN)).drop(VERSION)
        return self.commit(later.select(*self.columns(), SIGN), "rollback", f"rollback to version {version}", committed_at, restores=version)

    def expire(self, target_root: str, older_than, retain_last: int = 1) -> "ChangeTable":
        """A new history at ``target_root`` without the versions committed before ``older_than``
        (the last ``retain_last`` versions are always kept). The expired versions are folded into
        one base that is no longer readable as a version; current rows are unchanged. Pending staged
        changes based on a version that is kept, or on the folded base, go along."""
        versions = self.versions().where("readable")
        ts = F.lit(older_than).cast("timestamp")
        newest = [r[0] for r in versions.orderBy(F.col("version").desc()).select("version").limit(retain_last).collect()]
        keep_from = versions.where((F.col("committed_at") >= ts) | F.col("version").isin(newest)).agg(F.min("version")).first()[0]
        target = ChangeTable(self.spark, target_root)
        cols = self.columns()
        if keep_from is None:
            return target
        if path_exists(self.spark, self.columns_path):
            target._save_columns(1, [c | {"stored": c["name"]} for c in self._column_list()[1]])
        if keep_from > 1:
            base_version = keep_from - 1
            base = apply_removals(self._rows_at(base_version)[0], cols).withColumn(SIGN, F.lit(1))
            base.write.mode("errorifexists").parquet(f"{target.changes_path}/{VERSION}={base_version}")
            info = self._version_info(base_version)
            self.spark.createDataFrame(
                [(info["parent"], info["committed_at"], "expired", "versions up to here folded", False, None, False, None)],
                T.StructType(VERSION_SCHEMA.fields[:-1]),
            ).write.mode("errorifexists").parquet(f"{target.versions_path}/version={base_version}")
        kept = self._changes().where(F.col(VERSION) >= keep_from)
        kept.write.mode("append").partitionBy(VERSION).parquet(target.changes_path)
        numbered_anew = self.versions().where(F.col("version") >= keep_from).withColumn("stage", F.lit(None).cast("long"))
        numbered_anew = numbered_anew.withColumn("restores", F.when(F.col("restores") >= keep_from, F.col("restores")))
        numbered_anew.write.mode("append").partitionBy("version").parquet(target.versions_path)
        for stage in self.staged().where(F.col("base_version") >= keep_from - 1).collect():
            target._hold(stage["stage"], self.staged_changes(stage["stage"]), stage["base_version"])
        return target

    # ---- staged changes ----------------------------------------------------------------------
    def _stage_log(self) -> DataFrame:
        if not path_exists(self.spark, self.stage_log_path):
            return self.spark.createDataFrame([], STAGE_LOG_SCHEMA)
        return self.spark.read.schema(STAGE_LOG_SCHEMA).parquet(self.stage_log_path)

    def _next_seq(self) -> int:
        return (self._stage_log().agg(F.max("seq")).first()[0] or 0) + 1

    def _log_stage(self, stage: str, base_version: int | None, status: str) -> None:
        seq = self._next_seq()
        self.spark.createDataFrame([(stage, base_version, status)], T.StructType(STAGE_LOG_SCHEMA.fields[:-1])).write.mode(
            "overwrite"
        ).parquet(f"{self.stage_log_path}/seq={seq}")

    def staged(self) -> DataFrame:
        """Staged changes still pending: ``stage, base_version``."""
        latest = F.row_number().over(Window.partitionBy("stage").orderBy(F.col("seq").desc()))
        log = self._stage_log().withColumn("_r", latest).where(F.col("_r") == 1)
        return log.where(F.col("status") == "staged").select("stage", "base_version")

    def stage(self, name: str, changes: DataFrame) -> None:
        """Hold signed rows under ``name``, based on the current version; readers of the table see
        nothing of it until it is published."""
        if self.staged().where(F.col("stage") == name).count():
            raise ValueError(f"a staged change named {name!r} is pending; publish or discard it, or stage under a new name")
        self._hold(name, changes.select(*self.columns(), SIGN), self.current_version())

    def _hold(self, name: str, changes: DataFrame, base: int | None) -> None:
        """Write a staged change to the folder of its log entry's number, then log it; a name may come again later."""
        self._as_stored(changes).write.mode("overwrite").parquet(f"{self.stages_path}/seq={self._next_seq()}")
        self._log_stage(name, base, "staged")

    def _stage_info(self, name: str):
        row = self.staged().where(F.col("stage") == name).first()
        if row is None:
            raise ValueError(f"no pending staged change named {name!r}")
        return row

    def staged_changes(self, name: str) -> DataFrame:
        """The signed rows of a pending staged change."""
        return self._named(self.spark.read.parquet(f"{self.stages_path}/seq={self._stage_number(name)}"))

    def _stage_number(self, name: str) -> int:
        self._stage_info(name)
        return self._stage_log().where((F.col("stage") == name) & (F.col("status") == "staged")).agg(F.max("seq")).first()[0]

    def read_staged(self, name: str) -> DataFrame:
        """The table as it would be with the staged change applied to its base version."""
        info = self._stage_info(name)
        cols = self.columns()
        base = self._rows_at(info["base_version"])[0].drop(VERSION)
        return apply_removals(base.unionByName(self.staged_changes(name).select(*cols, SIGN)), cols)

    def conflicts(self, name: str) -> DataFrame:
        """Rows the staged change removes that the current table no longer holds often enough.

        Only the history of those rows is counted (a semi join on the row values first), so the
        check costs the size of the change plus one scan, not an aggregation of the whole table."""
        cols = self.columns()
        removes = self.staged_changes(name).where(F.col(SIGN) < 0).groupBy(*cols).agg(F.sum(-F.col(SIGN)).alias("_wanted"))
        wanted_rows = removes.select(*[F.col(c).alias(f"_w_{c}") for c in cols])
        changes = self._changes()
        relevant = changes.join(wanted_rows, [changes[c].eqNullSafe(wanted_rows[f"_w_{c}"]) for c in cols], "left_semi")
        have = relevant.groupBy(*cols).agg(F.sum(SIGN).alias("_have"))
        joined = removes.join(have, [removes[c].eqNullSafe(have[c]) for c in cols], "left")
        return joined.where(F.coalesce(F.col("_have"), F.lit(0)) < F.col("_wanted")).select(*[removes[c] for c in cols])

    def publish(self, name: str, operation: str = "publish", committed_at=None) -> int:
        """Apply a pending staged change as the next version, after checking that every row it
        removes still exists in the current table (it may have moved on since staging).

        The version's row holds the staged change's number. A publish that stopped before it was
        logged finds that row when it is tried again, and adds nothing."""
        number = self._stage_number(name)
        done = self.versions().where(F.col("stage") == number).first()
        if done is None and self.conflicts(name).limit(1).count() > 0:
            raise ValueError(f"staged change {name!r} removes rows the table no longer holds")
        version = done["version"] if done else self.commit(
            self.staged_changes(name).select(*self.columns(), SIGN), operation, f"published {name}", committed_at, number
        )
        self._log_stage(name, self._stage_info(name)["base_version"], "published")
        return version

    def discard(self, name: str) -> None:
        """Abandon a pending staged change; the table is untouched."""
        info = self._stage_info(name)
        self._log_stage(name, info["base_version"], "discarded")
