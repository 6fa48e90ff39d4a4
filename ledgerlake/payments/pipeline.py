"""Loading raw batches into the event log and the current-state table.

Layout under a target folder ``root``:

* ``root/log/dt=YYYY-MM-DD/``   the event log, one partition per ingestion day. Partitions written
  before the first instant-rail batch have eleven data columns; later ones add the two bank columns.
  Readers use :data:`LOG_SCHEMA`, so the older files read NULL there.
* ``root/state/delta/<day>/``   the day's upsert into the current state: each transaction the day
  touched, with its newest event of the day.
* ``root/state/base/<day>/``    a compacted current state as of that day. A late day or a batch of
  manual corrections adds a version of it, ``<day>~<late day or batch name>``; the last one counts.
  So do deltas whose events a late day turns out to have delivered first.
* ``root/log_moved/<day>/``     written with a day that arrives late: the entries of later log
  partitions whose events this day delivered first. They don't count once the day's partition exists.
* ``root/log_filters/<build>/``  a Bloom filter of each logged day's event ids, built by the first run after it.

The current-state table is merged on read: the newest base plus the deltas after it, newest row
per transaction by (``dt``, event time with NULL lowest, ``event_id``). Because every delta comes
from a later batch than everything before it, this equals applying the daily upserts in order
(a later batch replaces the row even with an older event time). A day's write costs the size of
the day, not of the whole state; after ``compact_every`` days or more the deltas are folded into a new
base so reads stay short. They wait until they cover as many days as the base, so that each fold about
doubles it and a row is rewritten few times, however long the log grows.

The log widens with the first batch that carries a value in either bank column (checked on the
raw batch, a pruned scan that stops at the first such row).

Days may be loaded in any order: log and state are those of loading them in ascending order.
Events that come on several days are found once per run, so that a day's batch is joined only with
these, not with the log. Events logged by earlier runs are looked up in the days whose filter they pass.

Every step is a deterministic function of the batches loaded, and a day counts as loaded once its
delta is committed, which a late day's is after all that it changes. Committed folders are never rewritten: re-running changes nothing,
and a run that died between the log write and the state write is repaired by resuming, which
keeps the committed log partition and writes the missing delta. Only a folder left uncommitted by
an interrupted write is written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.membership import build_filters, possible_groups
from ledgerlake.operators.schema import add_columns
from ledgerlake.payments.audit import apply_manual_corrections
from ledgerlake.payments.log import LOG_COLUMNS, LOG_SCHEMA, NARROW_LOG_COLUMNS, event_log, first_deliveries, has_bank_values, keyed_events, parse_event_times
from ledgerlake.payments.state import STATE_COLUMNS, STATE_SCHEMA, TRACKED_COLUMNS, TRACKED_STATE_SCHEMA, latest_per_batch, merge_tracked, project_fact, replace_touched, retake_moved, tracked_state
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.files import list_dirs, path_exists
from ledgerlake.sources.payments import BANK_COLUMNS
from ledgerlake.sources.tables import create_table

COMPACT_EVERY = 7
MOVED_SCHEMA = "event_id string, dt string"
FILTER_SCHEMA = "dt string, blocks long, block long, bits binary"


def log_path(root: str) -> str:
    return f"{root}/log"


def delta_path(root: str, day: str) -> str:
    return f"{root}/state/delta/{day}"


def base_path(root: str, day: str) -> str:
    return f"{root}/state/base/{day}"


def moved_path(root: str, day: str | None = None) -> str:
    return f"{root}/log_moved/{day}" if day else f"{root}/log_moved"


def filters_path(root: str) -> str:
    return f"{root}/log_filters"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The event log under ``root`` with its full column list (older partitions read NULL bank columns).

    Leaves out the entries of events that a day loaded later delivered first.
    """
    log = _log_entries(spark, root)
    moved = [moved_path(root, d) for d in _committed_days(spark, moved_path(root)) if _log_committed(spark, root, d)]
    if moved:
        log = log.join(spark.read.schema(MOVED_SCHEMA).parquet(*moved), ["event_id", "dt"], "left_anti")
    return log.select(*LOG_COLUMNS)


def _log_entries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path(root))


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _log_committed(spark: SparkSession, root: str, day: str) -> bool:
    """Whether a day's log partition is complete: committed by itself, or with the whole log by a backfill."""
    partition = f"{log_path(root)}/dt={day}"
    return _committed(spark, partition) or (_committed(spark, log_path(root)) and path_exists(spark, partition))


def _loaded(spark: SparkSession, root: str, day: str) -> bool:
    """Whether a day is in both tables: by its own delta, or by a backfill that wrote its log partition and a base."""
    if _committed(spark, delta_path(root, day)):
        return True
    partition = f"{log_path(root)}/dt={day}"
    backfilled = _committed(spark, log_path(root)) and path_exists(spark, partition) and not _committed(spark, partition)
    return backfilled and any(d[:10] >= day for d in _committed_days(spark, f"{root}/state/base"))


def _committed_days(spark: SparkSession, folder: str) -> list[str]:
    return [d for d in list_dirs(spark, folder) if _committed(spark, f"{folder}/{d}")]


def _newest_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """The last version of each committed day."""
    return {d[:10]: d for d in sorted(_committed_days(spark, folder))}


def read_tracked_state(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The current state after loading ``day`` (default: the last loaded day), with ordering columns."""
    bases = sorted(d for d in _committed_days(spark, f"{root}/state/base") if day is None or d[:10] <= day)
    base = bases[-1] if bases else None
    newest = _newest_versions(spark, f"{root}/state/delta")
    deltas = [newest[d] for d in newest if (base is None or d > base[:10]) and (day is None or d <= day)]
    if not base and not deltas:
        return spark.createDataFrame([], TRACKED_STATE_SCHEMA)
    stored = spark.read.schema(TRACKED_STATE_SCHEMA)
    before = stored.parquet(base_path(root, base)) if base else None
    if not deltas:
        return before
    later = stored.parquet(*[delta_path(root, d) for d in deltas])
    return replace_touched(before, later) if base else merge_tracked(later)


def read_state(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The current-state table after loading ``day`` (default: the last loaded day)."""
    return read_tracked_state(spark, root, day).select(*STATE_COLUMNS)


def batch_days(raw: DataFrame) -> list[str]:
    """The ingestion days present in the raw batches, ascending (one value per day)."""
    return sorted(r[0] for r in raw.select("dt").distinct().collect() if r[0] is not None)


def log_columns_before(spark: SparkSession, root: str, days: Sequence[str]) -> list[str]:
    """Data columns of the log partitions for ``days`` (merged across their files)."""
    paths = [f"{log_path(root)}/dt={d}" for d in days if _log_committed(spark, root, d)]
    if not paths:
        return list(NARROW_LOG_COLUMNS)
    return spark.read.option("mergeSchema", True).parquet(*paths).columns


def _filters(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored Bloom filters of logged days' event ids."""
    builds = [f"{filters_path(root)}/{d}" for d in _committed_days(spark, filters_path(root))]
    return spark.read.schema(FILTER_SCHEMA).parquet(*builds) if builds else None


def filter_logged_days(spark: SparkSession, root: str, days: Sequence[str]) -> DataFrame:
    """Bloom filters of the event ids logged on ``days``; those not stored yet are built from these days' partitions."""
    stored = _filters(spark, root)
    known = {r[0] for r in stored.select("dt").distinct().collect()} if stored else set()
    missing = [d for d in days if d not in known]
    if missing:
        built = build_filters(_log_entries(spark, root).where(F.col("dt").isin(missing)), "dt", "event_id")
        name = f"build-{len(_committed_days(spark, filters_path(root))):06d}"
        built.write.mode("overwrite").parquet(f"{filters_path(root)}/{name}")
    return _filters(spark, root).where(F.col("dt").isin(list(days)))


def logged_copies(spark: SparkSession, root: str, events: DataFrame, days: Sequence[str]) -> DataFrame:
    """(event_id, dt): entries of ``events`` in the log partitions of ``days``.

    An event is looked up only in the days whose filter its id passes, and only their partitions are read.
    """
    possible = possible_groups(events, "event_id", filter_logged_days(spark, root, days), "dt").checkpoint()
    hit = [r[0] for r in possible.select("dt").distinct().collect()]
    return _log_entries(spark, root).where(F.col("dt").isin(hit)).select("event_id", "dt").join(possible, ["event_id", "dt"], "left_semi")


def first_days(spark: SparkSession, raw: DataFrame, root: str, days: Sequence[str]) -> DataFrame:
    """(event_id, first): the events of the batches of ``days`` that came on several days, the log's included.

    One pass for all ``days``. Few events come again, so a day's batch is checked against few rows.
    """
    batches = keyed_events(raw.where(F.col("dt").isin(list(days)))).select("event_id", "dt")
    partitions = [d[3:] for d in list_dirs(spark, log_path(root)) if d.startswith("dt=") and d[3:] not in set(days)]
    logged = [d for d in partitions if _log_committed(spark, root, d)]
    if logged:
        ensure_checkpoint_dir(spark)
        batches = batches.unionByName(logged_copies(spark, root, batches, logged))
    return batches.groupBy("event_id").agg(F.min("dt").alias("first"), F.max("dt").alias("last")).where("first < last").drop("last")


def new_log_events(raw: DataFrame, day: str, repeated: DataFrame) -> DataFrame:
    """The events that ``day``'s batch delivers first, one row each; ``repeated`` is what ``first_days`` found."""
    batch = first_deliveries(keyed_events(raw.where(F.col("dt") == day)))
    return parse_event_times(batch.join(repeated.where(F.col("first") < day), "event_id", "left_anti")).select(*LOG_COLUMNS)


def days_with_bank_values(raw: DataFrame, days: Sequence[str]) -> set[str]:
    """The batch days among ``days`` that carry a value in either bank column (one grouped pass)."""
    carries = F.max(F.col(BANK_COLUMNS[0]).isNotNull() | F.col(BANK_COLUMNS[1]).isNotNull())
    rows = raw.where(F.col("dt").isin(list(days))).groupBy("dt").agg(carries.alias("b")).where("b").collect()
    return {r["dt"] for r in rows}


def load_day(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    day: str,
    wide: bool,
    write_state: bool = True,
    carries_bank: bool | None = None,
    repeated: DataFrame | None = None,
) -> bool:
    """Load one day: write its log partition, then its state delta. Returns whether the log is wide
    (has the bank columns) after this day. ``carries_bank`` says whether the batch has bank values and
    ``repeated`` which of its events came on several days (both are looked up here when not given).

    If later days are logged already, their entries of events that this day delivered first stop
    counting, and their states are put right before the delta is written.
    """
    partition = f"{log_path(root)}/dt={day}"
    later = any(d > f"dt={day}" for d in list_dirs(spark, log_path(root)) if d.startswith("dt="))
    if _log_committed(spark, root, day):
        # Written by an earlier run that stopped before the state delta: its rows are what this
        # run would write, so the partition is kept as it is.
        wide = wide or all(c in spark.read.parquet(partition).columns for c in BANK_COLUMNS)
    else:
        repeated = first_days(spark, raw, root, [day]) if repeated is None else repeated
        if later:
            logged = _log_entries(spark, root).where(F.col("dt") > day).select("event_id", "dt")
            logged.join(repeated.where(F.col("first") == day), "event_id", "left_semi").write.mode("overwrite").parquet(moved_path(root, day))
        if carries_bank is None:
            carries_bank = not wide and has_bank_values(raw.where(F.col("dt") == day))
        wide = wide or carries_bank
        cols = [c for c in (LOG_COLUMNS if wide else NARROW_LOG_COLUMNS) if c != "dt"]
        new_log_events(raw, day, repeated).select(*cols).write.mode("overwrite").parquet(partition)
    if write_state:
        if later:
            fold_late_day(spark, root, day)
        _day_delta(read_log(spark, root), day).write.mode("overwrite").parquet(delta_path(root, day))
    return wide


def _day_delta(log: DataFrame, day: str) -> DataFrame:
    """The newest event of each transaction that ``day`` touched."""
    return project_fact(latest_per_batch(log.where(F.col("dt") == day)), keep=("dt",)).select(*TRACKED_COLUMNS)


def compact_state(spark: SparkSession, root: str, day: str) -> None:
    """Fold the base and the deltas up to ``day`` into a new base for ``day`` (kept if it exists)."""
    if not _committed(spark, base_path(root, day)):
        read_tracked_state(spark, root, day).write.mode("overwrite").parquet(base_path(root, day))


def fold_late_day(spark: SparkSession, root: str, day: str) -> None:
    """Bring the stored states of later days in line with a late ``day`` whose log partition is written.

    Deltas of days that lose events to it, and bases of that day or later ones, get a new version, named
    ``<day>~<late days>``; the newest sorts last and none is rewritten, so a run that stopped here goes on.
    """
    log = read_log(spark, root)
    moved = None
    if _committed(spark, moved_path(root, day)):
        moved = spark.read.schema(MOVED_SCHEMA).parquet(moved_path(root, day))
    losing = {r[0] for r in moved.select("dt").distinct().collect()} if moved else set()
    for loser, version in _newest_versions(spark, f"{root}/state/delta").items():
        if loser in losing and day not in version.split("~")[1:]:
            _day_delta(log, loser).write.mode("overwrite").parquet(delta_path(root, f"{version}~{day}"))
    for last, version in _newest_versions(spark, f"{root}/state/base").items():
        if last >= day and day not in version.split("~")[1:]:
            base = spark.read.schema(TRACKED_STATE_SCHEMA).parquet(base_path(root, version))
            if losing:
                base = retake_moved(base, moved, log.where(F.col("dt") <= last), _log_entries(spark, root))
            merge_tracked(base, _day_delta(log, day)).write.mode("overwrite").parquet(base_path(root, f"{version}~{day}"))


def correct_state(spark: SparkSession, root: str, corrections: DataFrame, name: str) -> DataFrame:
    """Apply the desk's ``corrections`` to the stored current state and return it.

    The corrected state is a new version of the last day's base; the versions before it stay. ``name``
    identifies the batch of corrections: one that is already applied changes nothing, nor does one for
    a state without rows. Events of later days replace corrected rows like any other.
    """
    if not name or "~" in name or "/" in name:
        raise ValueError(f"not a name for a batch of corrections: {name!r}")
    bases, deltas = (_committed_days(spark, f"{root}/state/{kind}") for kind in ("base", "delta"))
    if (bases or deltas) and not any(name in base.split("~")[1:] for base in bases):
        last = max(d[:10] for d in bases + deltas)
        compact_state(spark, root, last)
        newest = max(d for d in _committed_days(spark, f"{root}/state/base") if d[:10] == last)
        corrected = apply_manual_corrections(read_tracked_state(spark, root), corrections)
        corrected.write.mode("overwrite").parquet(base_path(root, f"{newest}~{name}"))
    return read_state(spark, root)


def register_log(spark: SparkSession, root: str, table: str, wide: bool, day: str | None = None) -> None:
    """Expose the log folder as a catalog table partitioned by ``dt``: created with the eleven data
    columns, widened by ``ALTER TABLE ADD COLUMNS`` once the bank columns exist (never twice).
    With ``day``, only that day's partition is added; without, all partition folders are
    discovered (used once per run, to pick up days loaded by earlier runs). The table shows an event that
    a late day delivered first under both days; ``read_log`` doesn't."""
    narrow = T.StructType([f for f in LOG_SCHEMA.fields if f.name not in BANK_COLUMNS])
    create_table(spark, table, narrow, partitioned_by=["dt"], location=log_path(root))
    if wide:
        add_columns(spark, table, [f for f in LOG_SCHEMA.fields if f.name in BANK_COLUMNS])
    if day is None:
        spark.catalog.recoverPartitions(table)
    else:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (dt = '{day}')")
    spark.catalog.refreshTable(table)


def daily_load(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    days: Sequence[str] | None = None,
    compact_every: int = COMPACT_EVERY,
    table: str | None = None,
) -> DataFrame:
    """Load the raw batches day by day in ascending ``dt`` and return the final current state.

    Days whose delta is already committed are skipped, so a second run is a no-op and a crashed run
    resumes at its first unfinished day. The log gains the bank columns with the first batch that
    carries a value in them, decided from the data. With ``table``, the log is also kept as a
    catalog table whose schema is widened in place at that point.
    """
    all_days = batch_days(raw)
    todo = [d for d in all_days if days is None or d in set(days)]
    previous = None
    wide = None
    bases = _committed_days(spark, f"{root}/state/base")
    last_base = max((d[:10] for d in bases), default="")
    since_base = sum(d > last_base for d in _newest_versions(spark, f"{root}/state/delta"))
    base_days = sum("dt=" < d <= f"dt={last_base}" for d in list_dirs(spark, log_path(root))) if last_base else 0
    pending = [d for d in todo if not _loaded(spark, root, d)]
    registered = False
    with_bank = days_with_bank_values(raw, pending) if pending else set()
    if pending:
        ensure_checkpoint_dir(spark)
        repeated = first_days(spark, raw, root, pending).checkpoint()
    for day in todo:
        if day not in pending:
            previous = day
            continue
        if wide is None:
            existing = log_columns_before(spark, root, [d for d in all_days if d < day])
            wide = all(c in existing for c in BANK_COLUMNS)
        wide = load_day(spark, raw, root, day, wide, carries_bank=day in with_bank, repeated=repeated)
        if table:
            register_log(spark, root, table, wide, day if registered else None)
            registered = True
        previous = day
        if day <= last_base:
            continue
        since_base += 1
        if compact_every and since_base >= max(compact_every, base_days):
            compact_state(spark, root, day)
            since_base, last_base, base_days = 0, day, base_days + since_base
    if table and not registered and previous is not None:
        existing = log_columns_before(spark, root, todo)
        register_log(spark, root, table, all(c in existing for c in BANK_COLUMNS))
    return read_state(spark, root) if previous is not None else spark.createDataFrame([], STATE_SCHEMA)


def backfill(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Build the log and the current state from all batches in one pass; same rows as ``daily_load``.

    The log write is rebalanced on ``dt`` so a large day is split across tasks by size, not sent to
    one task. The state is stored as the base of the last day, so a daily load can continue from it.
    A committed log or base under ``root`` is kept, so running it again changes nothing.
    """
    if not _committed(spark, log_path(root)):
        if any(_committed(spark, f"{log_path(root)}/{d}") for d in list_dirs(spark, log_path(root))):
            raise ValueError(f"{log_path(root)} already holds a log loaded day by day; backfill into a new folder")
        event_log(raw).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(log_path(root))
    written = read_log(spark, root)
    last_day = written.select(F.max("dt")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    if not _committed(spark, base_path(root, last_day)):
        tracked_state(written).write.mode("overwrite").parquet(base_path(root, last_day))
    return read_state(spark, root, last_day)
