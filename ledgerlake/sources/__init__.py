"""Readers and writers at the edges of the jobs: raw batches, JSON documents, Parquet and tables."""

from ledgerlake.sources.files import (
    path_exists,
    read_json_batch,
    read_json_document,
    read_parquet,
    read_partitioned_window,
    write_json_batches,
    write_partitioned,
)
from ledgerlake.sources.payments import RAW_EVENT_SCHEMA, read_daily_events, read_raw_events
from ledgerlake.sources.tables import (
    append_rows,
    attach_table,
    create_table,
    insert_values,
    overwrite_table,
    save_as_table,
    scan_table,
)

__all__ = [
    "RAW_EVENT_SCHEMA",
    "append_rows",
    "attach_table",
    "create_table",
    "insert_values",
    "overwrite_table",
    "path_exists",
    "read_daily_events",
    "read_json_batch",
    "read_json_document",
    "read_parquet",
    "read_partitioned_window",
    "read_raw_events",
    "save_as_table",
    "scan_table",
    "write_json_batches",
    "write_partitioned",
]
