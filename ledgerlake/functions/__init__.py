"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side, codegen)."""

from ledgerlake.functions.numeric import money, safe_ratio
from ledgerlake.functions.timestamps import (
    ISO_8601_PATTERN,
    epoch_millis,
    format_epoch_millis,
    parse_iso_timestamp,
    time_bucket,
    utc_date,
    utc_hour,
)
from ledgerlake.functions.collections import array_bounds, literal_array, literal_map, map_value

__all__ = [
    "ISO_8601_PATTERN",
    "array_bounds",
    "epoch_millis",
    "format_epoch_millis",
    "literal_array",
    "literal_map",
    "map_value",
    "money",
    "parse_iso_timestamp",
    "safe_ratio",
    "time_bucket",
    "utc_date",
    "utc_hour",
]
