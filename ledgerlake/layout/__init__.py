"""Physical layout of Parquet tables: file and partition statistics, compaction, partition layouts."""

from ledgerlake.layout.files import compact_files, file_stats, partition_stats
from ledgerlake.layout.partitioning import Layout, read_layouts, write_layout

__all__ = ["Layout", "compact_files", "file_stats", "partition_stats", "read_layouts", "write_layout"]
