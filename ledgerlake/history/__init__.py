"""Versioned tables on plain Parquet, for time travel, rollback, expiry and write-audit-publish.

A table is a change log: every write adds signed rows (``_sign`` +1 added, -1 removed; an update is
one of each) in a new ``_version`` partition, and one row in a version table. A version's rows are
the multiset sum of all changes up to it. Staged changes are the same signed rows kept apart under
a name until they are published or discarded.

``KeyedTable`` is for tables with a key that take ordered change batches: it keeps the current rows in
partitions by key and rewrites only those that a batch changes.
"""

from ledgerlake.history.changes import ChangeTable, net_rows
from ledgerlake.history.keyed import KeyedTable

__all__ = ["ChangeTable", "KeyedTable", "net_rows"]
