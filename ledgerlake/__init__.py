"""ledgerlake: auditable payment-event analytics and table maintenance on plain Parquet, in Spark.

Subpackages:

* ``functions``  column expressions (timestamp parsing, time buckets, safe ratios, money).
* ``sources``    readers and writers for raw batches, JSON documents, Parquet tables and catalog tables.
* ``operators``  reusable DataFrame transformations: merges, updates, deletes, dedup, schema changes,
                 statistics, ordering and set audits.
* ``payments``   the payments domain: event log, current state, settlement and audits.
* ``history``    versioned change tables: time travel, rollback, expiry, staged changes and publishing.
* ``layout``     file and partition statistics, compaction and partition layouts.
* ``streaming``  incremental versions of the payment load and of the log counts.
* ``plans``      named jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
