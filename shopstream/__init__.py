"""shopstream: Spark jobs for a mobile shop app's activity logs and order change feed.

The package turns raw app logs and database change messages into daily-active-device
tables, reports and order records, in batch and as Structured Streaming queries:

* ``functions``  column expressions shared by every job (strict JSON access, form decoding,
  epoch-millisecond calendar fields, seeded hash draws);
* ``sources``    readers and writers for the raw tables, topic folders, the daily archive,
  the seen-device set and the DAU table;
* ``operators``  DataFrame-to-DataFrame steps (intake, launch parsing, first-launch dedup,
  reports, change-feed decoding, synthetic logs);
* ``plans``      end-to-end batch jobs, each taking ``(spark, tables_dir)``;
* ``streaming``  the same jobs as checkpointed streaming queries.
"""

__version__ = "0.1.0"
