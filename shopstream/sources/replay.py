"""Replaying a stored table as a file stream.

A landed table is written once, range-partitioned on an order column into files of about
``FILE_BYTES``, each sorted.  The files' modification times are then set in order, so a
file-stream reader sees earlier rows in earlier micro-batches.  A small table is dealt into a few files
all the same, so that its replay has several batches too.  Range bounds come from Spark's sampling; no
rows pass through the driver.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame

FILE_BYTES = 16 << 20
BATCH_BYTES = 64 << 30
TASK_BYTES = 8 << 20
LEAST_FILES, LEAST_BATCHES = 8, 4


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads."""
    spark = df.sparkSession
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    return sum(path(name).getFileSystem(conf).getFileStatus(path(name)).getLen() for name in df.inputFiles())


def shuffle_tasks(df: DataFrame) -> int:
    """Into how many tasks to deal rows made from ``df``, so that a task's share doesn't grow with the table.

    Spark joins small shuffle partitions by their compressed size; rows that compress well then fill a task's memory.
    """
    return max(LEAST_FILES, math.ceil(stored_bytes(df) / TASK_BYTES))


def files_per_batch(files: int) -> int:
    """How many of a replay's files make a micro-batch: ``BATCH_BYTES`` at most, in ``LEAST_BATCHES`` or more."""
    return max(1, min(files // LEAST_BATCHES, BATCH_BYTES // FILE_BYTES))


def stage_as_files(df: DataFrame, order_col: str, root: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``root`` as ordered files; returns their number.

    Rows with a null ``order_col`` sort first.
    """
    files = max(LEAST_FILES, math.ceil(stored_bytes(df) / FILE_BYTES))
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col) \
        .write.format(fmt).save(root)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(str(s.getPath().toString()) for s in fs.listStatus(path)
                   if s.getPath().getName().startswith("part-"))
    now = int(time.time() * 1000)
    for i, name in enumerate(parts):
        stamp = now - (len(parts) - i) * 1000
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(name), stamp, stamp)
    return len(parts)
