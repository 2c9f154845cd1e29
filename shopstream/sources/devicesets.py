"""Sets of devices per day, stored as bitmaps that can be merged.

Every device has a fixed place: a bucket (by the hash of its id) and a number in it, kept in the table
``devices``.  The table ``days`` has a bitmap of 32,768 numbers for each day, bucket and stretch of numbers.
So the exact number of devices over any range of dates comes from merging bitmaps and counting bits,
without reading launches again.  Adding a day's devices twice, or in several parts, makes no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.sources import runtables
from shopstream.sources.fs import path_exists

BUCKETS = 64  # the same for the whole life of a table
DEVICES_SCHEMA = "mid string, number bigint, bucket int"
DAYS_SCHEMA = "bucket int, stretch bigint, devices binary, log_date date"
PLACE = ("bucket", "stretch")


def _numbered(spark: SparkSession, mids: DataFrame, root: str, run: int) -> DataFrame:
    """Give devices that have none yet the next numbers of their buckets; returns all stored devices."""
    path = f"{root}/devices"
    new = mids.select("mid", F.pmod(F.xxhash64("mid"), F.lit(BUCKETS)).cast("int").alias("bucket")).distinct()
    first = F.lit(0)
    if path_exists(spark, path):
        known = runtables.read_runs(spark, path, DEVICES_SCHEMA, "bucket")
        used = known.groupBy("bucket").agg((F.max("number") + 1).alias("first"))  # a row for each bucket
        new = new.join(known, ["bucket", "mid"], "left_anti").join(F.broadcast(used), "bucket", "left")
        first = F.coalesce("first", F.lit(0))
    number = first + F.row_number().over(Window.partitionBy("bucket").orderBy("mid")) - 1
    new = session.materialize(new.select("mid", number.cast("bigint").alias("number"), "bucket"))  # read before it is added to
    runtables.append_run(new, path, "bucket", run)
    return runtables.read_runs(spark, path, DEVICES_SCHEMA, "bucket")


def add_devices(spark: SparkSession, active: DataFrame, root: str) -> None:
    """Add the devices of ``active`` (``log_date, mid``; repeats and nulls don't matter) to their days' sets."""
    run = runtables.new_run()
    pairs = session.materialize(active.select("log_date", "mid").dropna().distinct())
    number = F.col("number")
    placed = pairs.join(_numbered(spark, pairs.select("mid"), root, run), "mid")
    days = placed.groupBy("log_date", "bucket", F.expr("number div 32768").alias("stretch")) \
        .agg(F.bitmap_construct_agg(number % 32768).alias("devices"))
    runtables.append_run(days.select("bucket", "stretch", "devices", "log_date"), f"{root}/days", "log_date", run)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    return runtables.read_runs(spark, f"{root}/days", DAYS_SCHEMA, "log_date").select("log_date", *PLACE, "devices")


def devices_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``devices``: how many different devices the days from ``first`` to ``last`` have; only these are read."""
    merged = days.where(F.col("log_date").between(F.lit(first), F.lit(last))).groupBy(*PLACE).agg(F.bitmap_or_agg("devices").alias("devices"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("devices")), F.lit(0)).alias("devices"))


def devices_of_last_days(days: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every stored date the number of different devices on it and the days before: ``devices_<n>`` for
    each ``n`` in ``spans``.

    Each place of the bitmaps is followed over the dates on its own, so a bitmap is shuffled once.
    """
    dates = F.array(*[F.lit(r[0]) for r in days.select(F.col("log_date").cast("string")).distinct().collect()]).cast("array<date>")
    # A place without devices on a date still has those of the days before: it gets an empty row there.
    empty = days.select(*PLACE).distinct().select(F.explode(dates).alias("log_date"), *PLACE, F.lit(None).cast("binary").alias("devices"))
    merged = days.unionByName(empty).groupBy("log_date", *PLACE).agg(F.bitmap_or_agg("devices").alias("devices"))
    by_date = Window.partitionBy(*PLACE).orderBy(F.unix_date("log_date"))
    counts = merged.select("log_date", *[
        F.bitmap_count(F.bitmap_or_agg("devices").over(by_date.rangeBetween(1 - n, 0))).alias(f"devices_{n}") for n in spans])
    return counts.groupBy("log_date").agg(*[F.sum(f"devices_{n}").alias(f"devices_{n}") for n in spans])
