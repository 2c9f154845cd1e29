"""First launch per device: the daily-active-device (DAU) rows, and seen-set filters.

The first launch of a key is the launch with the least ``ts``; equal times are broken by
``uid, appid, area, os, ch, vs`` ascending in binary order with nulls last, so the result
never depends on input order, and repeated records collapse into one.

The pick is an aggregate (``min`` of an ordering struct), not a window: Spark combines it
map-side before the shuffle, so a device with a huge number of launches still reaches the
reducer as one row per map task, and no task ever holds a whole key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import timefn

TIE_BREAK = ("uid", "appid", "area", "os", "ch", "vs")
DAU_COLUMNS = ("log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "ts", "log_hour")


def launch_order(payload: tuple[str, ...]) -> Column:
    """Struct whose natural order is (ts, tie-break fields with nulls last), carrying
    ``payload`` columns after the ordering fields."""
    fields = [F.col("ts").alias("ts")]
    for name in TIE_BREAK:
        fields.append(F.col(name).isNull().alias(f"_null_{name}"))
        fields.append(F.col(name).alias(name))
    fields += [F.col(name).alias(name) for name in payload]
    return F.struct(*fields)


def first_launch_per(launches: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per ``keys``: the whole earliest launch, in ``DAU_COLUMNS`` order."""
    payload = tuple(c for c in DAU_COLUMNS if c not in keys and c not in TIE_BREAK and c != "ts")
    picked = launches.groupBy(*keys).agg(F.min(launch_order(payload)).alias("_first"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in DAU_COLUMNS])


def daily_first_launch(launches: DataFrame) -> DataFrame:
    """Each device's earliest launch of every calendar day (the DAU table rows)."""
    return first_launch_per(launches.where(F.col("log_date").isNotNull()), ("log_date", "mid"))


def first_launch_times(launches: DataFrame, tz: str = timefn.UTC) -> DataFrame:
    """``log_date, mid, ts, log_hour`` of each device's earliest launch of every day: all that
    counts by day and hour need, so no whole launch records are shuffled or sorted."""
    first = launches.where(F.col("log_date").isNotNull()).groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
    return first.withColumn("log_hour", timefn.log_hour(F.col("ts"), tz))


def earliest_per_device(launches: DataFrame) -> DataFrame:
    """Each device's earliest launch over all dates, as in an in-batch dedup that ignores
    the date; a device active on several days keeps one row."""
    return first_launch_per(launches, ("mid",))


def seen_key(log_date: Column) -> Column:
    """Seen-set key of a date: ``dau:yyyy-MM-dd``."""
    return F.concat(F.lit("dau:"), log_date.cast("string"))


def unseen_by_log_date(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose device is not in the seen set of the launch's own date.

    ``seen`` has ``set_key`` and ``member``; membership is exact string equality.  The
    anti join keeps repeated launches.  The seen side is not hinted: adaptive execution
    broadcasts it when its measured size is small and shuffles it (splitting skewed
    partitions) otherwise.
    """
    s = seen.select(F.col("set_key").alias("_set_key"), F.col("member").alias("_member"))
    keyed = launches.withColumn("_key", seen_key(F.col("log_date")))
    cond = (keyed["_key"] == s["_set_key"]) & (keyed["mid"] == s["_member"])
    return keyed.join(s, cond, "left_anti").drop("_key")


def unseen_by_snapshot_date(launches: DataFrame, seen: DataFrame, as_of: str) -> DataFrame:
    """Launches whose device is not in the seen set of the fixed day ``as_of``
    (``yyyy-MM-dd``), whatever the launch's own date."""
    s = seen.where(F.col("set_key") == F.lit(f"dau:{as_of}")).select(F.col("member").alias("_member"))
    return launches.join(s, launches["mid"] == s["_member"], "left_anti")
