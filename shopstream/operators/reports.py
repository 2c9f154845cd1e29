"""Reports over first-launch (DAU) rows: totals, hourly counts and their JSON forms.

Every report is one scan of the DAU rows, a partial aggregate before the shuffle and a
final aggregate of at most (dates x 24) groups.  Single-date reports filter on
``log_date`` first, which prunes partitions when the rows come from the stored table.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream import session

DEFAULT_TOTAL_NAME = "daily active devices"
TOTAL_ID = "dau"
_EMPTY_HOUR_MAP = "cast(map() as map<string,bigint>)"


def parse_report_date(day: str) -> _dt.date:
    """A report date written exactly ``yyyy-MM-dd``; raises ``ValueError`` otherwise."""
    if not isinstance(day, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"report date must be yyyy-MM-dd: {day!r}")
    return _dt.date.fromisoformat(day)


def _on(dau: DataFrame, day: str) -> DataFrame:
    return dau.where(F.col("log_date") == F.lit(parse_report_date(day)))


def filter_by_date(dau: DataFrame, day: str) -> DataFrame:
    return _on(dau, day)


def dau_total(dau: DataFrame, day: str) -> DataFrame:
    """One row ``dau``: the number of DAU rows on ``day``; 0 on an empty day."""
    return _on(dau, day).agg(F.count(F.lit(1)).alias("dau"))


def dau_total_all_dates(dau: DataFrame) -> DataFrame:
    return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_date_hour(dau: DataFrame) -> DataFrame:
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, day: str) -> DataFrame:
    """Counts by the hour of each device's first launch; empty hours are absent."""
    return _on(dau, day).groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hour_map(hour: Column, count: Column) -> Column:
    """Aggregate: fold (hour, count) rows into one sorted map; ``{}`` when there are none.
    Null entries (from ``when`` without ``otherwise``) are skipped."""
    entries = F.array_sort(F.collect_list(F.when(hour.isNotNull(), F.struct(hour.alias("key"), count.alias("value")))))
    return F.coalesce(F.map_from_entries(entries), F.expr(_EMPTY_HOUR_MAP))


def dau_hour_map(dau: DataFrame, day: str) -> DataFrame:
    by_hour = dau_by_hour(dau, day)
    return by_hour.agg(hour_map(F.col("log_hour"), F.col("dau")).alias("hours"))


def total_report_json(value: Column, name: str = DEFAULT_TOTAL_NAME) -> Column:
    """``[{"id":"dau","name":<name>,"value":N}]``."""
    return F.to_json(F.array(F.struct(F.lit(TOTAL_ID).alias("id"), F.lit(name).alias("name"),
                                      value.cast("bigint").alias("value"))))


def dau_total_report(dau: DataFrame, day: str, name: str = DEFAULT_TOTAL_NAME) -> DataFrame:
    return dau_total(dau, day).select(total_report_json(F.col("dau"), name).alias("report"))


def _previous_day(day: str) -> _dt.date:
    return parse_report_date(day) - _dt.timedelta(days=1)


def dau_hours_vs_yesterday(dau: DataFrame, day: str) -> DataFrame:
    """Per hour, first launches on ``day`` and on the calendar day before; null where a
    day has none in the hour.  One scan of both days and one aggregate."""
    today, yesterday = parse_report_date(day), _previous_day(day)
    d = F.col("log_date")
    both = dau.where(d.isin(today, yesterday))
    agg = both.groupBy("log_hour").agg(
        F.count_if(d == F.lit(today)).alias("today"),
        F.count_if(d == F.lit(yesterday)).alias("yesterday"))
    return agg.select("log_hour",
                      F.nullif(F.col("today"), F.lit(0)).alias("today"),
                      F.nullif(F.col("yesterday"), F.lit(0)).alias("yesterday"))


def dau_hours_vs_yesterday_all_dates(dau: DataFrame) -> DataFrame:
    """The hourly comparison for every report date at once.

    Each (date, hour) count is emitted twice - as ``today`` of its own date and as
    ``yesterday`` of the next date - and summed per (report_date, hour); no self-join.
    The counts (at most 24 rows per date) are computed once and checkpointed.
    """
    counts = session.materialize(dau_by_date_hour(dau))
    own = counts.select(F.col("log_date").alias("report_date"), "log_hour",
                        F.col("dau").alias("today"), F.lit(None).cast("bigint").alias("yesterday"))
    nxt = counts.select(F.date_add(F.col("log_date"), 1).alias("report_date"), "log_hour",
                        F.lit(None).cast("bigint").alias("today"), F.col("dau").alias("yesterday"))
    return own.unionByName(nxt).groupBy("report_date", "log_hour").agg(
        F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))


def dau_hours_report_json(dau: DataFrame, day: str) -> DataFrame:
    """``{"yesterday": {hour: n}, "today": {hour: n}}`` for ``day`` and the day before."""
    today, yesterday = parse_report_date(day), _previous_day(day)
    counts = dau_by_date_hour(dau.where(F.col("log_date").isin(today, yesterday)))
    d, h, n = F.col("log_date"), F.col("log_hour"), F.col("dau")
    maps = counts.agg(
        hour_map(F.when(d == F.lit(yesterday), h), n).alias("yesterday"),
        hour_map(F.when(d == F.lit(today), h), n).alias("today"))
    return maps.select(F.to_json(F.struct("yesterday", "today")).alias("report"))


def daily_hour_maps(dau: DataFrame) -> DataFrame:
    """Per date: ``dau`` total and ``hours`` map; the table every request joins against."""
    counts = dau_by_date_hour(dau)
    return counts.groupBy("log_date").agg(
        F.sum("dau").alias("dau"),
        hour_map(F.col("log_hour"), F.col("dau")).alias("hours"))


def approx_daily_devices(launches: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date.

    ``rsd`` 0.005 keeps a 2% relative error bound at four standard errors; each partial
    aggregate holds one ~64 KB sketch per date, independent of the number of devices.
    """
    return launches.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("dau_approx"))
