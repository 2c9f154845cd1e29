"""Report requests: validate path and date, then answer from per-date DAU aggregates.

Paths are ``/realtime-total`` (one-element metric list) and ``/realtime-hours`` (hourly
maps of the date and the calendar day before).  A request needs exactly one ``date``
parameter holding a real calendar date written exactly ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import session
from shopstream.functions import forms
from shopstream.operators import reports

TOTAL_PATH = "/realtime-total"
HOURS_PATH = "/realtime-hours"
MOST_DATES = 40_000  # a century of dates
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, path, report_date, error``: error is ``unknown_path``, ``bad_date``
    or null; ``report_date`` is null on error.  Other parameters are ignored."""
    params = forms.query_params(F.col("query"))
    dates = F.filter(F.coalesce(params, F.expr("cast(array() as array<struct<name:string,value:string>>)")),
                     lambda p: p["name"] == F.lit("date"))
    text = F.when(F.size(dates) == 1, dates[0]["value"])
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    well_formed = text.rlike(_DATE_TEXT) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == text)
    known = F.col("path").isin(TOTAL_PATH, HOURS_PATH)
    good_date = F.coalesce(well_formed, F.lit(False))
    error = F.when(~known, F.lit("unknown_path")).when(~good_date, F.lit("bad_date"))
    return requests.select(
        "request_id", "path",
        F.when(known & good_date, parsed).alias("report_date"),
        error.alias("error"))


def per_report_date(dau: DataFrame) -> DataFrame:
    """``report_date, total, today, yesterday``: for every date with first launches on
    it or on the day before, its total and the two hour maps.

    Each per-date row is emitted as "today" of its date and "yesterday" of the next
    date, then combined by date; the per-date table is computed once and checkpointed.
    """
    per_day = session.materialize(reports.daily_hour_maps(dau))
    no_map = F.lit(None).cast("map<string,bigint>")
    as_today = per_day.select(F.col("log_date").alias("report_date"), F.col("dau").alias("total"),
                              F.col("hours").alias("today"), no_map.alias("yesterday"))
    as_yesterday = per_day.select(F.date_add(F.col("log_date"), 1).alias("report_date"),
                                  F.lit(None).cast("bigint").alias("total"), no_map.alias("today"),
                                  F.col("hours").alias("yesterday"))
    return as_today.unionByName(as_yesterday).groupBy("report_date").agg(
        F.max("total").alias("total"),
        F.first("today", ignorenulls=True).alias("today"),
        F.first("yesterday", ignorenulls=True).alias("yesterday"))


def answer_requests(validated: DataFrame, dau: DataFrame, name: str = reports.DEFAULT_TOTAL_NAME) -> DataFrame:
    """``request_id, report_date, error, response`` with the JSON answer of each valid
    request; ``response`` is null on error.

    Requests join a table with one row per date once, on the report date; the table is broadcast
    if it has ``MOST_DATES`` rows at most.
    """
    dates = session.materialize(per_report_date(dau).withColumnRenamed("report_date", "_d"))
    # Many requests ask for one date, and rejected ones have none: a join by date would crowd a task.
    if dates.limit(MOST_DATES + 1).count() <= MOST_DATES:
        dates = F.broadcast(dates)
    joined = validated.join(dates, validated["report_date"] == dates["_d"], "left")
    empty = F.expr("cast(map() as map<string,bigint>)")
    total = reports.total_report_json(F.coalesce(F.col("total"), F.lit(0)), name)
    hours = F.to_json(F.struct(F.coalesce(F.col("today"), empty).alias("today"),
                               F.coalesce(F.col("yesterday"), empty).alias("yesterday")))
    response = (F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
                .when(F.col("path") == F.lit(TOTAL_PATH), total)
                .otherwise(hours))
    return joined.select("request_id", "report_date", "error", response.alias("response"))
