"""What devices and shoppers do over time: retention, app sessions and product actions.

Producer retries repeat a log's text under a new offset; events count once per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import jsontext as J
from shopstream.functions import timefn
from shopstream.operators.launches import EVENT_TOPIC
from shopstream.sources.replay import shuffle_tasks


def seen_dates(seen: DataFrame) -> DataFrame:
    """``log_date, mid`` of a seen set; sets not named by one real date are left out."""
    text = F.regexp_extract("set_key", "^dau:([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return seen.select(day.alias("log_date"), F.col("member").alias("mid")).where("log_date IS NOT NULL")


def device_retention(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """``cohort_date, days_after, devices``: of the devices first active on a date, how many are
    active again that many days later (0: all of them).

    A device is active on the days of its launches and on those of the seen sets that hold it.
    """
    active = launches.select("log_date", "mid").unionByName(seen_dates(seen)).where("log_date IS NOT NULL")
    # A device has a day at most once, so even the busiest one is a short list.
    days = active.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    again = days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    return again.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after")) \
        .agg(F.count(F.lit(1)).alias("devices"))


def distinct_events(records: DataFrame) -> DataFrame:
    """``mid, ts, evid, itemid`` of the event topic's JSON objects, once per value text.

    Texts and integers as in the log; other JSON types give null.
    """
    parsed = J.with_parsed_object(records.where(F.col("topic") == EVENT_TOPIC), "value", "_obj")
    o = F.col("_obj")
    events = parsed.where(o.isNotNull()).select(
        F.md5("value").alias("text"), J.string_field(o, "mid").alias("mid"), J.integer_field(o, "ts").alias("ts"),
        J.string_field(o, "evid").alias("evid"), J.integer_field(o, "itemid").alias("itemid"))
    return events.distinct().drop("text")


def product_actions_by_date(records: DataFrame) -> DataFrame:
    """``log_date, itemid, evid, events, devices``: what is done with each product per UTC day."""
    events = distinct_events(records).withColumn("log_date", timefn.log_date(F.col("ts")))
    return events.where("evid IS NOT NULL AND itemid IS NOT NULL AND log_date IS NOT NULL") \
        .groupBy("log_date", "itemid", "evid") \
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices"))


def assign_sessions(launches: DataFrame, records: DataFrame) -> DataFrame:
    """``mid, ts, start_ts, is_event``: every launch time, and every event with the launch it followed.

    ``start_ts`` is null for events before their device's first launch.  A device's logs are split by
    the hour: within an hour the last launch is carried along, and from one hour to the next by
    a row per hour, so a device with very many logs doesn't fill one task.
    """
    starts = launches.select("mid", "ts").distinct().withColumn("is_event", F.lit(False))
    events = distinct_events(records).where("mid IS NOT NULL AND ts IS NOT NULL").select("mid", "ts", F.lit(True).alias("is_event"))
    hour = F.call_function("div", F.col("ts"), F.lit(timefn.MS_PER_HOUR))
    tasks = shuffle_tasks(records)
    logs = starts.unionByName(events).withColumn("hour", hour).repartition(tasks, "mid", "hour")
    launch = F.when(~F.col("is_event"), F.col("ts"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    logs = logs.withColumn("within", F.max(launch).over(so_far))
    earlier = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = logs.groupBy("mid", "hour").agg(F.max(launch).alias("last")).repartition(tasks, "mid") \
        .select("mid", "hour", F.max("last").over(earlier).alias("carried"))
    return logs.join(carried, ["mid", "hour"]).select(
        "mid", "ts", F.coalesce("within", "carried").alias("start_ts"), "is_event")


def device_sessions(assigned: DataFrame) -> DataFrame:
    """``mid, start_ts, end_ts, events`` per session of ``assign_sessions``."""
    return assigned.where("start_ts IS NOT NULL").groupBy("mid", "start_ts") \
        .agg(F.max("ts").alias("end_ts"), F.count_if("is_event").alias("events"))
