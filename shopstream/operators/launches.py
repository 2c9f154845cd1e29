"""Parsing topic records into typed launch and event rows.

A *valid launch* is a startup-topic record whose value is one JSON object with ``mid`` a
JSON string and ``ts`` a JSON integer (epoch milliseconds).  ``mid`` is kept exactly as
sent: case, spaces and the empty string all matter.  Every other field keeps its JSON
string value or becomes null.  Records that fail are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsontext as J
from shopstream.functions import timefn

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"

LAUNCH_TEXT_FIELDS = ("type", "mid", "uid", "appid", "area", "os", "ch", "vs")
EVENT_TEXT_FIELDS = ("type", "mid", "uid", "os", "appid", "area", "evid")
EVENT_INT_FIELDS = ("pgid", "npgid", "itemid")

_PARSED = "_obj"


def _reject_reason(obj: Column) -> Column:
    return (F.when(obj.isNull(), F.lit("bad_json"))
            .when(~J.is_string(obj, "mid"), F.lit("no_mid"))
            .when(~J.is_integer(obj, "ts"), F.lit("no_ts")))


def classify_startup_records(records: DataFrame) -> DataFrame:
    """Startup-topic records with typed launch fields and ``reason`` (null when valid).

    Keeps the record's own columns (topic, bus_partition, bus_offset, bus_ts, value).
    """
    parsed = J.with_parsed_object(records.where(F.col("topic") == STARTUP_TOPIC), "value", _PARSED)
    o = F.col(_PARSED)
    return parsed.select(
        *[F.col(c) for c in records.columns],
        *[J.string_field(o, f).alias(f) for f in LAUNCH_TEXT_FIELDS],
        J.integer_field(o, "ts").alias("ts"),
        _reject_reason(o).alias("reason"),
    )


def classify_archived_logs(lines: DataFrame) -> DataFrame:
    """Archived log lines (``log_date, value``) as typed launches with ``reason`` (null when valid).

    Lines of other types are left out; lines that aren't one JSON object have the reason ``bad_json``.
    """
    parsed = J.with_parsed_object(lines, "value", _PARSED)
    o = F.col(_PARSED)
    return parsed.where(o.isNull() | (J.string_field(o, "type") == "startup")).select(
        *[F.col(c) for c in lines.columns],
        *[J.string_field(o, f).alias(f) for f in LAUNCH_TEXT_FIELDS],
        J.integer_field(o, "ts").alias("ts"),
        _reject_reason(o).alias("reason"),
    )


def valid_launches(records: DataFrame, tz: str = timefn.UTC) -> DataFrame:
    """Valid launches with ``log_date`` and two-digit ``log_hour`` of ``ts`` in ``tz``."""
    launches = classify_startup_records(records).where(F.col("reason").isNull()).drop("reason")
    return with_date_hour(launches, tz)


def startup_rejects(records: DataFrame) -> DataFrame:
    """Startup-topic records that are not valid launches, with ``reason``:
    ``bad_json`` (null or not one JSON object), ``no_mid`` or ``no_ts``."""
    return classify_startup_records(records).where(F.col("reason").isNotNull()) \
        .select("bus_partition", "bus_offset", "reason")


def with_date_hour(launches: DataFrame, tz: str = timefn.UTC) -> DataFrame:
    ts = F.col("ts")
    return launches.withColumn("log_date", timefn.log_date(ts, tz)) \
                   .withColumn("log_hour", timefn.log_hour(ts, tz))


def dated_only(launches: DataFrame) -> DataFrame:
    """Launches with a ``log_date``: a ``ts`` outside the calendar has none."""
    return launches.where(F.col("log_date").isNotNull())


def classify_dated_launches(records: DataFrame, tz: str = timefn.UTC) -> DataFrame:
    """``classify_startup_records`` with ``log_date`` and ``log_hour``; a valid launch without a
    date gets the reason ``no_date``."""
    dated = with_date_hour(classify_startup_records(records), tz)
    return dated.withColumn("reason", F.when(F.col("reason").isNull() & F.col("log_date").isNull(), F.lit("no_date"))
                            .otherwise(F.col("reason")))


def parse_startup_logs(records: DataFrame) -> DataFrame:
    return valid_launches(records).select(
        "bus_partition", "bus_offset", *LAUNCH_TEXT_FIELDS, "ts")


def derive_date_hour(records: DataFrame) -> DataFrame:
    return valid_launches(records).select("bus_partition", "bus_offset", "ts", "log_date", "log_hour")


def parse_event_logs(records: DataFrame) -> DataFrame:
    """Event-topic records that are JSON objects, as typed event rows.

    Values without ``type`` or with another type (``Startup``, ``crash``) are kept.
    Page and item ids must be JSON integers; a quoted number gives null.
    """
    parsed = J.with_parsed_object(records.where(F.col("topic") == EVENT_TOPIC), "value", _PARSED) \
        .where(F.col(_PARSED).isNotNull())
    o = F.col(_PARSED)
    return parsed.select(
        "bus_partition", "bus_offset",
        *[J.string_field(o, f).alias(f) for f in EVENT_TEXT_FIELDS],
        *[J.integer_field(o, f, "int").alias(f) for f in EVENT_INT_FIELDS],
        J.integer_field(o, "ts").alias("ts"),
    )
