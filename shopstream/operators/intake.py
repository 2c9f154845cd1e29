"""Log intake: from captured form-encoded requests to stamped, routed JSON logs.

For each request the first ``log`` form parameter is percent-decoded; it must be one
JSON object.  Its ``ts`` is set to the server receive time (``received_ms``), replacing
any client value; every other field keeps its value and JSON type.  A log whose ``type``
is exactly the string ``startup`` goes to the startup topic, everything else to the event
topic.  Requests that cannot be accepted are kept with a reason, so that accepted and
rejected requests partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import forms
from shopstream.functions import jsontext as J
from shopstream.functions import timefn
from shopstream.operators.launches import EVENT_TOPIC, STARTUP_TOPIC

LOG_PARAM = "log"


def extract_form_logs(requests: DataFrame) -> DataFrame:
    """``request_id, log``: the decoded ``log`` parameter, null when absent or undecodable."""
    return requests.select("request_id", forms.percent_decode(forms.first_param_raw(F.col("body"), LOG_PARAM)).alias("log"))


def stamp(obj: Column, received_ms: Column) -> Column:
    """JSON text of ``obj`` with ``ts`` set to ``received_ms`` as a JSON integer."""
    kept = F.map_filter(J.object_entries(obj), lambda k, v: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), received_ms.cast("bigint").cast("variant"))))


def stamp_text(log: Column, received_ms: Column) -> Column:
    """``log`` itself (the text of a JSON object) with ``ts`` added as its last field."""
    inside = F.btrim(log, F.lit(" \t\r\n"))
    inside = F.btrim(F.substr(inside, F.lit(2), F.length(inside) - 2), F.lit(" \t\r\n"))
    comma = F.when(inside == "", F.lit("")).otherwise(F.lit(","))
    return F.concat(F.lit("{"), inside, comma, F.lit('"ts":'), received_ms.cast("bigint").cast("string"), F.lit("}"))


def stamp_fields(log: Column, obj: Column, received_ms: Column) -> Column:
    """``log`` with ``ts`` replaced: the other fields keep the text of their values."""
    texts = F.map_entries(F.from_json(log, "map<string,string>"))  # as written, but strings without quotes

    def field(entry: Column) -> Column:
        text = F.try_element_at(F.filter(texts, lambda t: t["key"] == entry["key"]), F.lit(-1))["value"]
        value = F.when(F.schema_of_variant(entry["value"]) == "STRING", F.to_json(entry["value"])).otherwise(F.coalesce(text, F.lit("null")))
        return F.concat(F.to_json(entry["key"].cast("variant")), F.lit(":"), value)

    others = F.filter(F.map_entries(J.object_entries(obj)), lambda e: e["key"] != "ts")
    stamp_ = F.concat(F.lit('"ts":'), received_ms.cast("bigint").cast("string"))
    return F.concat(F.lit("{"), F.array_join(F.concat(F.transform(others, field), F.array(stamp_)), ","), F.lit("}"))


def stamped_value(log: Column, obj: Column, received_ms: Column) -> Column:
    """The stamped log.  Spark's parsed values hold numbers of up to 38 digits exactly, so a log
    with a longer one keeps the text of its values."""
    long_number = log.rlike("[0-9]{39}")
    return (F.when(long_number & ~log.contains('"ts"'), stamp_text(log, received_ms))
            .when(long_number, stamp_fields(log, obj, received_ms)).otherwise(stamp(obj, received_ms)))


def topic_of(obj: Column) -> Column:
    """``app_startup`` when ``type`` is exactly the JSON string ``startup``."""
    is_startup = F.coalesce(J.string_field(obj, "type") == F.lit("startup"), F.lit(False))
    return F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every request once: ``request_id, received_ms, body, reason`` and, when accepted
    (``reason`` null), ``topic``, stamped ``value`` and ``log_date`` (UTC day received)."""
    raw = forms.first_param_raw(F.col("body"), LOG_PARAM)
    step = requests.select("request_id", "received_ms", "body", raw.alias("_raw"))
    step = step.withColumn("_log", forms.percent_decode(F.col("_raw")))
    step = J.with_parsed_object(step, "_log", "_obj")
    reason = (F.when(F.col("_raw").isNull(), F.lit("no_log"))
              .when(F.col("_log").isNull(), F.lit("bad_encoding"))
              .when(F.col("_obj").isNull(), F.lit("bad_json")))
    ok = F.col("_obj").isNotNull()
    return step.select(
        "request_id", "received_ms", "body", reason.alias("reason"),
        F.when(ok, topic_of(F.col("_obj"))).alias("topic"),
        F.when(ok, stamped_value(F.col("_log"), F.col("_obj"), F.col("received_ms"))).alias("value"),
        F.when(ok, timefn.log_date(F.col("received_ms"))).alias("log_date"),
    )


def stamped_logs(requests: DataFrame) -> DataFrame:
    """Accepted requests: ``request_id, received_ms, topic, value, log_date``."""
    return classify_requests(requests).where(F.col("reason").isNull()) \
        .select("request_id", "received_ms", "topic", "value", "log_date")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests: ``request_id, body, reason`` (no_log, bad_encoding, bad_json)."""
    return classify_requests(requests).where(F.col("reason").isNotNull()) \
        .select("request_id", "body", "reason")


def route_startup_logs(stamped: DataFrame) -> DataFrame:
    return stamped.where(F.col("topic") == STARTUP_TOPIC)


def route_event_logs(stamped: DataFrame) -> DataFrame:
    return stamped.where(F.col("topic") == EVENT_TOPIC)
