"""Log intake jobs over captured requests: extract, stamp, route, archive, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.operators import intake
from shopstream.sources import archive, topics
from shopstream.sources.tables import read_table
from shopstream.streaming import common


def captured_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "captured_requests")


def extract_form_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.extract_form_logs(captured_requests(spark, tables_dir))


def stamp_receive_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.stamped_logs(captured_requests(spark, tables_dir)).select("request_id", "value")


def route_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamped = intake.stamped_logs(captured_requests(spark, tables_dir))
    return intake.route_startup_logs(stamped).select("request_id", "value")


def route_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamped = intake.stamped_logs(captured_requests(spark, tables_dir))
    return intake.route_event_logs(stamped).select("request_id", "value")


def route_logs_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.stamped_logs(captured_requests(spark, tables_dir)).select("request_id", "topic")


def intake_rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.rejected_requests(captured_requests(spark, tables_dir)).select("request_id", "reason")


def daily_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily archive and read it back as ``log_date, value``."""
    root = session.new_run_dir(spark, "archive") + "/archive"
    archive.write_daily_archive(intake.stamped_logs(captured_requests(spark, tables_dir)), root)
    return archive.read_daily_archive(spark, root)


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append stamped logs to their topic folders and read the folders back."""
    root = session.new_run_dir(spark, "topics") + "/topics"
    topics.append_to_topics(intake.stamped_logs(captured_requests(spark, tables_dir)), root)
    return topics.read_topic_folders(spark, root)


INTAKE_ROWS_SCHEMA = ("request_id bigint, received_ms bigint, body string, reason string, topic string, "
                      "value string, log_date date, outcome string, batch_id bigint")


def run_intake(spark: SparkSession, requests: DataFrame, out_root: str, run: int) -> DataFrame:
    """Batch intake number ``run`` of ``requests`` into ``out_root``, which many runs share.

    Every request is classified once and written to ``requests/outcome=accepted|rejected``
    (the rejected part is the quarantine: request_id, body and reason).  The archive
    (``archive/log_date=<d>/``, one JSON line per log) and the topic folders
    (``topics/topic=<t>/``) are then written from this run's accepted rows, so the logs are
    parsed once.  Each run has a ``batch_id=<run>`` folder below these: doing a run again replaces its
    own output and leaves the other runs' as it is.  Returns this run's accepted rows
    ``request_id, topic, value``.
    """
    classified = intake.classify_requests(requests)
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    rows = classified.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).withColumn("outcome", outcome)
    common.write_batch(rows, f"{out_root}/requests", run, ["outcome"])
    ok = spark.read.schema(INTAKE_ROWS_SCHEMA).parquet(f"{out_root}/requests") \
        .where((F.col("outcome") == F.lit("accepted")) & (F.col("batch_id") == F.lit(run)))
    common.write_batch(ok.select("value", "log_date"), f"{out_root}/archive", run, ["log_date"], "text")
    common.write_batch(ok.select("value", "topic"), f"{out_root}/topics", run, ["topic"], "text")
    return ok.select("request_id", "topic", "value")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    stored = spark.read.schema(INTAKE_ROWS_SCHEMA).parquet(f"{out_root}/requests")
    return stored.where(F.col("outcome") == F.lit("rejected")).select("request_id", "body", "reason")


def log_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_intake(spark, captured_requests(spark, tables_dir), session.new_run_dir(spark, "intake"), 0)


# DuckDB SQL stating the same results, over the raw tables registered as views; the tests compare against it.

FORM_LOGS_SQL = """
WITH p AS (
  SELECT request_id, received_ms, body,
         list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[1] AS hit
  FROM captured_requests
), r AS (
  SELECT *, CASE WHEN hit IS NULL THEN NULL WHEN strpos(hit, '=') > 0 THEN substr(hit, strpos(hit, '=') + 1) ELSE '' END AS raw
  FROM p
)
SELECT request_id, received_ms, body, raw,
       CASE WHEN regexp_matches(raw, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])') THEN NULL
            ELSE TRY(url_decode(replace(raw, '+', ' '))) END AS log
FROM r
"""

EXTRACT_FORM_LOGS_SQL = f"SELECT request_id, log FROM ({FORM_LOGS_SQL}) f"

STAMPED_LOGS_SQL = f"""
SELECT request_id, received_ms,
       CAST(json_merge_patch(log, json_object('ts', received_ms)) AS VARCHAR) AS value,
       CASE WHEN json_type(log, '$.type') = 'VARCHAR' AND json_extract_string(log, '$.type') = 'startup'
            THEN 'app_startup' ELSE 'app_event' END AS topic,
       DATE '1970-01-01' + CAST(received_ms // 86400000 AS INTEGER) AS log_date
FROM ({FORM_LOGS_SQL}) f
WHERE log IS NOT NULL AND json_valid(log) AND json_type(log) = 'OBJECT'
"""

STAMP_RECEIVE_TIME_SQL = f"SELECT request_id, value FROM ({STAMPED_LOGS_SQL}) s"
ROUTE_STARTUP_LOGS_SQL = f"SELECT request_id, value FROM ({STAMPED_LOGS_SQL}) s WHERE topic = 'app_startup'"
ROUTE_EVENT_LOGS_SQL = f"SELECT request_id, value FROM ({STAMPED_LOGS_SQL}) s WHERE topic = 'app_event'"
ROUTE_LOGS_BY_TYPE_SQL = f"SELECT request_id, topic FROM ({STAMPED_LOGS_SQL}) s"
DAILY_LOG_ARCHIVE_SQL = f"SELECT log_date, value FROM ({STAMPED_LOGS_SQL}) s"
TOPIC_SINK_SQL = f"SELECT topic, value FROM ({STAMPED_LOGS_SQL}) s"
LOG_INTAKE_SQL = f"SELECT request_id, topic, value FROM ({STAMPED_LOGS_SQL}) s"

INTAKE_REJECTED_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN raw IS NULL THEN 'no_log' WHEN log IS NULL THEN 'bad_encoding' ELSE 'bad_json' END AS reason
FROM ({FORM_LOGS_SQL}) f
WHERE log IS NULL OR NOT json_valid(log) OR json_type(log) <> 'OBJECT'
"""
