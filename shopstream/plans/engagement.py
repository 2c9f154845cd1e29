"""Retention, sessions and product actions over the landed app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream import session
from shopstream.operators import engagement, launches
from shopstream.plans.activity import DATED_LAUNCHES_SQL, log_records
from shopstream.sources import devicesets
from shopstream.sources.tables import read_table


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = launches.valid_launches(log_records(spark, tables_dir))
    return engagement.device_retention(valid, read_table(spark, tables_dir, "seen_devices"))


def product_actions_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.product_actions_by_date(log_records(spark, tables_dir))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every device; events that follow no launch are stored apart, in the run's folder."""
    records = log_records(spark, tables_dir)
    run = session.new_run_dir(spark, "sessions")
    engagement.assign_sessions(launches.valid_launches(records), records).write.parquet(f"{run}/assigned")
    assigned = spark.read.parquet(f"{run}/assigned")
    assigned.where("start_ts IS NULL").select("mid", "ts").write.parquet(f"{run}/without_session")
    return engagement.device_sessions(assigned)


def active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each day's set of devices, and count from the sets how many were active on a date, in its
    last 7 days and in its last 30."""
    root = session.new_run_dir(spark, "device_sets")
    devicesets.add_devices(spark, launches.valid_launches(log_records(spark, tables_dir)), root)
    return devicesets.devices_of_last_days(devicesets.read_days(spark, root))


ACTIVE_DEVICES_SQL = f"""
WITH active AS (SELECT DISTINCT log_date, mid FROM ({DATED_LAUNCHES_SQL}) d)
SELECT t.log_date, count(DISTINCT CASE WHEN a.log_date = t.log_date THEN mid END) AS devices_1,
       count(DISTINCT CASE WHEN a.log_date > t.log_date - 7 THEN mid END) AS devices_7, count(DISTINCT mid) AS devices_30
FROM (SELECT DISTINCT log_date FROM active) t JOIN active a ON a.log_date BETWEEN t.log_date - 29 AND t.log_date
GROUP BY t.log_date
"""

DEVICE_RETENTION_SQL = """
WITH launches AS (
    SELECT json_extract_string(value, '$.mid') AS mid, make_timestamp(1000 * CAST(json_extract(value, '$.ts') AS BIGINT))::DATE AS day
    FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value FROM log_records WHERE topic = 'app_startup')
    WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.mid') = 'VARCHAR' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')),
active AS (
    SELECT mid, day FROM launches
    UNION
    SELECT member, TRY_CAST(substr(set_key, 5) AS DATE) FROM seen_devices WHERE regexp_full_match(set_key, 'dau:\\d{4}-\\d\\d-\\d\\d')),
cohorts AS (SELECT mid, min(day) AS cohort_date FROM active WHERE day IS NOT NULL GROUP BY mid)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, count(*) AS devices
FROM active JOIN cohorts USING (mid) WHERE day IS NOT NULL GROUP BY ALL
"""

PRODUCT_ACTIONS_BY_DATE_SQL = """
WITH events AS (
    SELECT DISTINCT value FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value FROM log_records WHERE topic = 'app_event')
    WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.evid') = 'VARCHAR'
      AND json_type(value, '$.itemid') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT'))
SELECT make_timestamp(1000 * CAST(json_extract(value, '$.ts') AS BIGINT))::DATE AS log_date,
       CAST(json_extract(value, '$.itemid') AS BIGINT) AS itemid, json_extract_string(value, '$.evid') AS evid, count(*) AS events,
       count(DISTINCT CASE WHEN json_type(value, '$.mid') = 'VARCHAR' THEN json_extract_string(value, '$.mid') END) AS devices
FROM events GROUP BY ALL
"""
