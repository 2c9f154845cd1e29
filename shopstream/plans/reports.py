"""Daily-active-device reports and report requests over the first launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import launches, reports, requests
from shopstream.plans.activity import DAILY_FIRST_LAUNCH_SQL, DATED_LAUNCHES_SQL, REPORT_DAY, first_launch_times, log_records
from shopstream.sources.tables import read_table


def dau_total(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.dau_total(first_launch_times(spark, tables_dir), day)


def dau_total_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dau_total_all_dates(first_launch_times(spark, tables_dir))


def dau_by_hour(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.dau_by_hour(first_launch_times(spark, tables_dir), day)


def dau_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dau_by_date_hour(first_launch_times(spark, tables_dir))


def dau_hour_map(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.dau_hour_map(first_launch_times(spark, tables_dir), day)


def dau_total_report(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY,
                     name: str = reports.DEFAULT_TOTAL_NAME) -> DataFrame:
    return reports.dau_total_report(first_launch_times(spark, tables_dir), day, name)


def dau_hours_vs_yesterday(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.dau_hours_vs_yesterday(first_launch_times(spark, tables_dir), day)


def dau_hours_vs_yesterday_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dau_hours_vs_yesterday_all_dates(first_launch_times(spark, tables_dir))


def dau_hours_report_json(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.dau_hours_report_json(first_launch_times(spark, tables_dir), day)


def dau_approx_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_devices(launches.valid_launches(log_records(spark, tables_dir)))


def report_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, tables_dir, "report_requests"))


def report_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = requests.validate_requests(read_table(spark, tables_dir, "report_requests"))
    return requests.answer_requests(validated, first_launch_times(spark, tables_dir))


# DuckDB SQL stating the same results, over the raw tables registered as views; the tests compare against it.

DAU_TOTAL_SQL = f"SELECT count(*) AS dau FROM ({DAILY_FIRST_LAUNCH_SQL}) f WHERE log_date = DATE '{REPORT_DAY}'"

DAU_TOTAL_ALL_DATES_SQL = f"SELECT log_date, count(*) AS dau FROM ({DAILY_FIRST_LAUNCH_SQL}) f GROUP BY log_date"

DAU_BY_HOUR_SQL = f"""
SELECT log_hour, count(*) AS dau FROM ({DAILY_FIRST_LAUNCH_SQL}) f
WHERE log_date = DATE '{REPORT_DAY}' GROUP BY log_hour
"""

DAU_BY_DATE_HOUR_SQL = f"SELECT log_date, log_hour, count(*) AS dau FROM ({DAILY_FIRST_LAUNCH_SQL}) f GROUP BY log_date, log_hour"

DAU_HOURS_VS_YESTERDAY_SQL = f"""
SELECT log_hour,
       nullif(count(*) FILTER (WHERE log_date = DATE '{REPORT_DAY}'), 0) AS today,
       nullif(count(*) FILTER (WHERE log_date = DATE '{REPORT_DAY}' - INTERVAL 1 DAY), 0) AS yesterday
FROM ({DAILY_FIRST_LAUNCH_SQL}) f
WHERE log_date IN (DATE '{REPORT_DAY}', CAST(DATE '{REPORT_DAY}' - INTERVAL 1 DAY AS DATE))
GROUP BY log_hour
"""

DAU_HOURS_VS_YESTERDAY_ALL_DATES_SQL = f"""
WITH c AS (SELECT log_date, log_hour, count(*) AS n FROM ({DAILY_FIRST_LAUNCH_SQL}) f GROUP BY ALL),
k AS (SELECT log_date AS report_date, log_hour FROM c
      UNION SELECT CAST(log_date + INTERVAL 1 DAY AS DATE), log_hour FROM c)
SELECT k.report_date, k.log_hour, t.n AS today, y.n AS yesterday
FROM k LEFT JOIN c t ON t.log_date = k.report_date AND t.log_hour = k.log_hour
       LEFT JOIN c y ON y.log_date = CAST(k.report_date - INTERVAL 1 DAY AS DATE) AND y.log_hour = k.log_hour
"""

DAU_APPROX_BY_DATE_SQL = f"""
SELECT log_date, CAST(count(DISTINCT mid) AS DOUBLE) AS dau_approx FROM ({DATED_LAUNCHES_SQL}) d GROUP BY log_date
"""

REPORT_REQUEST_DATES_SQL = """
WITH p AS (
  SELECT request_id, path,
         list_filter(list_transform(CASE WHEN query IS NULL THEN [] ELSE string_split(query, '&') END,
                    lambda x: {'name': url_decode(split_part(x, '=', 1)),
                          'value': CASE WHEN strpos(x, '=') > 0 THEN url_decode(substr(x, strpos(x, '=') + 1)) ELSE '' END}),
                     lambda x: x.name = 'date') AS dates
  FROM report_requests
), v AS (
  SELECT request_id, path,
         CASE WHEN len(dates) = 1 AND regexp_full_match(dates[1].value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND strftime(try_strptime(dates[1].value, '%Y-%m-%d'), '%Y-%m-%d') = dates[1].value
              THEN CAST(try_strptime(dates[1].value, '%Y-%m-%d') AS DATE) END AS d
  FROM p
)
SELECT request_id, path,
       CASE WHEN path IN ('/realtime-total', '/realtime-hours') THEN d END AS report_date,
       CASE WHEN path NOT IN ('/realtime-total', '/realtime-hours') THEN 'unknown_path'
            WHEN d IS NULL THEN 'bad_date' END AS error
FROM v
"""

REPORT_REQUEST_ANSWERS_SQL = f"""
WITH v AS ({REPORT_REQUEST_DATES_SQL}),
h AS (SELECT log_date, log_hour, count(*) AS n FROM ({DAILY_FIRST_LAUNCH_SQL}) f GROUP BY ALL),
m AS (SELECT log_date, sum(n) AS total, json_group_object(log_hour, n) AS hours FROM h GROUP BY log_date)
SELECT v.request_id, v.report_date, v.error,
       CASE WHEN v.error IS NOT NULL THEN NULL
            WHEN v.path = '/realtime-total'
              THEN CAST(json_array(json_object('id', 'dau', 'name', 'daily active devices',
                                               'value', CAST(coalesce(t.total, 0) AS BIGINT))) AS VARCHAR)
            ELSE CAST(json_object('today', coalesce(t.hours, '{{}}'::JSON),
                                  'yesterday', coalesce(y.hours, '{{}}'::JSON)) AS VARCHAR) END AS response
FROM v LEFT JOIN m t ON t.log_date = v.report_date
       LEFT JOIN m y ON y.log_date = CAST(v.report_date - INTERVAL 1 DAY AS DATE)
"""

DAU_TOTAL_REPORT_SQL = f"""
SELECT CAST(json_array(json_object('id', 'dau', 'name', 'daily active devices', 'value', count(*))) AS VARCHAR) AS report
FROM ({DAILY_FIRST_LAUNCH_SQL}) f WHERE log_date = DATE '{REPORT_DAY}'
"""

DAU_HOURS_REPORT_JSON_SQL = f"""
WITH h AS (SELECT log_date, log_hour, count(*) AS n FROM ({DAILY_FIRST_LAUNCH_SQL}) f GROUP BY ALL)
SELECT CAST(json_object(
         'yesterday', coalesce((SELECT json_group_object(log_hour, n) FROM h
                                WHERE log_date = CAST(DATE '{REPORT_DAY}' - INTERVAL 1 DAY AS DATE)), '{{}}'::JSON),
         'today', coalesce((SELECT json_group_object(log_hour, n) FROM h WHERE log_date = DATE '{REPORT_DAY}'),
                           '{{}}'::JSON)) AS VARCHAR) AS report
"""
