"""From captured log requests to answered report requests, over one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.operators import dedup, intake, launches, requests
from shopstream.plans.activity import _first_launch_sql, _text, build_daily_dau
from shopstream.plans.intake import ROUTE_STARTUP_LOGS_SQL, captured_requests, run_intake
from shopstream.sources import archive, dautable
from shopstream.sources.tables import read_table


def requests_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all captured logs, build the DAU table from them and answer the report requests from it."""
    run = session.new_run_dir(spark, "requests_to_reports")
    logs = captured_requests(spark, tables_dir)
    accepted = run_intake(spark, logs, f"{run}/intake", 0)
    records = accepted.select("topic", F.lit(0).alias("bus_partition"), F.col("request_id").alias("bus_offset"),
                              F.lit(None).cast("timestamp").alias("bus_ts"), "value")
    dau = build_daily_dau(spark, records, f"{run}/seen", f"{run}/dau", f"{run}/rejects")

    asked = session.materialize(requests.validate_requests(read_table(spark, tables_dir, "report_requests")))
    day = F.col("report_date")
    pair = F.array(day.cast("string"), F.date_sub(day, 1).cast("string"))
    wanted = asked.where(day.isNotNull()).select(F.explode(pair)).distinct()
    days = [r[0] for r in wanted.collect()]  # calendar dates, however many the requests
    return requests.answer_requests(asked, dau.where(F.col("log_date").cast("string").isin(days)))


def rebuild_dau_days(spark: SparkSession, archive_root: str, dau_root: str, rejects_root: str,
                     days: list[str] | None = None) -> DataFrame:
    """Rebuild the DAU table's rows of ``days`` (``yyyy-MM-dd``; all archived days by default) from the
    daily log archive alone.

    A log's time is the time it was received, so a day's launches are all in its own archive folder, and only
    the folders of ``days`` are read.  Each rebuilt day that has launches replaces the stored one as a whole;
    other days stay as they are.  Unreadable lines go to ``rejects_root``, by day.  Returns the whole table.
    """
    lines = archive.read_daily_archive(spark, archive_root)
    if days is not None:
        lines = lines.where(F.col("log_date").cast("string").isin(days))
    parsed = launches.classify_archived_logs(lines)
    found = launches.with_date_hour(parsed.where("reason IS NULL"))
    dautable.write_dau_table(dedup.daily_first_launch(found), dau_root)
    parsed.where("reason IS NOT NULL").select("value", "reason", "log_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(rejects_root)
    return dautable.read_dau_table(spark, dau_root)


def dau_rebuild_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the captured logs, then build the DAU table from the archive's text files."""
    run = session.new_run_dir(spark, "dau_rebuild")
    archive.write_daily_archive(intake.stamped_logs(captured_requests(spark, tables_dir)), f"{run}/archive")
    return rebuild_dau_days(spark, f"{run}/archive", f"{run}/dau", f"{run}/rejects")


# Some logs name ``mid`` twice: the last one counts, where DuckDB's JSON functions take the first.
DAU_REBUILD_FROM_ARCHIVE_SQL = _first_launch_sql("log_date, mid", f"""
SELECT {", ".join(f"{_text(f)} AS {f}" for f in launches.LAUNCH_TEXT_FIELDS if f != "mid")}, ts,
       regexp_extract_all(CAST(j AS VARCHAR), '"mid":"([^"]*)"', 1)[-1] AS mid,
       DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS log_date,
       lpad(CAST(ts % 86400000 // 3600000 AS VARCHAR), 2, '0') AS log_hour
FROM (SELECT value AS j, CAST(json_extract(value, '$.ts') AS BIGINT) AS ts FROM ({ROUTE_STARTUP_LOGS_SQL}) s)
WHERE json_type(j, '$.mid') = 'VARCHAR'
""")
