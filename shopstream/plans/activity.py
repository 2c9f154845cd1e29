"""Launch parsing, daily first launch (DAU rows), the seen-device set and the DAU table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.functions import timefn
from shopstream.operators import dedup, launches, reports
from shopstream.sources import dautable, runtables, seenset, topics
from shopstream.sources.fs import path_exists, remove_folder
from shopstream.sources.tables import read_table

SNAPSHOT_DAY = "2025-11-03"
REPORT_DAY = "2025-11-05"
LOCAL_ZONE = "Asia/Shanghai"


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "log_records")


def first_launches(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """DAU rows over the whole ``log_records`` table, without a seen set."""
    return dedup.daily_first_launch(launches.valid_launches(log_records(spark, tables_dir), tz))


def first_launch_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, device and hour of the first launches, for reports that only count them."""
    return dedup.first_launch_times(launches.valid_launches(log_records(spark, tables_dir)))


def topic_source(spark: SparkSession, tables_dir: str, wanted=("app_startup",)) -> DataFrame:
    return topics.select_topics(log_records(spark, tables_dir), wanted)


def parse_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.parse_startup_logs(log_records(spark, tables_dir))


def startup_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.startup_rejects(log_records(spark, tables_dir))


def derive_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.derive_date_hour(log_records(spark, tables_dir))


def parse_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.parse_event_logs(log_records(spark, tables_dir))


def daily_first_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_launches(spark, tables_dir)


def daily_first_launch_local_time(spark: SparkSession, tables_dir: str, tz: str = LOCAL_ZONE) -> DataFrame:
    return first_launches(spark, tables_dir, tz)


def filter_by_date(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.filter_by_date(first_launches(spark, tables_dir), day)


def earliest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.earliest_per_device(launches.valid_launches(log_records(spark, tables_dir)))


def unseen_by_log_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = launches.valid_launches(log_records(spark, tables_dir))
    kept = dedup.unseen_by_log_date(valid, read_table(spark, tables_dir, "seen_devices"))
    return kept.select("bus_partition", "bus_offset", "log_date", "mid")


def unseen_by_snapshot_date(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DAY) -> DataFrame:
    valid = launches.valid_launches(log_records(spark, tables_dir))
    kept = dedup.unseen_by_snapshot_date(valid, read_table(spark, tables_dir, "seen_devices"), as_of)
    return kept.select("bus_partition", "bus_offset", "log_date", "mid")


def seen_set_scan(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    return seenset.seen_on(read_table(spark, tables_dir, "seen_devices"), day)


def seen_set_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seenset.set_sizes(read_table(spark, tables_dir, "seen_devices"))


def seen_set_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the given seen set plus every first launch's (date, device); return the
    stored set as read back."""
    root = session.new_run_dir(spark, "seen_set") + "/seen"
    seenset.add_to_seen_set(spark, read_table(spark, tables_dir, "seen_devices"), root)
    seenset.add_to_seen_set(spark, seenset.first_launch_pairs(first_launches(spark, tables_dir)), root)
    return seenset.read_seen_set(spark, root)


def dau_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the DAU table and read the whole table back."""
    root = session.new_run_dir(spark, "dau_table") + "/dau"
    dautable.write_dau_table(first_launches(spark, tables_dir), root)
    return dautable.read_dau_table(spark, root)


def dau_table_scan(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Write the DAU table, then read only ``day``'s partition."""
    root = session.new_run_dir(spark, "dau_table") + "/dau"
    dautable.write_dau_table(first_launches(spark, tables_dir), root)
    return dautable.read_dau_table(spark, root, day)


PARSED_LAUNCHES_SCHEMA = ("topic string, bus_partition int, bus_offset bigint, bus_ts timestamp, value string, "
                          "type string, mid string, uid string, appid string, area string, os string, ch string, "
                          "vs string, ts bigint, reason string, log_date date, log_hour string, outcome string")
REJECTS_SCHEMA = "bus_offset bigint, value string, reason string, bus_partition int"


def build_daily_dau(spark: SparkSession, records: DataFrame, seen_root: str, dau_root: str,
                    rejects_root: str, tz: str = "UTC") -> DataFrame:
    """The batch DAU build over ``records``, to be run again and again on newly arrived ones.

    1. Parse the startup records once into a staged, columnar table of typed launches
       (``outcome=valid``) and rejects with their reason (``outcome=rejected``, raw value
       kept); add the rejects that aren't there yet to ``rejects_root``.
    2. Keep each device's first launch per day and drop keys that are in the seen set at
       ``seen_root`` or in the DAU table, reading only the days present.
    3. Add the kept rows to the DAU table at ``dau_root`` and the keys of those days to the
       seen set.

    Rows and rejects of earlier runs stay as they are.  A rerun, also of a run that was cut
    short, adds only what is missing.  Returns the whole DAU table.
    """
    stage = session.new_run_dir(spark, "dau_build_stage")
    classified = launches.classify_dated_launches(records, tz)
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))) \
        .withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{stage}/launches")
    parsed = spark.read.schema(PARSED_LAUNCHES_SCHEMA).parquet(f"{stage}/launches")
    rejects = parsed.where(F.col("outcome") == F.lit("rejected")).select("bus_offset", "value", "reason", "bus_partition")
    if path_exists(spark, rejects_root):
        stored = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_root).select("bus_partition", "bus_offset")
        rejects = rejects.join(stored, ["bus_partition", "bus_offset"], "left_anti").select(*rejects.columns)
    rejects.write.mode("append").partitionBy("bus_partition").parquet(rejects_root)

    valid = parsed.where(F.col("outcome") == F.lit("valid"))
    day = F.col("log_date").cast("string")
    days = [r[0] for r in valid.select(day).distinct().collect()]  # as text: any calendar day fits
    seen = seenset.read_sets(spark, seen_root, [f"dau:{d}" for d in days])
    if path_exists(spark, dau_root):
        counted = dautable.read_dau_runs(spark, dau_root).where(day.isin(days))
        seen = seen.unionByName(seenset.first_launch_pairs(counted))
    # Staged first, as the plan reads the table that the rows are added to.
    dedup.unseen_by_log_date(dedup.daily_first_launch(valid), seen).write.parquet(f"{stage}/kept")
    dautable.append_dau_rows(spark.read.parquet(f"{stage}/kept"), dau_root, runtables.new_run())
    table = dautable.read_dau_runs(spark, dau_root)
    seenset.add_to_seen_set(spark, seenset.first_launch_pairs(table.where(day.isin(days))), seen_root)
    remove_folder(spark, stage)
    return table


def dau_daily_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "dau_build")
    seen_root = run + "/seen"
    seenset.add_to_seen_set(spark, read_table(spark, tables_dir, "seen_devices"), seen_root)
    return build_daily_dau(spark, log_records(spark, tables_dir), seen_root, run + "/dau", run + "/rejects")


def run_daily_builds(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """One build for each day that records arrived on, in order, over one lasting DAU table; returns the
    folder with its tables ``dau``, ``seen`` and ``rejects``, and the DAU rows."""
    run = session.new_run_dir(spark, "dau_runs")
    seenset.add_to_seen_set(spark, read_table(spark, tables_dir, "seen_devices"), run + "/seen")
    records = log_records(spark, tables_dir)
    arrival = timefn.epoch_day(F.unix_millis("bus_ts"))
    table = first_launches(spark, tables_dir)  # no rows, if no records arrived at all
    for day in sorted(r[0] for r in records.select(arrival).distinct().collect()):
        start = F.timestamp_millis(F.lit(day * timefn.MS_PER_DAY))
        end = F.timestamp_millis(F.lit((day + 1) * timefn.MS_PER_DAY))
        arrived = records.where((F.col("bus_ts") >= start) & (F.col("bus_ts") < end))
        table = build_daily_dau(spark, arrived, run + "/seen", run + "/dau", run + "/rejects")
    return run, table


def dau_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_daily_builds(spark, tables_dir)[1]


COMPACTED_SCHEMA = "log_date date, dau bigint, files_before bigint, files_after bigint"


def compact_dau_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the files that daily builds have left for all days but the latest, in the DAU table and the
    seen set; returns each day's rows and its files before and after."""
    run, _ = run_daily_builds(spark, tables_dir)
    root = run + "/dau"
    if not path_exists(spark, root):
        return spark.createDataFrame([], COMPACTED_SCHEMA)

    def files() -> DataFrame:
        return runtables.day_files(runtables.read_runs(spark, root, dautable.DAU_TABLE_SCHEMA, "log_date"), "log_date")

    before = session.materialize(files().select("log_date", F.col("files").alias("files_before")))
    latest = before.agg(F.max("log_date")).first()[0]
    if latest is not None:
        dautable.compact_dau_runs(spark, root, latest)
        seenset.compact_seen_set(spark, run + "/seen", latest.isoformat())
    return files().join(before, "log_date").select("log_date", F.col("rows").alias("dau"), "files_before", F.col("files").alias("files_after"))


# DuckDB SQL stating the same results, over the raw tables registered as views; the tests compare against it.

def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


STARTUP_RECORDS_SQL = """
SELECT bus_partition, bus_offset, value,
       CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
FROM log_records WHERE topic = 'app_startup'
"""

VALID_LAUNCHES_SQL = f"""
SELECT bus_partition, bus_offset,
       {", ".join(f"{_text(f)} AS {f}" for f in launches.LAUNCH_TEXT_FIELDS)},
       CAST(json_extract(j, '$.ts') AS BIGINT) AS ts
FROM ({STARTUP_RECORDS_SQL}) s
WHERE json_type(j, '$.mid') = 'VARCHAR' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
"""

DATED_LAUNCHES_SQL = f"""
SELECT *,
  DATE '1970-01-01' + CAST((ts - ((ts % 86400000) + 86400000) % 86400000) // 86400000 AS INTEGER) AS log_date,
  lpad(CAST((((ts % 86400000) + 86400000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS log_hour
FROM ({VALID_LAUNCHES_SQL}) v
"""

PARSE_STARTUP_LOGS_SQL = f"""
SELECT bus_partition, bus_offset, {", ".join(launches.LAUNCH_TEXT_FIELDS)}, ts FROM ({VALID_LAUNCHES_SQL}) v
"""

STARTUP_PARSE_REJECTS_SQL = f"""
SELECT bus_partition, bus_offset,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN json_type(j, '$.mid') IS DISTINCT FROM 'VARCHAR' THEN 'no_mid'
            ELSE 'no_ts' END AS reason
FROM ({STARTUP_RECORDS_SQL}) s
WHERE j IS NULL OR json_type(j, '$.mid') IS DISTINCT FROM 'VARCHAR'
   OR coalesce(json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT'), TRUE)
"""

DERIVE_DATE_HOUR_SQL = f"SELECT bus_partition, bus_offset, ts, log_date, log_hour FROM ({DATED_LAUNCHES_SQL}) d"

PARSE_EVENT_LOGS_SQL = f"""
WITH e AS (
  SELECT bus_partition, bus_offset, value AS j FROM log_records
  WHERE topic = 'app_event' AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT bus_partition, bus_offset,
       {", ".join(f"{_text(f)} AS {f}" for f in launches.EVENT_TEXT_FIELDS)},
       {", ".join(f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{f}') AS INTEGER) END AS {f}" for f in launches.EVENT_INT_FIELDS)},
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts
FROM e
"""

TOPIC_SOURCE_SQL = "SELECT topic, bus_partition, bus_offset, bus_ts, value FROM log_records WHERE topic = 'app_startup'"


def _first_launch_sql(keys: str, dated: str = DATED_LAUNCHES_SQL) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in dedup.TIE_BREAK)
    return f"""
SELECT {", ".join(dedup.DAU_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts ASC, {order}) AS rn FROM ({dated}) d
) r WHERE rn = 1
"""


DAILY_FIRST_LAUNCH_SQL = _first_launch_sql("log_date, mid")
EARLIEST_PER_DEVICE_SQL = _first_launch_sql("mid")

LOCAL_DATED_LAUNCHES_SQL = f"""
SELECT *, CAST(lt AS DATE) AS log_date, lpad(CAST(hour(lt) AS VARCHAR), 2, '0') AS log_hour
FROM (SELECT *, timezone('{LOCAL_ZONE}', make_timestamp(ts * 1000)::TIMESTAMPTZ) AS lt FROM ({VALID_LAUNCHES_SQL}) v) x
"""
DAILY_FIRST_LAUNCH_LOCAL_TIME_SQL = _first_launch_sql("log_date, mid", LOCAL_DATED_LAUNCHES_SQL)

FILTER_BY_DATE_SQL = f"SELECT * FROM ({DAILY_FIRST_LAUNCH_SQL}) f WHERE log_date = DATE '{REPORT_DAY}'"

UNSEEN_BY_LOG_DATE_SQL = f"""
SELECT d.bus_partition, d.bus_offset, d.log_date, d.mid FROM ({DATED_LAUNCHES_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM seen_devices s
                  WHERE s.set_key = 'dau:' || strftime(d.log_date, '%Y-%m-%d') AND s.member = d.mid)
"""

UNSEEN_BY_SNAPSHOT_DATE_SQL = f"""
SELECT d.bus_partition, d.bus_offset, d.log_date, d.mid FROM ({DATED_LAUNCHES_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.set_key = 'dau:{SNAPSHOT_DAY}' AND s.member = d.mid)
"""

SEEN_SET_SCAN_SQL = f"SELECT member AS mid FROM seen_devices WHERE set_key = 'dau:{SNAPSHOT_DAY}'"

SEEN_SET_SIZES_SQL = "SELECT set_key, count(DISTINCT member) AS members FROM seen_devices GROUP BY set_key"

SEEN_SET_WRITE_SQL = f"""
SELECT DISTINCT set_key, member FROM (
  SELECT set_key, member FROM seen_devices
  UNION ALL
  SELECT 'dau:' || strftime(log_date, '%Y-%m-%d'), mid FROM ({DAILY_FIRST_LAUNCH_SQL}) f
) u
"""

DAU_TABLE_WRITE_SQL = DAILY_FIRST_LAUNCH_SQL
DAU_TABLE_SCAN_SQL = FILTER_BY_DATE_SQL

DAU_DAILY_BUILD_SQL = f"""
SELECT f.* FROM ({DAILY_FIRST_LAUNCH_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM seen_devices s
                  WHERE s.set_key = 'dau:' || strftime(f.log_date, '%Y-%m-%d') AND s.member = f.mid)
"""

STREAM_PARSE_STARTUPS_SQL = f"""
SELECT bus_partition, bus_offset, {", ".join(launches.LAUNCH_TEXT_FIELDS)}, ts, log_date, log_hour
FROM ({DATED_LAUNCHES_SQL}) d
"""

STREAM_DAU_COUNTS_SQL = f"SELECT log_date, count(*) AS dau FROM ({DAU_DAILY_BUILD_SQL}) b GROUP BY log_date"
