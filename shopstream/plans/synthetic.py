"""Synthetic-log jobs driven by the run requests and option weights tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.operators import synthetic
from shopstream.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    return read_table(spark, tables_dir, "mock_runs"), read_table(spark, tables_dir, "option_weights")


def assign_weighted_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, weights = _inputs(spark, tables_dir)
    return synthetic.assign_weighted_category(spark, weights)


def generate_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, weights = _inputs(spark, tables_dir)
    return synthetic.generate_startup_logs(spark, runs, weights).select(*synthetic.LAUNCH_COLUMNS)


def generate_session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, weights = _inputs(spark, tables_dir)
    return synthetic.generate_session_events(synthetic.generate_startup_logs(spark, runs, weights), weights)


def project_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, weights = _inputs(spark, tables_dir)
    return synthetic.project_event_logs(synthetic.generate_startup_logs(spark, runs, weights), weights)


def generate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, _ = _inputs(spark, tables_dir)
    return synthetic.generate_timeline(spark, runs)


def write_mock_logs(spark: SparkSession, runs: DataFrame, weights: DataFrame, root: str) -> DataFrame:
    """Generate the runs' logs, write them as a raw log table (one JSON object per row,
    partitioned by run) and return the table as read back."""
    synthetic.mock_logs(spark, runs, weights).select("seq", "value", "run_id") \
        .write.partitionBy("run_id").parquet(root)
    return spark.read.schema("seq bigint, value string, run_id bigint").parquet(root).select("run_id", "seq", "value")


def mock_log_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, weights = _inputs(spark, tables_dir)
    return write_mock_logs(spark, runs, weights, session.new_run_dir(spark, "mock_logs") + "/logs")


def mock_requests(logs: DataFrame) -> DataFrame:
    """Captured requests carrying mock logs: one form body ``log=<percent-encoded JSON>``
    per log, received at the log's own time; ids are unique per (run, seq)."""
    ts = F.get_json_object(F.col("value"), "$.ts").cast("bigint")
    return logs.select(
        (F.shiftleft(F.col("run_id"), 40) + F.col("seq")).alias("request_id"),
        ts.alias("received_ms"),
        F.concat(F.lit("log="), F.url_encode(F.col("value"))).alias("body"))


def accepted_as_log_records(accepted: DataFrame, partitions: int = 4) -> DataFrame:
    """Accepted intake rows as landed topic records (the bus assigns partitions by
    device and offsets by request)."""
    value = F.col("value")
    ts = F.get_json_object(value, "$.ts").cast("bigint")
    return accepted.select(
        "topic",
        F.pmod(F.xxhash64(F.get_json_object(value, "$.mid")), F.lit(partitions)).cast("int").alias("bus_partition"),
        F.col("request_id").alias("bus_offset"),
        F.timestamp_millis(ts).alias("bus_ts"),
        value)


def mock_dau_totals(spark: SparkSession, runs: DataFrame, weights: DataFrame, run_root: str) -> DataFrame:
    """Generate the runs' logs into ``run_root``, send them through intake, build the DAU
    table from the startup topic with an empty seen set, and return ``log_date, dau``
    over all runs."""
    from shopstream.operators import reports
    from shopstream.plans import activity, intake

    logs = write_mock_logs(spark, runs, weights, f"{run_root}/logs")
    accepted = intake.run_intake(spark, mock_requests(logs), f"{run_root}/intake", 0)
    dau = activity.build_daily_dau(spark, accepted_as_log_records(accepted), f"{run_root}/seen",
                                   f"{run_root}/dau", f"{run_root}/rejects")
    return reports.dau_total_all_dates(dau)


def mock_dau_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, weights = _inputs(spark, tables_dir)
    return mock_dau_totals(spark, runs, weights, session.new_run_dir(spark, "mock_dau"))
