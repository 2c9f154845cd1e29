"""The daily log archive: every stamped log as one JSON line, one folder per UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_SCHEMA = "value string, log_date date"


def write_daily_archive(stamped: DataFrame, root: str) -> None:
    """Write ``log_date, value`` rows; rewriting a day replaces only that day's folder."""
    stamped.select("value", "log_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").text(root)


def append_daily_archive(stamped: DataFrame, root: str) -> None:
    """Append rows to their day folders (streaming intake appends per micro-batch)."""
    stamped.select("value", "log_date").write.mode("append").partitionBy("log_date").text(root)


def read_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).text(root).select("log_date", "value")
