"""Continuous parsing of startup records into dated launches, with a quarantine.

One append query parses every record once and writes below ``launches/outcome=<valid|rejected>/log_date=<day>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import session
from shopstream.operators import launches
from shopstream.streaming import common

LAUNCH_OUTPUT = ("bus_partition", "bus_offset", *launches.LAUNCH_TEXT_FIELDS, "ts", "log_date", "log_hour")
LAUNCHES_SCHEMA = ("bus_partition int, bus_offset bigint, type string, mid string, uid string, appid string, "
                   "area string, os string, ch string, vs string, ts bigint, log_hour string, value string, reason string, "
                   "outcome string, log_date date")


def start_parse_stream(spark: SparkSession, records: DataFrame, out_root: str,
                       trigger: dict | None = None, tz: str = "UTC") -> StreamingQuery:
    """Parse a stream of topic records; rejects keep their value and have a reason."""
    session.configure(spark)
    rejected = F.col("reason").isNotNull()
    parsed = launches.with_date_hour(launches.classify_startup_records(records), tz).select(
        *LAUNCH_OUTPUT, F.when(rejected, F.col("value")).alias("value"), "reason",
        F.when(rejected, "rejected").otherwise("valid").alias("outcome"))
    return common.append(parsed, f"{out_root}/launches", ["outcome", "log_date"], f"{out_root}/_checkpoint", trigger)


def read_parsed(spark: SparkSession, out_root: str) -> DataFrame:
    found = common.read_appended(spark, f"{out_root}/launches", LAUNCHES_SCHEMA)
    return found.where(F.col("outcome") == "valid").select(*LAUNCH_OUTPUT)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    found = common.read_appended(spark, f"{out_root}/launches", LAUNCHES_SCHEMA)
    return found.where(F.col("outcome") == "rejected").select("bus_partition", "bus_offset", "value", "reason")
