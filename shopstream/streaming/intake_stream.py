"""Continuous log intake: stamp, route, archive and quarantine requests as they land.

One append query writes every request once, below ``logs/topic=<topic>/log_date=<day received>/``.  A topic is
the folder of its name, the archive of a day is that day's folder in each topic, and requests that can't
be accepted are the topic ``quarantine``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import session
from shopstream.functions import timefn
from shopstream.operators import intake
from shopstream.streaming import common

QUARANTINE = "quarantine"
LOGS_SCHEMA = "request_id bigint, value string, body string, reason string, topic string, log_date date"


def start_intake_stream(spark: SparkSession, requests: DataFrame, out_root: str,
                        trigger: dict | None = None) -> StreamingQuery:
    session.configure(spark)
    rejected = F.col("reason").isNotNull()
    logs = intake.classify_requests(requests).select(
        "request_id", "value", F.when(rejected, F.col("body")).alias("body"), "reason",
        F.coalesce("topic", F.lit(QUARANTINE)).alias("topic"), timefn.log_date(F.col("received_ms")).alias("log_date"))
    return common.append(logs, f"{out_root}/logs", ["topic", "log_date"], f"{out_root}/_checkpoint", trigger)


def _logs(spark: SparkSession, out_root: str) -> DataFrame:
    return common.read_appended(spark, f"{out_root}/logs", LOGS_SCHEMA)


def read_accepted(spark: SparkSession, out_root: str) -> DataFrame:
    return _logs(spark, out_root).where(F.col("topic") != QUARANTINE).select("request_id", "topic", "value")


def read_archive(spark: SparkSession, out_root: str, day: dt.date) -> DataFrame:
    """The logs received on one UTC day, as ``value``."""
    return _logs(spark, out_root).where((F.col("topic") != QUARANTINE) & (F.col("log_date") == F.lit(day))).select("value")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return _logs(spark, out_root).where(F.col("topic") == QUARANTINE).select("request_id", "body", "reason")
