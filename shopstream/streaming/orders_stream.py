"""Continuous order-insert extraction from the change feed.

One append query decodes every entry once and writes below ``changes/topic=<topic>/``: order records to the
topic ``order_info``, entries that can't be decoded to the topic ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import session
from shopstream.operators import changes
from shopstream.plans.changes import ORDER_TOPIC, SUBSCRIPTION
from shopstream.streaming import common

QUARANTINE = "quarantine"
CHANGES_SCHEMA = ("message_id bigint, entry_index int, row_index int, order_id string, record string, "
                  "table_name string, payload string, topic string")


def start_orders_stream(spark: SparkSession, messages: DataFrame, out_root: str,
                        trigger: dict | None = None, pattern: str = SUBSCRIPTION) -> StreamingQuery:
    session.configure(spark)
    entries = changes.row_entries(changes.subscribe(changes.change_entries(messages), pattern))
    found = changes.records_and_rejects(entries.where(F.col("table_name") == changes.ORDER_TABLE))
    topic = F.when(F.col("rejected"), QUARANTINE).otherwise(ORDER_TOPIC)
    return common.append(found.withColumn("topic", topic).drop("rejected"), f"{out_root}/changes", ["topic"],
                         f"{out_root}/_checkpoint", trigger)


def read_orders(spark: SparkSession, out_root: str) -> DataFrame:
    found = common.read_appended(spark, f"{out_root}/changes", CHANGES_SCHEMA)
    return found.where(F.col("topic") == ORDER_TOPIC).select("message_id", "entry_index", "row_index", "order_id", "record")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    found = common.read_appended(spark, f"{out_root}/changes", CHANGES_SCHEMA)
    return found.where(F.col("topic") == QUARANTINE).select("message_id", "entry_index", "table_name", "payload")
