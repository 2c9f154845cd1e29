"""Topics as append-only folders: one sub-folder per topic, one value per text line.

This is the file-backed form of a message bus topic.  With the Kafka connector on the
classpath, ``read_topics_kafka`` / ``write_topics_kafka`` give the same columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_FOLDER_SCHEMA = "value string, topic string"


def select_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records whose ``topic`` is in ``topics`` (exact); values are not parsed."""
    wanted = list(topics)
    if not wanted:
        return records.where(F.lit(False))
    return records.where(F.col("topic").isin(wanted))


def append_to_topics(records: DataFrame, root: str) -> None:
    """Append ``topic, value`` rows to ``root/topic=<name>/`` as text lines."""
    records.select("value", "topic").write.mode("append").partitionBy("topic").text(root)


def read_topic_folders(spark: SparkSession, root: str) -> DataFrame:
    """``topic, value`` rows of every topic folder under ``root``."""
    return spark.read.schema(TOPIC_FOLDER_SCHEMA).text(root).select("topic", "value")


def read_topics_kafka(spark: SparkSession, servers: str, topics: Iterable[str], stream: bool = True) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster; ``topic, bus_partition, bus_offset,
    bus_ts, value`` like the landed ``log_records`` table."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", ",".join(topics)).load()
    return df.select("topic", F.col("partition").alias("bus_partition"), F.col("offset").alias("bus_offset"),
                     F.col("timestamp").alias("bus_ts"), F.col("value").cast("string").alias("value"))


def write_topics_kafka(records: DataFrame, servers: str) -> None:
    """Write unkeyed ``topic, value`` records to Kafka (batch)."""
    records.select("topic", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).save()
