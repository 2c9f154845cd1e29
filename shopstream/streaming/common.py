"""Shared pieces of the streaming jobs: file sources, idempotent batch writes, runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.fs import path_exists

DEFAULT_TRIGGER = {"processingTime": "3 seconds"}
DRAIN = {"availableNow": True}


def file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files landing in ``landing``, oldest first, ``files_per_batch`` per
    micro-batch."""
    return spark.readStream.schema(schema).format(fmt) \
        .option("maxFilesPerTrigger", files_per_batch).load(landing)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch_id=<n>`` (below ``partition_cols``),
    replacing only the partitions this batch writes."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols, "batch_id").format(fmt).save(root)


# State on local disk with small change logs in the checkpoint, so that a batch costs what it touches.
KEYED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for what is started inside: a streaming query keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def append(stream: DataFrame, path: str, partition_cols: Sequence[str], checkpoint: str,
           trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder.  The folder's own log names the files of finished
    micro-batches, so readers see each row once, also after a batch was cut short and done again."""
    return stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .partitionBy(*partition_cols).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that finished micro-batches have appended; none before the first."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def preview(stream: DataFrame, name: str | None = None, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Show a small stream without files: in the temporary view ``name``, or on the console without one."""
    writer = stream.writeStream.outputMode(mode)
    writer = writer.format("memory").queryName(name) if name else writer.format("console").option("truncate", False)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger and surface failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
