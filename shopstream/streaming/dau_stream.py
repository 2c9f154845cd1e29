"""Streaming daily-active devices: each device's first launch per day, deduplicated
within and across micro-batches against a persistent seen set.

Which devices were already counted is kept as streaming state: one row per (log_date, mid),
held by an aggregation that runs in update mode.  Its least value orders launches by the time of
their micro-batch, then by the launch's own order.  So a key keeps the earliest launch of
the first batch that had it, and a later batch never replaces it, however late or early its
launches are.  The imported seen set is a second source, read whole in the first batch: its
members own their keys from the start.  A batch reads and writes only the keys it touches;
what earlier batches wrote is never read again.

The same aggregation passes on what else a batch holds, in groups that leave the state with
the next batch: its invalid launches, for the quarantine, and the number of launches parsed.

Every write replaces only batch ``n``'s partitions, so a batch that is replayed after a
failure or restart produces the same files again.

``start_literal_stream`` is the older in-batch form kept for comparison: it filters by
the set of one clock day, keeps the earliest launch per device regardless of date, and
records each device under its log date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import session
from shopstream.functions import timefn
from shopstream.operators import dedup, launches
from shopstream.sources import dautable, replay, seenset
from shopstream.sources.fs import path_exists
from shopstream.streaming import common

SEEN_STREAM_SCHEMA = "member string, set_key string, batch_id bigint"
TOTALS_SCHEMA = "log_date date, log_hour string, parsed bigint, unseen bigint, kept bigint, batch_id bigint"
IMPORTED_SCHEMA = "set_key string, member string"
IMPORT_BATCH = -1
FILES_PER_DAY = 8
# Launches compress well: tasks joined up to Spark's usual size would sort ever more of them as batches grow.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(replay.TASK_BYTES)}


class DauStreamLayout:
    """Folders of one DAU stream below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.dau = f"{self.root}/dau"
        self.seen = f"{self.root}/seen"
        self.totals = f"{self.root}/totals"
        self.imported = f"{self.root}/seen_imported"
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"


def import_seen_set(spark: SparkSession, seen_pairs: DataFrame, layout: DauStreamLayout) -> None:
    """Store the starting seen set (``set_key, member``) once, before the first batch.

    An import that was cut short is done again: only a finished one leaves its mark.
    """
    if path_exists(spark, layout.imported):
        return
    pairs = seen_pairs.select("set_key", "member").dropDuplicates(["set_key", "member"])
    common.write_batch(pairs.select("member", "set_key"), layout.seen, IMPORT_BATCH, ["set_key"])
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(layout.imported)


def _seen_before(spark: SparkSession, layout: DauStreamLayout, keys: list[str], batch_id: int) -> DataFrame:
    if not keys or not path_exists(spark, layout.seen):
        return spark.createDataFrame([], "set_key string, member string")
    stored = spark.read.schema(SEEN_STREAM_SCHEMA).parquet(layout.seen)
    return stored.where(F.col("set_key").isin(keys) & (F.col("batch_id") < F.lit(batch_id))) \
        .select("set_key", "member")


def _rows_by_key(records: DataFrame, tz: str) -> DataFrame:
    """What a stream of topic records adds: a row for each launch under its day and device, one under the
    batch's own key to count it, and a row for each invalid launch under a key of its own."""
    parsed = launches.classify_dated_launches(records, tz).withColumn("arrival", F.current_timestamp())
    reason, arrival = F.col("reason"), F.col("arrival")
    nothing = F.lit(None).cast("string")
    device = F.struct(F.lit(None).cast("timestamp").alias("batch"), "log_date", "mid")
    counter = F.struct(arrival.alias("batch"), F.lit(None).cast("date").alias("log_date"), nothing.alias("mid"))
    reject = F.struct(arrival.alias("batch"), F.lit(None).cast("date").alias("log_date"),
                      F.concat_ws(":", "bus_partition", "bus_offset").alias("mid"))
    keys = F.when(reason.isNull(), F.array(device, counter)) \
        .when(reason == "no_date", F.array(reject, counter)).otherwise(F.array(reject))
    payload = tuple(c for c in dedup.DAU_COLUMNS if c not in dedup.TIE_BREAK and c not in ("log_date", "mid", "ts"))
    return parsed.select(
        F.explode(keys).alias("key"), "arrival", F.lit(1).alias("launched"), dedup.launch_order(payload).alias("launch"),
        F.struct("bus_partition", "bus_offset", "value", "reason").alias("reject")) \
        .select("key.*", "arrival", "launched", "launch", F.when(F.col("key.batch").isNotNull() & F.col("key.mid").isNotNull(), F.col("reject")).alias("reject"))


def _seen_by_key(seen: DataFrame, like: DataFrame) -> DataFrame:
    """Members of the imported sets as rows that own their day and device: no launch comes before them."""
    day = F.try_to_date(F.substring("set_key", 5, 100), "yyyy-MM-dd")
    types = {f.name: f.dataType for f in like.schema}
    return seen.where(F.col("set_key") == dedup.seen_key(day)).select(
        F.lit(None).cast("timestamp").alias("batch"), day.alias("log_date"), F.col("member").alias("mid"),
        F.current_timestamp().alias("arrival"), F.lit(0).alias("launched"),
        *[F.lit(None).cast(types[c]).alias(c) for c in ("launch", "reject")])


def first_launches_of_batches(records: DataFrame, seen: DataFrame, tz: str = "UTC") -> DataFrame:
    """Streaming rows that are new in each micro-batch, to be written in update mode.

    ``batch`` is null for a first launch, with its ``log_date``, ``mid`` and ``launch``; ``launches`` says
    how many the batch had for that key.  Other rows hold a ``reject``, or the number of launches parsed.
    """
    rows = _rows_by_key(records, tz)
    rows = rows.unionByName(_seen_by_key(seen, rows)).withWatermark("batch", "0 seconds")
    first = F.min(F.struct("arrival", "launched", "launch"))
    return rows.groupBy("batch", "log_date", "mid").agg(
        first.alias("first"), F.max("arrival").alias("last"), F.sum("launched").alias("launches"), F.max("reject").alias("reject")) \
        .where((F.col("first.arrival") == F.col("last")) & (F.col("first.launched") == 1)) \
        .select("batch", "log_date", "mid", "first.launch", "launches", "reject")


def write_first_launches(new: DataFrame, batch_id: int, layout: DauStreamLayout) -> None:
    """Write one micro-batch of ``first_launches_of_batches``: DAU rows, rejects and totals."""
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_first, is_reject = F.col("batch").isNull(), F.col("reject").isNotNull()
        kept = new.where(is_first).select(
            "log_date", "mid", "launches", *[F.col(f"launch.{c}") for c in dedup.DAU_COLUMNS if c not in ("log_date", "mid")])
        # Else every task writes a file for every day.
        kept = kept.repartition("log_date", F.pmod(F.xxhash64("mid"), F.lit(FILES_PER_DAY)))
        common.write_batch(kept.select(*[c for c in dedup.DAU_COLUMNS if c != "log_date"], "log_date"),
                           layout.dau, batch_id, ["log_date"])
        common.write_batch(new.where(is_reject).select("reject.*"), layout.quarantine, batch_id)
        parsed = F.when(~is_first & ~is_reject, F.col("launches")).otherwise(0)
        totals = new.where(~is_reject).groupBy("log_date", F.col("launch.log_hour").alias("log_hour"), is_first.alias("is_first")).agg(
            F.sum(parsed).alias("parsed"), F.sum(F.when(is_first, F.col("launches")).otherwise(0)).alias("unseen"),
            F.count_if(is_first).alias("kept"))
        common.write_batch(totals.drop("is_first").repartition(1), layout.totals, batch_id)
    finally:
        new.unpersist()


def start_first_launch_stream(spark: SparkSession, records: DataFrame, seen_pairs: DataFrame, root: str,
                              trigger: dict | None = None, tz: str = "UTC") -> StreamingQuery:
    """Start the streaming DAU build over a stream of topic records.

    ``seen_pairs`` (``set_key, member``) is stored once, before the first batch.
    """
    session.configure(spark)
    layout = DauStreamLayout(root)
    if not path_exists(spark, f"{layout.imported}/_SUCCESS"):
        seen_pairs.select("set_key", "member").write.mode("overwrite").parquet(layout.imported)
    seen = spark.readStream.schema(IMPORTED_SCHEMA).parquet(layout.imported)
    with common.settings(spark, common.KEYED_STATE_SETTINGS):
        return common.start(first_launches_of_batches(records, seen, tz),
                            lambda new, batch_id: write_first_launches(new, batch_id, layout), layout.checkpoint, trigger, "update")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``; none before the first batch has written any."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_stream_dau(spark: SparkSession, root: str) -> DataFrame:
    path = DauStreamLayout(root).dau
    return dautable.read_dau_runs(spark, path) if path_exists(spark, path) \
        else spark.createDataFrame([], dautable.DAU_TABLE_SCHEMA).select(*dedup.DAU_COLUMNS)


def compact_stream(spark: SparkSession, root: str, before: _dt.date) -> int:
    """Merge the small files that micro-batches have left for days before ``before``, while the stream runs.

    Only batches that have written their totals, and so all their rows, are touched.
    """
    layout = DauStreamLayout(root)
    finished = _stored(spark, layout.totals, TOTALS_SCHEMA).agg(F.max("batch_id")).first()[0]
    return 0 if finished is None else dautable.compact_dau_runs(spark, layout.dau, before, finished)


def read_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, parsed, unseen, kept``: what each micro-batch did."""
    totals = _stored(spark, DauStreamLayout(root).totals, TOTALS_SCHEMA)
    return totals.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in ("parsed", "unseen", "kept")])


def read_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals ``log_date, log_hour, dau``: what the batches so far have added."""
    totals = _stored(spark, DauStreamLayout(root).totals, TOTALS_SCHEMA).where("log_date IS NOT NULL")
    return totals.groupBy("log_date", "log_hour").agg(F.sum("kept").alias("dau"))


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_hourly_totals(spark, root).groupBy("log_date").agg(F.sum("dau").alias("dau"))


def read_seen(spark: SparkSession, root: str) -> DataFrame:
    """The seen set ``set_key, member``: the imported pairs and every first launch since."""
    imported = _stored(spark, DauStreamLayout(root).imported, IMPORTED_SCHEMA).select("set_key", "member")
    return imported.unionByName(seenset.first_launch_pairs(read_stream_dau(spark, root))).distinct()


def literal_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: DauStreamLayout,
                  clock: str = "bus_ts") -> None:
    """The in-batch dedup as first designed: the clock day's set, then earliest per
    device ignoring dates, then each device recorded under its log date.

    ``clock`` ``bus_ts`` takes the clock day as the UTC date of the batch's latest bus
    time, so a replay sees the days the live run saw; ``now`` uses the current date.
    """
    valid = launches.dated_only(launches.valid_launches(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if clock == "now":
            as_of = _dt.datetime.now(_dt.timezone.utc).date()
        else:
            as_of = valid.agg(timefn.log_date(F.unix_millis(F.max("bus_ts")))).first()[0]
        if as_of is None:
            return
        key = f"dau:{as_of.isoformat()}"
        seen = _seen_before(spark, layout, [key], batch_id)
        kept = dedup.earliest_per_device(dedup.unseen_by_snapshot_date(valid, seen, as_of.isoformat()))
        common.write_batch(kept.select(*[c for c in dedup.DAU_COLUMNS if c != "log_date"], "log_date"),
                           layout.dau, batch_id, ["log_date"])
    finally:
        valid.unpersist()
    written = spark.read.schema(dautable.DAU_STREAM_TABLE_SCHEMA).parquet(layout.dau) \
        .where(F.col("batch_id") == F.lit(batch_id)) if path_exists(spark, layout.dau) else None
    if written is not None:
        common.write_batch(seenset.first_launch_pairs(written).select("member", "set_key"),
                           layout.seen, batch_id, ["set_key"])


def start_literal_stream(spark: SparkSession, records: DataFrame, seen_pairs: DataFrame, root: str,
                         trigger: dict | None = None, clock: str = "bus_ts") -> StreamingQuery:
    session.configure(spark)
    layout = DauStreamLayout(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        literal_batch(spark, batch, batch_id, layout, clock)

    with common.settings(spark, SMALL_TASKS):
        import_seen_set(spark, seen_pairs, layout)
        return common.start(records, handle, layout.checkpoint, trigger)
