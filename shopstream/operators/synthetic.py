"""Seeded synthetic app logs at any scale.

Each run asks for ``startup_num`` launches between two dates.  A launch has uniform
device and user ids and weighted dimensions; it is followed by a geometric number of
events.  Every random value is a hash of (run's random key, a salt naming the draw, the
row's ids), so a run gives identical rows at any partitioning and after any retry.

Weighted choices read the option-weight table through one scalar subquery: each group is an
array of its options with running totals of their weights, inlined into the plan.  A draw is a
uniform number below the group's total; the first option whose running total exceeds it is
taken - exact weight / total probabilities, no join and no shuffle.

Row generation fans out in two steps: runs are cut into chunks of ``CHUNK_ROWS`` ids,
the chunks are spread over the cluster, and each task expands its own chunks.  Running
totals (positions of logs within a run, the timeline) are blocked prefix sums: a
per-block total, an offset per block, and a running sum within each block, so no task
ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions import draws, timefn

CHUNK_ROWS = 50_000
BLOCK_ROWS = 65_536
MID_RANGE = (1, 100)
UID_RANGE = (1, 100)
PAGE_RANGE = (1, 50)
ITEM_RANGE = (0, 49)
IOS = "ios"
IOS_CHANNEL = "appstore"
QUIT_GROUP = "quit"
QUIT_OPTION = "true"

SLOTS = "_slots"
QUIT_SHARE = "_quit_share"


def option_table(weights: DataFrame) -> Column:
    """Scalar subquery: ``struct<slots: map<group, array<struct<option, upto>>>, quit: double>``.

    ``slots[g]`` lists the options of group ``g`` in order, each with the sum of the weights up to
    and including its own; ``quit`` is the weight share of ``true`` in the quit group (0 when absent).
    """
    w = weights.groupBy("group_name", "option_value").agg(F.max("weight").cast("bigint").alias("weight"))
    per_group = w.groupBy("group_name").agg(
        F.sum("weight").alias("total"),
        F.array_sort(F.collect_list(F.struct("option_value", "weight"))).alias("options"),
        F.max(F.when(F.col("option_value") == F.lit(QUIT_OPTION), F.col("weight"))).alias("quit_weight"))
    upto = F.transform("options", lambda o, i: F.struct(
        o["option_value"].alias("option"),
        F.aggregate(F.slice("options", 1, i + 1), F.lit(0).cast("bigint"), lambda total, x: total + x["weight"]).alias("upto")))
    table = per_group.agg(F.struct(
        F.map_from_entries(F.collect_list(F.struct("group_name", upto.alias("slots")))).alias("slots"),
        F.coalesce(F.max(F.when(F.col("group_name") == F.lit(QUIT_GROUP), F.col("quit_weight") / F.col("total"))),
                   F.lit(0.0)).alias("quit")).alias("t"))
    return table.scalar()


def with_options(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach the option table's slot map and quit share as columns (evaluated once)."""
    t = option_table(weights)
    return df.withColumn(SLOTS, t["slots"]).withColumn(QUIT_SHARE, t["quit"])


def drop_options(df: DataFrame) -> DataFrame:
    return df.drop(SLOTS, QUIT_SHARE)


def _pick(slots: Column, seed: Column, salt: str, *ids: Column) -> Column:
    total = F.try_element_at(slots, F.lit(-1))["upto"]
    drawn = draws.uniform_int(seed, salt, F.lit(0), total - F.lit(1), *ids)
    return F.get(F.filter(slots, lambda s: s["upto"] > drawn), F.lit(0))["option"]


def weighted(group: str, seed: Column, *ids: Column) -> Column:
    """A draw from ``group`` (options attached by ``with_options``), with probability
    weight / total weight."""
    return _pick(F.try_element_at(F.col(SLOTS), F.lit(group)), seed, group, *ids)


def expand_ids(spark: SparkSession, runs: DataFrame, count_col: str, id_col: str = "seq") -> DataFrame:
    """Each ``runs`` row repeated ``count_col`` times with ``id_col`` = 0..count-1.

    Chunks of ``CHUNK_ROWS`` ids are listed first and dealt round-robin over the cluster's
    task slots with an explicit partition count (so adaptive execution keeps them apart);
    each task then expands its own chunks.  Draws depend only on ids, so the split does
    not change any value.
    """
    n = F.col(count_col)
    chunks = runs.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.ceil(n / F.lit(CHUNK_ROWS)) - 1, F.lit(-1)).cast("bigint"))))
    chunks = chunks.where(n > 0)
    parallelism = max(spark.sparkContext.defaultParallelism, 1)
    spread = chunks.repartition(parallelism)
    lo = F.col("_chunk") * F.lit(CHUNK_ROWS)
    hi = F.least(lo + F.lit(CHUNK_ROWS), n) - F.lit(1)
    return spread.withColumn(id_col, F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint")))).drop("_chunk")


def blocked_running_sum(df: DataFrame, key: str, order: str, value: str, out: str,
                        total_out: str | None = None, block: int = BLOCK_ROWS) -> DataFrame:
    """``out`` = inclusive running sum of ``value`` per ``key`` in ``order`` (an integer
    position 0..n-1), and optionally ``total_out`` = the key's grand total.

    Block totals and their offsets form a small table (one row per block); the running
    sum within a block is a window over at most ``block`` rows.  The offsets are joined
    back with a shuffle-hash join on (key, block): the big side is already partitioned
    that way by the window, so it is not shuffled again, and Spark's size estimate for
    generated rows (which undercounts exploded rows) can never make it broadcast them.
    """
    blk = (F.col(order) / F.lit(block)).cast("bigint")
    df = df.withColumn("_blk", blk)
    totals = df.groupBy(key, "_blk").agg(F.sum(value).alias("_btotal"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    cols = [key, "_blk", F.coalesce(F.sum("_btotal").over(before), F.lit(0)).alias("_boff")]
    if total_out:
        cols.append(F.sum("_btotal").over(Window.partitionBy(key)).alias(total_out))
    offsets = totals.select(*cols)
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn("_within", F.sum(value).over(within))
    return summed.join(offsets.hint("shuffle_hash"), [key, "_blk"]) \
        .withColumn(out, F.col("_boff") + F.col("_within")).drop("_blk", "_boff", "_within")


def _seed() -> Column:
    return F.col("random_key")


def generate_startup_logs(spark: SparkSession, runs: DataFrame, weights: DataFrame) -> DataFrame:
    """``run_id, seq, type, mid, uid, appid, area, os, ch, vs`` for every requested launch."""
    ids = (F.col("run_id"), F.col("seq"))
    base = with_options(expand_ids(spark, runs, "startup_num"), weights)
    s = _seed()
    os_ = weighted("os", s, *ids)
    return base.select(
        "run_id", "seq", "random_key", "app_id", "start_date", "end_date",
        F.lit("startup").alias("type"),
        F.concat(F.lit("mid_"), draws.uniform_int(s, "mid", *MID_RANGE, *ids).cast("string")).alias("mid"),
        draws.uniform_int(s, "uid", *UID_RANGE, *ids).cast("string").alias("uid"),
        F.col("app_id").alias("appid"),
        weighted("area", s, *ids).alias("area"),
        os_.alias("os"),
        F.when(os_ == F.lit(IOS), F.lit(IOS_CHANNEL)).otherwise(weighted("ch", s, *ids)).alias("ch"),
        weighted("vs", s, *ids).alias("vs"),
    )


LAUNCH_COLUMNS = ("run_id", "seq", "type", "mid", "uid", "appid", "area", "os", "ch", "vs")
EVENT_COLUMNS = ("type", "mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid", "itemid")


def event_fields(seed: Column, *ids: Column) -> list[Column]:
    """Event columns for a launch's event identified by ``ids``: inherits mid, uid, os,
    appid and area from the launch columns in scope; needs the ``evid`` bands attached."""
    return [
        F.lit("event").alias("type"), F.col("mid"), F.col("uid"), F.col("os"), F.col("appid"), F.col("area"),
        weighted("evid", seed, *ids).alias("evid"),
        draws.uniform_int(seed, "pgid", *PAGE_RANGE, *ids).cast("int").alias("pgid"),
        draws.uniform_int(seed, "npgid", *PAGE_RANGE, *ids).cast("int").alias("npgid"),
        draws.uniform_int(seed, "itemid", *ITEM_RANGE, *ids).cast("int").alias("itemid"),
    ]


def project_event_logs(launches: DataFrame, weights: DataFrame) -> DataFrame:
    """One event per launch, inheriting device, user, system and area; channel and
    version are dropped."""
    with_evid = with_options(launches, weights)
    return with_evid.select("run_id", "seq", *event_fields(_seed(), F.col("run_id"), F.col("seq"), F.lit(-1)))


def with_event_counts(launches: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds ``n_events``: events before the quit draw, P(k) = q (1 - q)^k, q the quit
    share (options attached by ``with_options`` if present, else looked up)."""
    if QUIT_SHARE not in launches.columns:
        launches = with_options(launches, weights)
    q = F.col(QUIT_SHARE)
    return launches.withColumn("n_events", draws.geometric_count(_seed(), QUIT_GROUP, q, F.col("run_id"), F.col("seq")))


def generate_session_events(launches: DataFrame, weights: DataFrame) -> DataFrame:
    """``run_id, launch_seq, event_seq`` and event columns for every launch's events."""
    counted = with_event_counts(launches, weights)
    exploded = counted.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("n_events"))).alias("event_seq", "_z"))
    ids = (F.col("run_id"), F.col("seq"), F.col("event_seq"))
    return exploded.select(F.col("run_id"), F.col("seq").alias("launch_seq"), F.col("event_seq").cast("int"),
                           *event_fields(_seed(), *ids))


def timeline_step_bound(start_ms: Column, end_ms: Column, n: Column) -> Column:
    """The mean step a = floor((end - start) / n); steps are uniform in [0, 2a)."""
    return F.floor((end_ms - start_ms) / n).cast("bigint")


def add_timeline(logs: DataFrame, n_col: str, seq_col: str = "seq") -> DataFrame:
    """``ts`` = start + running sum of steps s(seq), s uniform in [0, 2a); non-decreasing
    in ``seq``.  ``logs`` carries run_id, random_key, start_date, end_date and ``n_col``."""
    start = timefn.day_start_millis(F.to_date(F.col("start_date")))
    end = timefn.day_start_millis(F.to_date(F.col("end_date")))
    a = timeline_step_bound(start, end, F.col(n_col))
    step = F.when(a > 0, draws.uniform_int(_seed(), "step", F.lit(0), a * 2 - 1, F.col("run_id"), F.col(seq_col))) \
        .otherwise(F.lit(0)).cast("bigint")
    stepped = logs.withColumn("_step", step).withColumn("_start", start)
    summed = blocked_running_sum(stepped, "run_id", seq_col, "_step", "_elapsed")
    return summed.withColumn("ts", F.col("_start") + F.col("_elapsed")).drop("_step", "_start", "_elapsed")


def generate_timeline(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """``run_id, seq, ts`` for seq 0..startup_num-1 of each run."""
    base = expand_ids(spark, runs, "startup_num")
    return add_timeline(base, "startup_num").select("run_id", "seq", "ts")


def mock_logs(spark: SparkSession, runs: DataFrame, weights: DataFrame) -> DataFrame:
    """``run_id, seq, value``: each run's launch logs, each followed by its events, in
    session order, with the run's timeline as ``ts``."""
    launches = with_event_counts(generate_startup_logs(spark, runs, weights), weights)
    launches = drop_options(launches).withColumn("_span", F.col("n_events") + F.lit(1))
    placed = blocked_running_sum(launches, "run_id", "seq", "_span", "_end", total_out="n_logs")
    placed = with_options(placed.withColumn("launch_pos", F.col("_end") - F.col("_span")), weights)

    s = _seed()
    common = ("run_id", "random_key", "start_date", "end_date", "n_logs")
    launch_struct = F.struct(*[F.col(c) for c in ("type", "mid", "uid", "appid", "area", "os", "ch", "vs")])
    launch_rows = placed.select(*common, F.col("launch_pos").alias("pos"), launch_struct.alias("_launch"))
    exploded = placed.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("n_events"))).alias("event_seq", "_z"))
    ids = (F.col("run_id"), F.col("seq"), F.col("event_seq"))
    event_rows = exploded.select(*common, (F.col("launch_pos") + F.lit(1) + F.col("event_seq")).alias("pos"),
                                 F.struct(*event_fields(s, *ids)).alias("_event"))
    logs = launch_rows.unionByName(event_rows, allowMissingColumns=True)
    timed = add_timeline(logs, "n_logs", "pos")
    value = F.when(F.col("_launch").isNotNull(), F.to_json(F.struct("_launch.*", "ts"))) \
        .otherwise(F.to_json(F.struct("_event.*", "ts")))
    return timed.select("run_id", F.col("pos").alias("seq"), value.alias("value"))


def assign_weighted_category(spark: SparkSession, weights: DataFrame, draws_per_group: int = 1_000_000,
                             seed: int = 42) -> DataFrame:
    """``group_name, option_value, share``: ``draws_per_group`` independent draws per
    group, each a function of (seed, group, draw number); share = draws / n."""
    options = weights.select("group_name", "option_value").distinct()
    groups = options.select("group_name").distinct()
    n_groups = groups.count()
    names = groups.agg(F.array_sort(F.collect_list("group_name")).alias("g")).scalar()
    ids = spark.range(0, draws_per_group * n_groups)
    g_idx = F.pmod(F.col("id"), F.lit(n_groups))
    drawn = ids.select(F.element_at(names, (g_idx + 1).cast("int")).alias("group_name"),
                       ((F.col("id") - g_idx) / F.lit(n_groups)).cast("bigint").alias("draw"))
    drawn = with_options(drawn, weights)
    slots = F.try_element_at(F.col(SLOTS), F.col("group_name"))
    option = _pick(slots, F.lit(seed), "", F.col("group_name"), F.col("draw"))
    picked = drawn.select("group_name", option.alias("option_value"))
    counts = picked.groupBy("group_name", "option_value").agg(F.count(F.lit(1)).alias("n"))
    return options.join(counts, ["group_name", "option_value"], "left") \
        .select("group_name", "option_value",
                (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(draws_per_group))).alias("share"))
