"""Mix corpus sources to target weights that change over the training run.

Every source has a weight and a schedule, a curve of its relative weight over training time
0..1.  The weights fix how many words each source contributes in total (its target); the
schedule fixes when.  A source's documents, in a seeded random order and read again from
the start when the target exceeds the source, form a stream of words; the point of the
stream a document lies at is the word demand to invert: its training position is the time
at which the integral of the schedule reaches that demand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus

# Relative weight at equally spaced times of the run, joined by straight lines.
RISING, LEVEL, FALLING = (0.5, 0.8, 1.7), (1.0, 1.0), (1.5, 1.0, 0.5)
ROWS_PER_BLOCK = 1_000


def time_of_share(share: Column, curve: Sequence[float]) -> Column:
    """The time at which ``share`` (0..1) of the area under ``curve`` lies behind."""
    step = 1.0 / (len(curve) - 1)
    area = sum((a + b) / 2 * step for a, b in zip(curve, curve[1:]))
    found, done = F.lit(1.0), 1.0
    for i in reversed(range(len(curve) - 1)):
        start, end = curve[i] / area, curve[i + 1] / area
        done -= (start + end) / 2 * step
        past = F.greatest(share - F.lit(done), F.lit(0.0))
        # The area past a segment's start is a quadratic in time; this root is stable for any slope.
        root = 2 * past / (start + F.sqrt(F.greatest(start ** 2 + 2 * (end - start) / step * past, F.lit(0.0))))
        time = F.when(past <= 0, F.lit(i * step)).otherwise(F.least(i * step + root, F.lit((i + 1) * step)))
        found = time if i == len(curve) - 2 else F.when(share < done_next, time).otherwise(found)
        done_next = done
    return found


def source_targets(sized: DataFrame, weights: Sequence[float], budget: float, max_repeats: int) -> DataFrame:
    """One row per source: ``source, source_size, slot, target``.

    Sources in code-point order, null last, take the ``weights`` in turn (``slot``) and share
    ``budget`` times all words.  No target exceeds ``max_repeats`` times its source; what is
    over goes to the other sources by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source reaches these windows, whatever the number of documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("slot") + 1)
    shares = (sizes.withColumn("slot", ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
              .withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources fill up in order of full_at; the level is set by the first that doesn't.
    level = ((F.sum("source_size").over(everything) * F.lit(float(budget))
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    levels = shares.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(reached * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", "slot", target.alias("target"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (5.0, 2.0, 1.0),
                schedules: Sequence[Sequence[float]] = (RISING, LEVEL, FALLING),
                budget: float = 1.5, max_repeats: int = 2, seed: int = 17,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Decide for every row of ``docs`` how often and when training reads it.

    Returns ``row`` (the input row, or its columns named in ``keep``), ``size, source_size, target, taken, positions``:
    ``positions`` holds one training time for each reading, so it is empty for documents
    that are not taken.  Only whole documents are taken, up to half a document from the target.

    Null or empty texts have size 0 and are read with the words around them; a null source is a
    source of its own.  Repeated rows count separately.  An empty table gives no rows.
    """
    if len(weights) != len(schedules):
        raise ValueError("weights and schedules must be of one length")
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(corpus.WORD_PATTERN)), F.lit(0)).cast("long")
    rows = corpus.packed(docs, docs["source"].alias("source"), size.alias("size"),
                         F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("order"), keep=keep)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sizes = session.materialize(sizes)
    n_rows = sizes.agg(F.sum("n")).first()[0] or 0
    targets = corpus.broadcast_if_small(session.materialize(source_targets(sizes, weights, budget, max_repeats)))

    # Running totals of a source: within blocks of its random order, then over the block totals,
    # so that no task sorts a whole source.
    bits = max(1, math.ceil(math.log2(max(2, n_rows / ROWS_PER_BLOCK))))
    rows = rows.withColumn("block", F.shiftright("order", 64 - bits))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("of"), F.col("block").alias("at"),
                           F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source", "block").orderBy("order", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("within", F.sum("size").over(inside) - F.col("size"))
    rows = rows.join(blocks, rows["source"].eqNullSafe(blocks["of"]) & (rows["block"] == blocks["at"]))
    targets = targets.withColumnRenamed("source", "of")
    rows = rows.drop("of", "at").join(targets, rows["source"].eqNullSafe(targets["of"]))

    middle = F.col("before") + F.col("within") + F.col("size") / 2
    readings = F.array(*[middle + F.col("source_size") * i for i in range(max_repeats)])
    readings = F.filter(readings, lambda at: (at <= F.col("target")) & (F.col("target") > 0))

    def position(at: Column) -> Column:
        share = at / F.col("target")
        found = time_of_share(share, schedules[-1])
        for slot, curve in enumerate(schedules[:-1]):
            found = F.when(F.col("slot") == slot, time_of_share(share, curve)).otherwise(found)
        return found

    return (rows.withColumn("readings", readings)
            .select(corpus.ROW, "size", "source_size", "target",
                    (F.size("readings") * F.col("size")).cast("long").alias("taken"),
                    F.transform("readings", position).alias("positions")))


def training_stream(docs: DataFrame, *, position_column: str | None = None, **options) -> DataFrame:
    """The rows of ``docs`` as training reads them: repeated or left out, sorted by position.

    Other options and rules are those of ``mix_sources``; the columns are those of ``docs``, and the
    position if ``position_column`` names one for it (in place of a column of that name in ``docs``).
    """
    mixed = mix_sources(docs, keep=[c for c in docs.columns if c != position_column], **options)
    read = mixed.select(corpus.ROW, F.explode("positions").alias("position"))
    return read.sort("position", F.col(f"{corpus.ROW}.doc_id")).select(
        f"{corpus.ROW}.*", *[F.col("position").alias(name) for name in [position_column] if name])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the documents table, one row per document in the order training first reads them."""
    mixed = mix_sources(corpus.read_corpus(spark, tables_dir), keep=["doc_id"])
    first = F.get("positions", F.lit(0))
    return (mixed.select(F.col(f"{corpus.ROW}.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
                         "positions")
            .sort(first.asc_nulls_last(), "doc_id"))
