"""Pack tokenized documents into as few training sequences as possible.

How many pieces of each length there are is all that matters for the packing, and that
histogram has at most one entry for each length up to the sequence length.  So the plan is made
from the histogram: a linear program over sequence configurations (which lengths share a
sequence), solved by multiplicative weights.  Each step prices the lengths by how far they lag
behind and asks a knapsack for the most valuable configuration.  The fractions are rounded down
and what is left is placed by best fit.  Spark then numbers the pieces of each length and looks
their places up in the plan.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus
from shopstream.llm.encoding import ID_TYPE, worker_encoder

PIECES_PER_BLOCK = 50_000
PLAN_SCHEMA = ("of_length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, copies bigint, "
               "first_offset bigint")


def token_pieces(docs: DataFrame, *, tokenizer_file: str, end_id: int, sequence_length: int,
                 order: str | None = None) -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut what is longer than a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32``, a row per piece, and as ``place`` the number in
    the column ``order`` if one is named.  A null or empty text is its end id alone.
    """
    end = np.array([end_id], ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids, place in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"]), batch["place"].to_pylist()):
                ids += end
                for piece, at in enumerate(range(0, len(ids), sequence_length * width)):
                    part = ids[at:at + sequence_length * width]
                    rows.append((doc_id, piece, at // width, len(part) // width, zlib.crc32(part), place))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "place"])
        corpus.give_back_memory()

    place = (docs[order] if order else F.lit(None)).cast("double").alias("place")
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"), place)
    pieces = texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, place double")
    return pieces if order else pieces.drop("place")


def _best_configuration(value: np.ndarray) -> np.ndarray:
    """How often each size 1..n fits into a knapsack of capacity n for the highest total value."""
    n = len(value)
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        totals = value[:room] + best[room - 1::-1]
        size = int(totals.argmax())
        if totals[size] > best[room - 1]:
            best[room], last[room] = totals[size], size + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(n, np.int64), n
    while room:
        if last[room]:
            counts[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return counts


def configurations(needed: np.ndarray, *, rate: float = 0.3, steps: int = 3_000) -> list[tuple[np.ndarray, float]]:
    """Solve the configuration linear program by multiplicative weights.

    ``needed[s - 1]`` pieces have size ``s``; a configuration's sizes add up to ``len(needed)`` at
    most.  Returns configurations and how often to use each, so that sizes are covered about
    once.  More ``steps`` bring the solution closer to the optimum.
    """
    present = needed > 0
    weight, covered = present.astype(float), np.zeros(len(needed))
    used: dict[bytes, float] = defaultdict(float)
    for _ in range(steps if present.any() else 0):
        counts = _best_configuration(np.where(present, weight / np.maximum(needed, 1), 0.0))
        inside = counts > 0
        times = float((needed[inside] / counts[inside]).min())
        gain = counts[inside] * times / needed[inside]
        covered[inside] += gain
        weight[inside] *= (1 - rate) ** gain
        weight /= weight.max()
        used[counts.tobytes()] += times
    level = float(np.average(covered[present], weights=needed[present])) if present.any() else 1.0
    return [(np.frombuffer(k, np.int64), times / level) for k, times in used.items()]


class _Runs:
    """Sequences in runs that are filled alike: ``lengths`` in each, and how many there are."""

    def __init__(self, sequence_length: int):
        self.by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        self.open = np.zeros(sequence_length + 1, np.int64)
        self.capacity = sequence_length

    def add(self, lengths: tuple[int, ...], times: int) -> None:
        gap = self.capacity - sum(lengths)
        self.by_gap[gap].append((lengths, times))
        self.open[gap] += 1

    def fill(self, length: int, pieces: int) -> None:
        """Best fit: each piece goes where the least room stays free, or into a new sequence."""
        while pieces:
            fitting = np.flatnonzero(self.open[length:])
            if not len(fitting):
                each = min(self.capacity // length, pieces)
                self.add((length,) * each, pieces // each)
                pieces %= each
                continue
            gap = int(fitting[0]) + length
            lengths, times = self.by_gap[gap].pop()
            self.open[gap] -= 1
            taken = min(times, pieces)
            if taken < times:
                self.add(lengths, times - taken)
            self.add((*lengths, length), taken)
            pieces -= taken


def packing_plan(histogram: dict[int, int], sequence_length: int, *, unit: int = 16) -> list[tuple[int, ...]]:
    """Places for all pieces: rows of ``PLAN_SCHEMA``.

    The pieces of ``of_length`` with ranks from ``from_rank`` up to ``to_rank`` (from 0) lie in
    sequences from ``first_sequence`` on, ``copies`` in each, the first of them at
    ``first_offset``.  The linear program sees lengths rounded up to ``unit``; the rest is exact.
    """
    left = dict(histogram)
    sizes = np.zeros(math.ceil(sequence_length / unit), np.int64)
    for length, pieces in left.items():
        sizes[math.ceil(length / unit) - 1] += pieces
    of_size = defaultdict(list)
    for length in sorted(left):
        of_size[math.ceil(length / unit) - 1].append(length)

    runs = _Runs(sequence_length)
    for counts, times in sorted(configurations(sizes), key=lambda c: (-c[1], c[0].tobytes())):
        todo = int(times)
        while todo > 0:
            chosen: list[int] = []
            for size in np.flatnonzero(counts):
                wanted = int(counts[size])
                for length in reversed(of_size[int(size)]):
                    here = min(wanted, left[length])
                    chosen += [length] * here
                    wanted -= here
                    if not wanted:
                        break
                if wanted:
                    todo = 0
            if not todo or not chosen or sum(chosen) > sequence_length:
                break
            each = {length: chosen.count(length) for length in set(chosen)}
            now = min(todo, *(left[length] // n for length, n in each.items()))
            for length, n in each.items():
                left[length] -= n * now
            runs.add(tuple(chosen), now)
            todo -= now
    for length in sorted(left, reverse=True):
        runs.fill(length, left[length])

    plan, sequence, ranks = [], 0, defaultdict(int)
    for gap in sorted(runs.by_gap):
        for lengths, times in runs.by_gap[gap]:
            offset = 0
            for length in sorted(set(lengths), reverse=True):
                copies = lengths.count(length)
                plan.append((length, ranks[length], ranks[length] + copies * times, sequence, copies, offset))
                ranks[length] += copies * times
                offset += copies * length
            sequence += times
    return plan


def _ranked(rows: DataFrame, total: int, order: list[str], of: list[str]) -> DataFrame:
    """Add ``rank``, from 0, by ``order`` among the rows with equal ``of``; no task sorts more than a range of all rows."""
    blocks = max(1, math.ceil(total / PIECES_PER_BLOCK))
    rows = session.materialize(rows.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id()))
    counts = rows.groupBy(*of, "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*of).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*of, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*of, "block").orderBy(*order)
    return (rows.withColumn("within", F.row_number().over(inside) - 1).join(counts, [*of, "block"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("block", "before", "within"))


def pack_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``sequence_length`` tokens.

    Sequences are filled without gaps from offset 0.  Repeated rows are packed separately.  If pieces have
    a ``place``, those of one length are taken in its order, and sequences are numbered by the mean
    place of their pieces; there are as many sequences as without.
    """
    in_order = "place" in pieces.columns
    pieces = session.materialize(pieces)
    # At most one row per length, whatever the size of the corpus.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spark = pieces.sparkSession
    plan = F.broadcast(spark.createDataFrame(packing_plan(histogram, sequence_length), PLAN_SCHEMA))

    # Ranks within a length: within blocks, then over the blocks' counts, as one length may be most.
    total, key = sum(histogram.values()), ["doc_id", "piece", "ids_crc32"]
    if not in_order:
        pieces = pieces.withColumn("place", F.xxhash64(*key))
    ranked = _ranked(pieces, total, ["place", *key], ["length"])
    placed = ranked.join(plan, (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank")))
    place = F.col("rank") - F.col("from_rank")
    placed = placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place",
        (F.col("first_sequence") + F.floor(place / F.col("copies"))).cast("bigint").alias("sequence_id"),
        (F.col("first_offset") + F.pmod(place, F.col("copies")) * F.col("length")).cast("bigint").alias("offset"))
    if in_order:
        placed = session.materialize(placed)
        means = placed.groupBy("sequence_id").agg(F.avg("place").alias("mean"))
        numbers = _ranked(means, total, ["mean", "sequence_id"], []).select("sequence_id", "rank")
        placed = placed.join(numbers, "sequence_id").withColumn("sequence_id", F.col("rank").cast("bigint"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack(docs: DataFrame, *, tokenizer_file: str, end_id: int = 1, sequence_length: int = 4096,
         order: str | None = None) -> DataFrame:
    """Tokenize and pack whole documents: the columns of ``token_pieces`` and ``pack_pieces``.

    Null and empty texts take one token; repeated rows are packed separately; other columns of
    ``docs`` are ignored; an empty table gives no rows.  ``order`` names a column of numbers by which
    training should read the documents.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file=tokenizer_file, end_id=end_id,
                                    sequence_length=sequence_length, order=order), sequence_length)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in sequences of 4096 tokens, a row per piece."""
    return pack(corpus.read_corpus(spark, tables_dir), tokenizer_file=tokenizer_path())
