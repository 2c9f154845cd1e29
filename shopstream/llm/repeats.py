"""Remove long byte strings that occur more than once in a corpus, found by suffix sorting.

Suffixes that share a long prefix have to meet in one task.  Of every string of ``length`` bytes
the short run with the smallest hash is its anchor; equal strings have equal anchors, so the
suffixes are dealt out by anchor.  A stretch of neighbouring starts with one anchor is a segment.  Only
segments whose anchor occurs again are sorted, and equal ones once (with a second copy to meet), so
a passage in very many texts costs no more than one in two.

An anchor can stand in very many different segments, such as a short line with other text around it
each time.  The strings of such segments are told apart by digests of their own and counted one by one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shopstream import session
from shopstream.llm import corpus, hashing
from shopstream.llm.suffixes import common_prefixes, sort_suffixes

ANCHOR_BYTES = 32
_PLACE = np.uint64((1 << 24) - 1)
PIECE_BYTES = 1 << 20
SEGMENTS_PER_TASK = 8_000
RUNS = "anchor bigint, content bigint, `from` bigint, `to` bigint"
SPANS = ArrayType(StructType().add("start", LongType()).add("stop", LongType()))


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first start, last start, anchor hash and content hash of all segments of some texts."""
    width = length - ANCHOR_BYTES + 1
    sums = hashing.prefix_hashes(data)
    at = np.arange(max(0, len(data) - ANCHOR_BYTES + 1))
    runs = hashing.range_hashes(sums, at, at + ANCHOR_BYTES)
    # The smallest hash of each window, its place in the low bits; equal hashes: the first.
    least, span = (runs & ~_PLACE) | at.astype(np.uint64), 1
    while span * 2 <= width:
        least = np.minimum(least[:len(least) - span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:]) if len(data) >= length else least[:0]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][text[:len(least)]])
    anchors = (least[starts] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    begin, end = starts[first], starts[last]
    content = hashing.range_hashes(sums, begin, end + length)
    return text[begin], begin, end, runs[anchors[first]].view(np.int64), content.view(np.int64)


def _text_segments(docs: DataFrame, length: int) -> DataFrame:
    """``doc, first, last, anchor, content`` for all segments (``docs``: ``doc, text``)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.text_bytes(batch["text"])
            keys = batch["doc"].to_numpy()
            for first, last in hashing.slices(offsets, PIECE_BYTES):
                # A very long text in pieces that overlap, so that each start lies whole in one.
                for base in range(offsets[first], offsets[last], PIECE_BYTES if last == first + 1 else 1 << 62):
                    ends = np.minimum(offsets[first:last + 1], base + PIECE_BYTES + length - 1) if last == first + 1 \
                        else offsets[first:last + 1]
                    ends = np.maximum(ends, base)
                    text, begin, end, anchor, content = segments(data[base:ends[-1]], ends - base, length)
                    shift = base - offsets[first:last][text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[first:last][text]), pa.array(begin + shift), pa.array(end + shift),
                         pa.array(anchor), pa.array(content)], names=["doc", "first", "last", "anchor", "content"])

    return docs.mapInArrow(found, "doc bigint, first bigint, last bigint, anchor bigint, content bigint")


def _repeated_starts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Sort the suffixes of some segments; the runs of starts in each whose string occurs again."""
    rows = rows.drop_duplicates(["anchor", "content"])  # a repeated row's text was read more than once
    rows = rows.loc[rows.index.repeat(np.minimum(rows["copies"], 2))].reset_index(drop=True)
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    sizes = rows["bytes"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    wanted = np.zeros(len(data) + 1, np.int64)
    wanted[begins] += 1
    np.add.at(wanted, begins + sizes - length + 1, -1)
    wanted = np.cumsum(wanted)[:-1] > 0
    order = sort_suffixes(data, wanted, length)
    again = np.flatnonzero(common_prefixes(data, order, length) == length)
    repeated = np.zeros(len(data), bool)
    repeated[order[again]] = repeated[order[again + 1]] = True
    at = np.flatnonzero(repeated)
    row = np.searchsorted(begins, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    row = row[first]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[row], "content": rows["content"].to_numpy()[row],
                         "from": at[first] - begins[row], "to": at[last] - begins[row]}).drop_duplicates()


def _read_segments(texts: DataFrame, kinds: DataFrame, cut: Callable[[bytes, dict], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``cut`` makes of each text that holds the first of some kinds of segments, and of those segments."""
    wanted = kinds.groupBy("at.doc").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", F.col("at.first").alias("first"), F.col("at.last").alias("last"))).alias("segments"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, segments in zip(batch["text"], batch["segments"]):
                yield cut(text.as_py().encode(), segments.as_py())

    return texts.join(wanted, "doc").select("text", "segments").mapInArrow(read, schema)


def _sorted_runs(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """``anchor, content, from, to``: runs of repeated starts, found by sorting the suffixes of all segments of an anchor."""
    def cut(data: bytes, segments: list[dict]) -> pa.RecordBatch:
        columns = {c: pa.array([s[c] for s in segments], pa.int64()) for c in ("anchor", "content", "copies")}
        found = pa.array([data[s["first"]:s["last"] + length] for s in segments], pa.binary())
        return pa.RecordBatch.from_arrays([*columns.values(), found], names=[*columns, "bytes"])

    tasks = max(1, math.ceil(kinds.count() / SEGMENTS_PER_TASK))
    rows = _read_segments(texts, kinds, cut, "anchor bigint, content bigint, copies bigint, bytes binary")
    return (rows.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
            .applyInPandas(lambda rows: _repeated_starts(rows, length), RUNS))


def _counted_runs(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many segments: every string is met by its digest only."""
    def cut(data: bytes, segments: list[dict]) -> pa.RecordBatch:
        sizes = [s["last"] - s["first"] + 1 for s in segments]
        columns = {c: pa.array(np.repeat(np.array([s[c] for s in segments], np.int64), sizes)) for c in ("anchor", "content", "copies")}
        at = pa.array(np.concatenate([np.arange(n) for n in sizes]))
        digests = pa.array([hashlib.blake2b(data[start:start + length], digest_size=16).digest()
                            for s in segments for start in range(s["first"], s["last"] + 1)], pa.binary())
        return pa.RecordBatch.from_arrays([*columns.values(), at, digests], names=[*columns, "at", "digest"])

    # Not materialized: the texts are shuffled once for this and for the segments that are sorted.
    strings = _read_segments(texts, kinds, cut, "anchor bigint, content bigint, copies bigint, at bigint, digest binary")
    # Two places differ in their segment or in their place there; a repeated row's text was read more than once.
    same = Window.partitionBy("digest")
    again = ((F.max("copies").over(same) > 1) | (F.min("content").over(same) != F.max("content").over(same))
             | (F.min("at").over(same) != F.max("at").over(same)))
    # The starts of a segment are less than ``length`` apart, so that what its repeated strings cover has no gap.
    return (strings.withColumn("again", again).where("again").groupBy("anchor", "content")
            .agg(F.min("at").alias("from"), F.max("at").alias("to")))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` (``row``) with ``spans``: the bytes covered by repeated strings.

    A string of ``length`` bytes repeats if it starts at another place too, in the same or another
    row; spans are ascending, apart, and count UTF-8 bytes.  Repeated rows repeat each other.  Null, empty
    and shorter texts have no spans.
    """
    rows = corpus.packed(docs, F.xxhash64(docs["doc_id"], docs["text"]).alias("doc"))
    texts = rows.select("doc", f"{corpus.ROW}.text").where(F.octet_length("text") >= length)
    found = _text_segments(texts, length)
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    anchors = anchors.select("anchor", (F.col("n") > SEGMENTS_PER_TASK).alias("frequent"))
    found = session.materialize(found.join(anchors, "anchor"))

    # Of equal segments one is read again for its bytes.
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"),
                                                   F.min(F.struct("doc", "first", "last")).alias("at"))
    crowded = found.where("frequent").groupBy("anchor").agg(F.countDistinct("content").alias("n"))
    crowded = session.materialize(crowded.where(F.col("n") > SEGMENTS_PER_TASK).select("anchor"))
    if crowded.isEmpty():
        runs = _sorted_runs(texts, kinds, length)
    else:
        runs = _sorted_runs(texts, kinds.join(crowded, "anchor", "left_anti"), length).unionByName(
            _counted_runs(texts, kinds.join(crowded, "anchor"), length))
    runs = session.materialize(runs)

    spans = (found.join(runs, ["anchor", "content"])
             .select("doc", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("stop"))
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found")))
    return rows.join(spans, "doc", "left").select(corpus.ROW, joined(F.col("found")).alias("spans"))


@F.pandas_udf(SPANS)
def joined(found: pd.Series) -> pd.Series:
    """Merge sorted spans that touch or overlap."""
    def merge(spans) -> list[dict]:
        merged: list[dict] = []
        for span in spans if spans is not None else ():
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append({"start": span["start"], "stop": span["stop"]})
        return merged

    return found.map(merge)


def kept_bytes(text: str | None, spans) -> bytes:
    """The UTF-8 bytes of ``text`` outside ``spans``."""
    data, parts, done = (text or "").encode(), [], 0
    for span in spans:
        parts.append(data[done:span["start"]])
        done = span["stop"]
    return b"".join([*parts, data[done:]])


@F.pandas_udf(StringType())
def kept_digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """SHA-256 of what is kept of each text, as lower-case hexadecimal digits."""
    return pd.Series([hashlib.sha256(kept_bytes(t, s)).hexdigest() for t, s in zip(texts, spans)], dtype=object)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from each text of the documents table."""
    found = repeated_spans(corpus.read_corpus(spark, tables_dir).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    text = F.col(f"{corpus.ROW}.text")
    return found.select(F.col(f"{corpus.ROW}.doc_id").alias("doc_id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        kept_digest(text, "spans").alias("kept_sha256"))
