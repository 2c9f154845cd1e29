"""Score texts with a language model: a backoff automaton over words and pairs of words.

A state stands for the last word read.  It has an arc for every word that followed it in the training
texts, and a failure arc to the empty state, which knows single words only.  A text is read once from
left to right; the weights of the arcs taken add up to its log probability.  Words without
an arc from the empty state are one class of their own, the unknown.

The automaton grows with the corpus and fits on no single machine.  Texts are scored in chunks:
a chunk sends the keys of its words and pairs to where they are counted over the whole corpus, gets
their counts back, and builds from them the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import corpus, hashing
from shopstream.llm.languages import held_out

BYTES_PER_CHUNK = 8 << 20
KEYS_PER_SHARD = 1_500_000
BYTES_PER_KEY = 8  # of text: about as many words and pairs of a chunk are distinct
END = np.uint64(0x5851F42D4C957F2D)


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers in as many bytes each as the greatest needs, the lowest byte first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers in ``data``."""
    values = np.zeros((n, 8), np.uint8)
    if n:
        width = len(data) // n
        values[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return values.view("<u8").ravel().astype(np.uint64)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of texts in a row, and where each text's start: lower-case words, then an end."""
    data, offsets = hashing.text_bytes(texts)
    tokens, counts = [], []
    for first, last in hashing.slices(offsets):
        part = hashing.LOWER[data[offsets[first]:offsets[last]]]
        starts, stops, first_word = hashing.word_bounds(part, offsets[first:last + 1] - offsets[first])
        words = hashing.range_hashes(hashing.prefix_hashes(part), starts, stops)
        tokens.append(np.insert(words, first_word[1:], END))
        counts.append(np.diff(first_word) + 1)
    if not tokens:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(tokens), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def different_keys(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order; sorting finds them many times faster than hashing does."""
    keys = np.sort(keys)
    return keys[np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))]


def pair_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it; 0 for a text's first token."""
    keys = np.zeros(len(tokens), np.uint64)
    keys[1:] = hashing.mix(hashing.mix(tokens[:-1]) + tokens[1:]) | np.uint64(1)
    keys[starts[:-1]] = 0
    return keys


@dataclass
class Automaton:
    """The states and arcs that some texts can reach, by their counts in the training texts.

    ``keys`` are the sorted keys of words and pairs, ``counts`` how often training holds them;
    ``tokens`` and ``distinct`` are the numbers of all and of different training tokens.
    """

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    failure: float = 0.9
    discount: float = 0.5

    def count(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)  # keys in order are looked up next to each other
        keys = keys[order]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = np.zeros(len(keys), np.int64)
        found[order] = np.where(self.keys[at] == keys, self.counts[at], 0)
        return found

    def traverse(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight (log10) of every step through the texts, and each token's own count.

        The empty state's arcs are discounted for the unknown.  An arc from a word's state shares the
        weight with the arc behind the failure arc, so the arcs of a state add up to probability 1.
        """
        single = self.count(tokens)
        total = max(1, self.tokens)
        unknown = self.discount * self.distinct / total if self.tokens else 1.0
        chance = np.where(single > 0, (single - self.discount) / total, unknown)
        before = np.zeros(len(tokens), np.int64)
        before[1:] = single[:-1]
        before[starts[:-1]] = 0  # a text starts in the empty state
        known = before > 0
        pairs = self.count(pair_keys(tokens, starts)[known])
        chance[known] = (1 - self.failure) * pairs / before[known] + self.failure * chance[known]
        return np.log10(chance), single


def _by_shard(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut by the ``shards`` equal parts of the range of keys.

    Keys are stored as the steps from one to the next, which are far smaller.
    """
    shard = _shard_of(keys, shards)
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), np.diff(shard) > 0)))
    steps = keys.copy()
    steps[1:] -= keys[:-1]
    steps[first] = keys[first] - _shard_start(shard[first], shards)
    cuts = list(zip(first, np.append(first[1:], len(keys))))
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[first]), pa.array([int(b - a) for a, b in cuts], pa.int64()),
         pa.array([packed(steps[a:b]) for a, b in cuts], pa.binary()),
         pa.array([packed(counts[a:b]) for a, b in cuts], pa.binary())], names=["shard", "n", "keys", "counts"])


SHARD_SCHEMA = "shard bigint, n bigint, keys binary, counts binary"


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(65 - shards.bit_length())).astype(np.int64) if shards > 1 else np.zeros(len(keys), np.int64)


def _shard_start(shard: np.ndarray, shards: int) -> np.ndarray:
    return shard.astype(np.uint64) << np.uint64(65 - shards.bit_length()) if shards > 1 else np.zeros(len(shard), np.uint64)


def _shard_rows(rows: pd.DataFrame, shards: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys and the counts of each row of a shard."""
    start = _shard_start(rows["shard"].to_numpy()[:1], shards)[0]
    keys = [np.cumsum(unpacked(k, n), dtype=np.uint64) + start for k, n in zip(rows["keys"], rows["n"])]
    return keys, [unpacked(c, n).astype(np.int64) for c, n in zip(rows["counts"], rows["n"])]


def _training_totals(docs: DataFrame, shards: int) -> tuple[int, int]:
    """How many tokens the rows of ``docs`` (``text``) have, and how many different ones."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _by_shard(*np.unique(word_keys(batch["text"])[0], return_counts=True), shards)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _shard_rows(rows, shards)
        return pd.DataFrame({"tokens": [int(sum(c.sum() for c in counts))], "different": [len(different_keys(np.concatenate(keys)))]})

    found = (docs.mapInArrow(distinct, SHARD_SCHEMA).groupBy("shard")
             .applyInPandas(merged, "tokens bigint, different bigint").agg(F.sum("tokens"), F.sum("different")).first())
    return found[0] or 0, found[1] or 0


def _chunk_tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, text starts, pairs, and the sorted different keys of both."""
    tokens, starts = word_keys(pa.array(texts, pa.large_string()))
    pairs = pair_keys(tokens, starts)
    return tokens, starts, pairs, different_keys(np.concatenate((tokens, pairs)))


def score_texts(docs: DataFrame, learn_from: Column, *, failure: float = 0.9) -> DataFrame:
    """Score every row of ``docs`` with a model of those for which ``learn_from`` holds.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.  ``score`` is the
    log10 probability of the text; ``base_score`` that of single words with half a count added to each.  A
    token is a word in lower case (A-Z) or the end of the text.  Null and empty texts are an end alone.
    Repeated rows are learned and scored each; other columns are ignored; an empty table gives no rows.
    ``failure`` is the share of probability that a word's state leaves to the empty state.
    """
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learned"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    chunks = corpus.chunk_count(docs, "text", BYTES_PER_CHUNK)
    shards = 1 << max(0, math.ceil(math.log2(chunks * BYTES_PER_CHUNK / BYTES_PER_KEY / KEYS_PER_SHARD)))
    tokens, distinct = _training_totals(rows.where("learned").select("text"), shards)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def asked(chunk: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, starts, pairs, keys = _chunk_tokens(rows["text"])
        learned = np.repeat(rows["learned"].to_numpy(), np.diff(starts))
        counts = np.zeros(len(keys), np.int64)
        for some in (found, pairs):
            known, times = np.unique(some[learned], return_counts=True)
            counts[np.searchsorted(keys, known)] += times
        return _by_shard(keys, counts, shards).to_pandas().assign(chunk=chunk[0])

    def answered(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _shard_rows(rows, shards)
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)[place]
        ends = np.cumsum(rows["n"].to_numpy())
        return rows[["chunk", "shard", "n"]].assign(totals=[packed(t) for t in np.split(totals, ends[:-1])])

    def scored(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found, starts, _, keys = _chunk_tokens(rows["text"])
        answers = answers.sort_values("shard")
        totals = np.concatenate([unpacked(t, n) for t, n in zip(answers["totals"], answers["n"])]).astype(np.int64)
        weights, single = Automaton(keys, totals, tokens, distinct, failure).traverse(found, starts)
        base = np.log10((single + 0.5) / (tokens + 0.5 * (distinct + 1)))
        sums = [np.add.reduceat(x, starts[:-1]) for x in ((single > 0).astype(np.int64), base, weights)]
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "learned": rows["learned"], "n_tokens": np.diff(starts),
                             "n_known": sums[0], "train_tokens": tokens, "base_score": sums[1], "score": sums[2]})

    # Both uses of the chunks' texts read the same shuffle.
    answers = (rows.groupBy("chunk").applyInPandas(asked, SHARD_SCHEMA + ", chunk bigint")
               .groupBy("shard").applyInPandas(answered, "chunk bigint, shard bigint, n bigint, totals binary"))
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        scored, "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table by a model of four fifths of it."""
    docs = corpus.read_corpus(spark, tables_dir)
    scored = score_texts(docs, ~held_out(docs["doc_id"], 5, 1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
