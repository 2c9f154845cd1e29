"""Scores texts for toxicity, learned from confirmed toxic texts and from texts nobody has labelled.

Unlabelled texts are a mixture: a known share of them (the class prior) is toxic as well.  Their loss as clean
texts, less that share's loss, estimates the loss of the clean ones.  A flexible classifier can push this
estimate below zero, which no loss can be; the step is then taken back (non-negative risk).

Features are a text's words and the stems they begin with, so inflected insults count too.  Only those that
toxic texts have clearly more or less often than others are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import corpus, hashing, languages

HASH_BITS = 20
STEM_CHARACTERS = (4, 5, 6)
_BYTE = np.arange(256, dtype=np.uint8)
_IN_WORD = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_PLAIN = np.where(_IN_WORD, hashing.LOWER, 32).astype(np.uint8)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of every word and stem, repeats included, for texts given by their bytes."""
    data = _PLAIN[data]
    starts, stops, first_word = hashing.word_bounds(data, offsets)
    text_of, sums = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word)), hashing.prefix_hashes(data)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    characters = np.append(characters, np.full(max(STEM_CHARACTERS), len(data) + 1))
    first = np.searchsorted(characters, starts)
    texts, hashes = [text_of], [hashing.range_hashes(sums, starts, stops)]
    for n in STEM_CHARACTERS:
        end = characters[np.minimum(first + n, len(characters) - 1)]
        longer = end < stops
        texts.append(text_of[longer])
        hashes.append(hashing.mix(hashing.range_hashes(sums, starts[longer], end[longer]) + np.uint64(n)))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Feature numbers (ascending) with their weights, and the score's base; no text is toxic without one."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts, found = text_features(data, offsets)
        known = np.zeros(1 << HASH_BITS, bool)
        known[self.features] = True
        some = known[found]
        once = np.unique(texts[some] << HASH_BITS | found[some])
        weight = self.weights[np.searchsorted(self.features, once & (1 << HASH_BITS) - 1)]
        return _sigmoid(self.base + np.bincount(once >> HASH_BITS, weight, len(offsets) - 1))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class _Texts:
    """The distinct features of some texts, one text after the other."""

    features: np.ndarray
    ends: np.ndarray

    def only(self, chosen: np.ndarray) -> _Texts:
        """With the features ``chosen`` only, numbered by their place in it."""
        place = np.searchsorted(chosen, self.features)
        kept = chosen[np.minimum(place, len(chosen) - 1)] == self.features
        return _Texts(place[kept], np.concatenate(([0], np.cumsum(kept)))[self.ends])

    def draw(self, draws: np.random.Generator, most: int) -> tuple[np.ndarray, np.ndarray, int]:
        rows = draws.choice(len(self.ends) - 1, min(most, len(self.ends) - 1), replace=False)
        sizes = self.ends[rows + 1] - self.ends[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - np.cumsum(sizes) + sizes, sizes)
        return np.repeat(np.arange(len(rows)), sizes), self.features[at], len(rows)


def telling_features(toxic: _Texts, others: _Texts, least_deviation: float, least_texts: int = 3) -> np.ndarray:
    """Features whose number of toxic texts is so many standard deviations from what the others suggest."""
    n, m = len(toxic.ends) - 1, len(others.ends) - 1
    in_toxic, in_others = (np.bincount(t.features, minlength=1 << HASH_BITS) for t in (toxic, others))
    share = (in_others + 0.5) / (m + 1)
    deviation = np.abs(in_toxic - n * share) / np.sqrt(n * share * (1 - share))
    return np.flatnonzero((deviation > least_deviation) & (in_toxic >= least_texts))


def fit(toxic: _Texts, unlabelled: _Texts, prior: float, *, least_deviation: float = 6.0, steps: int = 500,
        rate: float = 0.05, batch: int = 512, seed: int = 3) -> ToxicityModel:
    """Minimize the non-negative risk of a logistic classifier by gradient steps over random batches."""
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    chosen = telling_features(toxic, unlabelled, least_deviation)
    weights = np.zeros(len(chosen) + 1)  # the base comes last
    weights[-1] = np.log(prior / (1 - prior))
    if len(chosen):
        toxic, unlabelled, draws = toxic.only(chosen), unlabelled.only(chosen), np.random.default_rng(seed)
        mean, square = np.zeros(len(weights)), np.zeros(len(weights))
        for step in range(1, steps + 1):
            (text_p, feature_p, n), (text_u, feature_u, m) = toxic.draw(draws, batch), unlabelled.draw(draws, batch)
            score_p = _sigmoid(weights[-1] + np.bincount(text_p, weights[feature_p], n))
            score_u = _sigmoid(weights[-1] + np.bincount(text_u, weights[feature_u], m))
            clean_risk = prior * np.log1p(-score_p).mean() - np.log1p(-score_u).mean()
            slope_p, slope_u = -prior * score_p / n, score_u / m
            if clean_risk < 0:
                slope_p, slope_u = -slope_p, -slope_u
            else:
                slope_p = slope_p - prior * (1 - score_p) / n
            slope = np.bincount(feature_p, slope_p[text_p], len(weights)) + np.bincount(feature_u, slope_u[text_u], len(weights))
            slope[-1] = slope_p.sum() + slope_u.sum()
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def _features_of(docs: DataFrame) -> _Texts:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.text_bytes(batch["text"])
            for first, last in hashing.slices(offsets):
                texts, features = text_features(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                once = np.unique(texts << HASH_BITS | features)
                ends = np.searchsorted(once >> HASH_BITS, np.arange(last - first + 1))
                values = pa.array((once & (1 << HASH_BITS) - 1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["features"])

    column = docs.select("text").mapInArrow(found, "features array<int>").toArrow()["features"].combine_chunks()
    lists = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return _Texts(lists.flatten().to_numpy().astype(np.int64), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64))


def _some_texts(docs: DataFrame, most: int, seed: int) -> DataFrame:
    """``most`` different texts, chosen by their hash; copies of a text count once."""
    key = F.xxhash64("text")
    chosen = docs.groupBy(key.alias("key")).agg(F.min("doc_id").alias("doc_id")).orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(most)
    return docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").dropDuplicates(["doc_id"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, toxic_texts: int = 4_000, unlabelled_texts: int = 12_000,
                   prior: float | None = None, seed: int = 3) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), where 1 is toxic.

    At most ``toxic_texts`` different texts labelled 1 are used, and ``unlabelled_texts`` of all texts, whose
    labels are ignored.  ``prior`` is the share of toxic texts; by default that of the labels 0 and 1.
    Without a toxic text every score is next to 0.
    """
    docs = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
    known = docs.select("doc_id").distinct().join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id")
    share = known.agg(F.avg("toxic")).first()[0]
    if not share:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    toxic = docs.join(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return fit(_features_of(_some_texts(toxic, toxic_texts, seed)), _features_of(_some_texts(docs, unlabelled_texts, seed)),
               share if prior is None else prior, seed=seed)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: 0 (clean) to 1 (toxic).

    A null or empty text gets the base score; repeated rows are scored alike, other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.text_bytes(batch["text"])
            for first, last in hashing.slices(offsets):
                scores = model.score(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text")) \
        .mapInArrow(scored, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that nothing is learned from."""
    return languages.held_out(doc_id, 5, 0)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels table without the held-out documents."""
    docs = corpus.read_corpus(spark, tables_dir)
    model = learn_toxicity(docs.where(~held_out(docs["doc_id"])), corpus.read_corpus(spark, tables_dir, "labels"))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
