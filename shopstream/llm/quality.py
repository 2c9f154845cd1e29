"""Quality rules for texts, and a sequence labeller that tells content lines from boilerplate.

A linear-chain conditional random field sees each line's shape (length, symbols, capitals,
digits, repeated words or lines) and how lines follow each other.  It learns from documents
labelled good or bad as a whole, whose lines are all taken for content or for boilerplate; lines that
occur in both kinds are told apart by how often they do.  A text is kept when most of its words
stand in lines that the best labelling calls content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import corpus, hashing

WINDOW_WORDS = 8
CONTENT, BOILERPLATE = 0, 1
_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_MARK = np.isin(_BYTE, np.frombuffer(b"!?:;=_~^{}[]\\/", np.uint8))
_CHARACTER = (_BYTE & 0xC0) != 0x80  # all bytes but those that continue a character
FEATURES = 12


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def _seen_before(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether its owner has it earlier, and how often the owner has it."""
    both = hashing.mix(keys ^ hashing.mix(owners.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(both), bool)
    again[first] = False
    return again, counts[inverse]


@dataclass
class TextLines:
    """Measures of some texts and of their lines with words; ``ends`` delimits the texts' lines."""

    measures: np.ndarray
    words: np.ndarray
    features: np.ndarray
    ends: np.ndarray


def measure(data: np.ndarray, offsets: np.ndarray) -> TextLines:
    """Measures per text: words, their characters, symbols, repeated lines, words in repeated windows."""
    texts = len(offsets) - 1
    starts, stops, first_word = hashing.word_bounds(data, offsets)
    sums = hashing.prefix_hashes(data)
    words = hashing.range_hashes(sums, starts, stops)
    n_words = np.diff(first_word)
    text_of_word = np.repeat(np.arange(texts), n_words)
    symbols, letters = _running(_SYMBOL[data]), _running(_CHARACTER[data] & ~hashing.IS_SPACE[data])

    # Lines end at line feeds and at the end of a text; those without a word don't count.
    feeds = np.flatnonzero(data == 10)
    line_stops = np.sort(np.concatenate((feeds, offsets[1:])))
    line_starts = np.sort(np.concatenate((feeds + 1, offsets[:-1])))
    line_word = np.searchsorted(starts, line_starts)
    in_line = np.searchsorted(starts, line_stops) - line_word
    some = in_line > 0
    line_starts, line_stops, line_word, in_line = line_starts[some], line_stops[some], line_word[some], in_line[some]
    text_of_line = text_of_word[line_word]
    again, times = _seen_before(hashing.range_hashes(sums, line_starts, line_stops), text_of_line)
    n_dup = np.bincount(text_of_line[again], minlength=texts)

    long_enough = np.flatnonzero(n_words >= WINDOW_WORDS)
    runs, first_run = hashing.windows(words, first_word, WINDOW_WORDS)
    counts = np.diff(first_run)
    text_of_run = np.repeat(np.arange(texts), counts)
    begins = np.arange(len(runs)) - first_run[:-1][text_of_run] + first_word[:-1][text_of_run]
    repeated = (_seen_before(runs, text_of_run)[1] > 1) & np.isin(text_of_run, long_enough)
    cover = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    np.add.at(cover, begins[repeated], 1)
    np.add.at(cover, begins[repeated] + WINDOW_WORDS, -1)
    covered = _running(np.cumsum(cover)[:len(words)] > 0)

    measures = np.stack([n_words, letters[offsets[1:]] - letters[offsets[:-1]], symbols[offsets[1:]] - symbols[offsets[:-1]],
                         n_dup, covered[first_word[1:]] - covered[first_word[:-1]]], axis=1)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = _running(flags)
        return np.minimum((total[line_stops] - total[line_starts]) / of, 1.0)

    echo = np.zeros(len(words), bool)
    echo[1:] = words[1:] == words[:-1]
    echo = _running(echo)
    size = letters[line_stops] - letters[line_starts]
    per_line = np.bincount(text_of_line, minlength=texts)
    ends = np.concatenate(([0], np.cumsum(per_line)))
    features = np.stack([
        np.ones(len(size)), share(_SYMBOL[data], in_line), share(_MARK[data], in_line), share(_UPPER[data], size),
        share(_DIGIT[data], size), (echo[line_word + in_line] - echo[line_word]) / in_line, times > 1,
        in_line <= 3, in_line >= 30, np.minimum(size / in_line, 20) / 20, data[line_stops - 1] == ord("."),
        share(_SYMBOL[data], in_line) > 0.5], axis=1).astype(np.float64)
    return TextLines(measures, in_line, features, ends)


@dataclass
class LineModel:
    """Weights of the random field: by feature and label, and by label and next label."""

    emission: np.ndarray
    transition: np.ndarray

    def label(self, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The most probable labels of all lines (Viterbi), for many texts at once."""
        scores = features @ self.emission
        lengths = np.diff(ends)
        order = np.argsort(-lengths, kind="stable")
        starts, active = ends[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        best, back = scores.copy(), np.zeros(scores.shape, np.int8)
        for t in range(1, len(active)):
            rows = starts[:active[t]] + t
            through = best[rows - 1][:, :, None] + self.transition
            back[rows] = through.argmax(axis=1)
            best[rows] += through.max(axis=1)
        labels = np.zeros(len(scores), np.int8)
        some = lengths > 0
        labels[ends[1:][some] - 1] = best[ends[1:][some] - 1].argmax(axis=1)
        for t in range(len(active) - 1, 0, -1):
            rows = starts[:active[t]] + t
            labels[rows - 1] = back[rows, labels[rows]]
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit(features: np.ndarray, ends: np.ndarray, labels: np.ndarray, *, steps: int = 150, rate: float = 0.1,
        decay: float = 1e-4) -> LineModel:
    """Maximize the conditional likelihood of ``labels`` by gradient steps (forward-backward)."""
    model = LineModel(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
    lengths = np.diff(ends)
    if not len(features):
        return model
    order = np.argsort(-lengths, kind="stable")
    starts, active = ends[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    inner = np.setdiff1d(np.arange(len(features)), ends[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    wanted = features.T @ np.eye(2)[labels]
    moments = [np.zeros((2, *w.shape)) for w in (model.emission, model.transition)]
    for step in range(1, steps + 1):
        scores = features @ model.emission
        forward, backward = scores.copy(), np.zeros(scores.shape)
        for t in range(1, len(active)):
            rows = starts[:active[t]] + t
            forward[rows] += _log_sum(forward[rows - 1][:, :, None] + model.transition, 1)
        for t in range(len(active) - 1, 0, -1):
            rows = starts[:active[t]] + t
            backward[rows - 1] = _log_sum(model.transition + (scores[rows] + backward[rows])[:, None, :], 2)
        total = _log_sum(forward + backward, 1)
        chance = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[inner - 1][:, :, None] + model.transition + (scores[inner] + backward[inner])[:, None, :]
                       - total[inner][:, None, None]).sum(axis=0)
        for weights, gradient, (mean, square) in zip(
                (model.emission, model.transition), (wanted - features.T @ chance, seen - pairs), moments):
            gradient = gradient / len(features) - decay * weights
            mean[:] = 0.9 * mean + 0.1 * gradient
            square[:] = 0.99 * square + 0.01 * gradient ** 2
            weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def learn_lines(docs: DataFrame, labels: DataFrame, *, texts: int = 4_000, seed: int = 11) -> LineModel:
    """Learn from documents labelled with ``quality`` 1 (good) or 0 (bad).

    At most ``texts`` whole labelled texts are used, half of each kind at most, chosen by a hash of
    ``doc_id``.  Without labels every line counts as content.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = [known.where(F.col("quality") == q).orderBy(order).limit(texts // 2) for q in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).select("doc_id", "quality")
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = rows.toPandas()
    if not len(rows):
        return LineModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    data, offsets = hashing.text_bytes(pa.array(rows["text"], pa.string()))
    features, lines = [], []
    for first, last in hashing.slices(offsets):
        found = measure(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        features.append(found.features)
        lines.append(np.diff(found.ends))
    lines = np.concatenate(lines)
    bad = np.repeat(rows["quality"].to_numpy() == 0, lines)
    return fit(np.concatenate(features), np.concatenate(([0], np.cumsum(lines))), np.where(bad, BOILERPLATE, CONTENT))


def judge_texts(docs: DataFrame, model: LineModel, *, least_content: float = 0.5) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    content_share, kept`` for every row of ``docs``.

    ``n_dup_lines`` counts lines that repeat an earlier line, ``n_repeat_words`` the words in runs of
    eight found twice or more.  A text fails the base rules with fewer than 20 words, or more than 30%
    of them repeated; else it is kept if ``least_content`` of its words stand in content lines.  Null and
    empty texts have no words and fail.  Repeated rows are judged alike; other columns are ignored.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.text_bytes(batch["text"])
            for first, last in hashing.slices(offsets):
                found = measure(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                content = found.words * (model.label(found.features, found.ends) == CONTENT)
                content = _running(content)
                n_words, repeated = found.measures[:, 0], found.measures[:, 4]
                share = (content[found.ends[1:]] - content[found.ends[:-1]]) / np.maximum(n_words, 1)
                failed = (n_words < 20) | (100 * repeated > 30 * n_words)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), *map(pa.array, found.measures.T.astype(np.int64)),
                     pa.array(failed), pa.array(share), pa.array(~failed & (share >= least_content))], names=names)

    counts = ", ".join(f"{name} bigint" for name in names[:6])
    return (docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
            .mapInArrow(judged, f"{counts}, base_failed boolean, content_share double, kept boolean"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts for the documents table, learned from the labels table."""
    docs = corpus.read_corpus(spark, tables_dir)
    return judge_texts(docs, learn_lines(docs, corpus.read_corpus(spark, tables_dir, "labels")))
