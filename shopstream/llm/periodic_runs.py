"""Finds stretches of text in which the same few words come again and again.

A run is a stretch of consecutive words that repeats with a period: words ``period`` apart are equal, and
the stretch can't be made longer.  For every period the text is probed at multiples of it (n/1 + n/2 + ...
probes), as a run of three periods covers two probes next to each other.  How far two places of a text
agree is answered from a difference cover: only suffixes at sampled places are sorted, and any two places
are a few words away from two sampled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import hashing

# Every difference modulo 13 is the difference of two members.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
_PLACE_IN_COVER = np.array([np.searchsorted(COVER, r) for r in range(MODULUS)])
_SYNCHRONISED = np.array([next(c for c in COVER if (c + d) % MODULUS in COVER) for d in range(MODULUS)])
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
PROBES_AT_ONCE = 1 << 20


def _dense(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows with these keys (the first counts most), and each row's rank: equal rows share one."""
    order = np.lexsort(keys[::-1])
    differs = np.zeros(len(order), bool)
    for key in keys:
        differs[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(differs)
    return order, ranks


class CommonExtensions:
    """How many symbols two places of a sequence have in common, for many pairs of places at once.

    ``symbols`` are non-negative, and the last one occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        n, step = len(symbols), len(COVER)
        blocks = -(-n // MODULUS)
        places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        places = places[places < n]
        # The first 13 symbols of each sampled suffix, several to a key.
        bits = max(1, int(symbols.max()).bit_length())
        ahead = np.concatenate((symbols, np.zeros(MODULUS, symbols.dtype)))
        keys, room = [], 0
        for k in range(MODULUS):
            if room < bits:
                keys.append(np.zeros(len(places), np.int64))
                room = 63
            keys[-1] = keys[-1] << bits | ahead[places + k]
            room -= bits
        order, ranks = _dense(keys)
        levels = [ranks]
        # Suffixes that agree so far are told apart by what follows, twice as far each time.
        while ranks[order[-1]] < len(order) - 1:
            after = np.full(len(ranks), -1)
            after[:max(0, len(ranks) - step)] = ranks[step:]
            order, ranks = _dense([ranks, after])
            levels.append(ranks)
            step *= 2
        self.ranks = ranks

        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[k][left] == levels[k][right])
            left[same] += len(COVER) << k
            right[same] += len(COVER) << k
            shared[same] += MODULUS << k
        shared += self._compare(places[left], places[right], np.full(len(left), MODULUS))
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many symbols agree one by one, ``limit`` at most."""
        agreed, open_ = np.zeros(len(first), np.int64), np.arange(len(first))
        for k in range(MODULUS):
            open_ = open_[limit[open_] > k]
            open_ = open_[self.symbols[first[open_] + k] == self.symbols[second[open_] + k]]
            if not len(open_):
                break
            agreed[open_] = k + 1
        return agreed

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Common symbols from ``first`` and from ``second`` on; each second place is after the first."""
        near = (_SYNCHRONISED[(second - first) % MODULUS] - first) % MODULUS
        found = self._compare(first, second, near)
        on = np.flatnonzero(found == near)
        a, b = (self.ranks[self._sample(at[on] + near[on])] for at in (first, second))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            some = level == k
            rows, table = on[some], self.least[k]
            found[rows] += np.minimum(table[low[some]], table[high[some] - (1 << int(k))])
        return found

    @staticmethod
    def _sample(at: np.ndarray) -> np.ndarray:
        return at // MODULUS * len(COVER) + _PLACE_IN_COVER[at % MODULUS]


def find_runs(words: np.ndarray, first_word: np.ndarray, *, least_words: int = 24,
              least_periods: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts: a row ``start, length, period`` each, and the text it is in.

    ``words`` are hashes, ``first_word`` says where each text starts (with the total last).  Runs have
    ``least_words`` words and ``least_periods`` periods (3 at least) or more,
    and their smallest period; they come by text, start and period.
    """
    texts, lengths = len(first_word) - 1, np.diff(first_word)
    none = np.empty((0, 3), np.int64), np.empty(0, np.int64)
    if not len(words) or lengths.max() < least_words:
        return none
    # One sequence of all texts: words are numbered by text, and each text ends with a number of its own.
    text_of = np.repeat(np.arange(texts), lengths)
    own = hashing.mix(words ^ hashing.mix(text_of.astype(np.uint64) + np.uint64(1)))
    _, numbers = np.unique(own, return_inverse=True)
    starts = first_word[:-1] + np.arange(texts)
    symbols = np.empty(len(words) + texts, np.int64)
    symbols[np.arange(len(words)) + text_of] = numbers
    symbols[starts + lengths] = len(words) + np.arange(texts)
    common = CommonExtensions(symbols)

    periods = np.where(lengths >= least_words, lengths // least_periods, 0)
    text = np.repeat(np.arange(texts), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    probes = (lengths[text] - 1) // period
    ends = np.cumsum(probes)
    found, at = [], 0
    while at < len(text):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PROBES_AT_ONCE, "right")))
        some = np.arange(at, upto)
        pair = np.repeat(some, probes[some])
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(probes[some]) - probes[some], probes[some])
        here = starts[text[pair]] + turn * period[pair]
        equal = symbols[here] == symbols[here + period[pair]]
        equal[:-1] &= equal[1:] & (pair[:-1] == pair[1:])
        equal[-1:] = False
        pair, here = pair[equal], here[equal]
        p = period[pair]
        reach = common(here, here + p)
        enough = reach > np.maximum(least_periods * p, least_words) - 2 * p
        pair, here, p, stop = pair[enough], here[enough], p[enough], here[enough] + reach[enough]
        # Probes of one run agree up to the same place; the first is less than a period after its start.
        first = np.ones(len(pair), bool)
        first[1:] = (pair[1:] != pair[:-1]) | (stop[1:] != stop[:-1])
        pair, here, p, stop = pair[first], here[first], p[first], stop[first]
        low, high = np.maximum(here - p + 1, starts[text[pair]]), here.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reaches = common(middle, middle + p) >= here - middle
            high, low = np.where(reaches, middle, high), np.where(reaches, low, np.minimum(middle + 1, high))
        length = stop + p - high
        whole = length >= np.maximum(least_periods * p, least_words)
        found.append(np.stack([text[pair], high - starts[text[pair]], length, p], axis=1)[whole])
        at = upto
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    # The same stretch also repeats with multiples of its smallest period.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return rows[:, 1:], rows[:, 0]


def _without_repeats(text: bytes, runs: np.ndarray) -> str:
    words = text.split()
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [word for word, times in zip(words, np.cumsum(dropped)) if not times]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, *, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are the text's runs (``start``, ``length`` and ``period`` in words, from word 0) by start and
    period; ``collapsed`` is the text with the first period of each run only and one space between words.
    Null, empty and blank texts have no runs and collapse to ''.  Repeated rows are treated alike; other
    columns are ignored.  Memory grows with the longest text, by about 200 bytes a word.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.text_bytes(batch["text"])
            for first, last in hashing.slices(offsets):
                part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                starts, stops, first_word = hashing.word_bounds(part, bounds)
                words = hashing.range_hashes(hashing.prefix_hashes(part), starts, stops)
                runs, owners = find_runs(words, first_word, least_words=least_words, least_periods=least_periods)
                cuts = np.searchsorted(owners, np.arange(last - first + 1))
                whole = part.tobytes()
                texts = [_without_repeats(whole[bounds[k]:bounds[k + 1]], runs[cuts[k]:cuts[k + 1]]) for k in range(last - first)]
                rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(RUN_TYPE))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text")).mapInArrow(
        collapsed, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def _more_repeated(a: Column, b: Column) -> Column:
    """Order by length/period descending (compared exactly), then start, then period."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    return (F.when(left > right, -1).when(left < right, 1)
            .when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
            .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse_runs``: the number of runs, the run with most periods (nulls without
    one) and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    top = F.get(F.when(F.size(runs) > 1, F.array_sort(runs, _more_repeated)).otherwise(runs), F.lit(0))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed.select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "start", "length", "period",
                        F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
