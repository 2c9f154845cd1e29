"""Grammar compression of token ids by repeated pair replacement, with random access.

``compress`` replaces the most frequent adjacent pairs of symbols by new symbols, pass after
pass, until hardly a pair repeats.  Each new symbol is a rule: the two symbols it stands for
and the number of ids it expands to.  No rule spans two documents, so one document can be
expanded from its own symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SYMBOL = np.uint32
# Marks a document's last symbol while pairs are replaced; ids and rules stay below it.
_LAST = _SYMBOL(1 << 31)
FIRST_RULE = 1 << 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18


@dataclass
class Grammar:
    """Symbols below ``FIRST_RULE`` are ids; ``FIRST_RULE + r`` stands for ``left[r]``, ``right[r]``.

    ``lengths[r]`` is the number of ids that rule ``r`` expands to, and ``ends[d]`` the number
    of symbols up to the end of document ``d``.
    """

    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    ends: np.ndarray

    def expanded_lengths(self, symbols: np.ndarray) -> np.ndarray:
        counts = np.ones(len(symbols), np.int64)
        rules = symbols >= FIRST_RULE
        counts[rules] = self.lengths[symbols[rules] - FIRST_RULE]
        return counts

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        while True:
            rules = np.flatnonzero(symbols >= FIRST_RULE)
            if not len(rules):
                return symbols.astype(_SYMBOL)
            rule = symbols[rules] - FIRST_RULE
            width = np.ones(len(symbols), np.int64)
            width[rules] = 2
            at = np.cumsum(width) - width
            out = np.empty(int(width.sum()), _SYMBOL)
            out[at] = symbols
            out[at[rules]] = self.left[rule]
            out[at[rules] + 1] = self.right[rule]
            symbols = out

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, expanded from its own symbols alone."""
        start = self.ends[number - 1] if number else 0
        return self.expand(self.symbols[start:self.ends[number]])


def _frequent_pairs(pairs: np.ndarray, least: int, band: int) -> np.ndarray:
    """The distinct pairs whose count is within ``band`` times the highest, sorted."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    return ordered[starts[counts >= max(least, counts.max() // band)]]


def _places(wanted: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``pairs`` are among the distinct pairs ``wanted`` (sorted), and each one's place there.

    A table by hash finds nearly all; only where several wanted pairs share a slot is there a search.
    """
    slots, crowded = np.zeros(1 << _SLOT_BITS, np.int32), np.zeros(1 << _SLOT_BITS, bool)
    hashed = (wanted * _SPREAD) >> np.uint64(64 - _SLOT_BITS)
    slots[hashed] = np.arange(len(wanted))
    crowded[hashed[slots[hashed] != np.arange(len(wanted))]] = True
    hashed = (pairs * _SPREAD) >> np.uint64(64 - _SLOT_BITS)
    place = slots[hashed]
    search = np.flatnonzero(crowded[hashed])
    place[search] = np.minimum(np.searchsorted(wanted, pairs[search]), len(wanted) - 1)
    found = np.flatnonzero(wanted[place] == pairs)
    return found, place[found]


def compress(ids: np.ndarray, document_lengths: np.ndarray, *, least_count: int = 16, band: int = 1_000,
             least_gain: float = 0.02) -> Grammar:
    """Build the grammar of the documents whose ids lie one after the other in ``ids``.

    Every document holds an id at least.  A pass replaces all pairs seen nearly as often as the
    most frequent (within ``band`` times), the overlapping ones in turn; passes end when no pair occurs ``least_count`` times or
    a pass saves less than ``least_gain`` of the symbols.
    """
    symbols = np.array(ids, _SYMBOL)
    symbols[np.cumsum(document_lengths) - 1] |= _LAST
    left, right, lengths = [np.empty(0, _SYMBOL)], [np.empty(0, _SYMBOL)], np.empty(0, np.int64)
    while len(symbols) > 1:
        # A document's last symbol is never replaced, so no pair crosses into the next document.
        open_ = (symbols[:-1] < _LAST) & (symbols[1:] < _LAST)
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        if not open_.any():
            break
        chosen = _frequent_pairs(pairs[open_], least_count, band)
        if not len(chosen):
            break
        # Most positions are ruled out by their left symbol before the search among the pairs.
        starts_pair = np.zeros(FIRST_RULE + len(lengths), bool)
        starts_pair[(chosen >> np.uint64(32)).astype(np.int64)] = True
        at = np.flatnonzero(open_)
        at = at[starts_pair[symbols[at]]]
        match, rule = _places(chosen, pairs[at])
        at = at[match]
        # Of matches that overlap, every other one is replaced, from the left.
        order = np.arange(len(at))
        begins = np.concatenate(([True], np.diff(at) > 1))
        taken = (order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0
        at, rule = at[taken], rule[taken]
        first = FIRST_RULE + len(lengths)
        new_left, new_right = (chosen >> np.uint64(32)).astype(_SYMBOL), chosen.astype(_SYMBOL)
        known = Grammar(new_left, new_right, lengths, symbols, symbols).expanded_lengths
        lengths = np.concatenate((lengths, known(new_left) + known(new_right)))
        left.append(new_left)
        right.append(new_right)
        symbols[at] = rule.astype(_SYMBOL) + _SYMBOL(first)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        before = len(symbols)
        symbols = symbols[keep]
        if before - len(symbols) < least_gain * before:
            break
    ends = np.flatnonzero(symbols & _LAST) + 1
    return Grammar(np.concatenate(left), np.concatenate(right), lengths, symbols & ~_LAST, ends)
