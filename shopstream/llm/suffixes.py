"""Two-stage suffix sorting of byte strings, and their adjacent common prefixes.

A suffix that is smaller than its successor is compared byte by byte; any other is placed by
induction.  Scanning the sorted suffixes from the smallest, the suffix that starts one byte
earlier goes to the front of its first byte's bucket, in the order met.  A bucket is scanned at once.
"""

from __future__ import annotations

import numpy as np

_ROWS = 50_000


def _prefixes(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, depth)[at]


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The positions marked in ``wanted``, sorted by their first ``depth`` bytes at least.

    ``data`` (bytes) goes on for ``depth`` bytes after the last position marked.
    """
    # Behind the data a suffix that is surely smaller than its successor, and room to compare.
    tail = np.zeros(depth + 2, np.uint8)
    tail[1] = 255
    data = np.concatenate((data, tail))
    n = len(data) - depth
    # Equal neighbours are as the next two that differ.
    step = np.sign(np.diff(data[:n + 1].astype(np.int16)))
    changes = np.flatnonzero(step)
    following = np.searchsorted(changes, np.arange(n))
    smaller = step[changes[np.minimum(following, len(changes) - 1)]] > 0
    # A larger suffix is induced from its successor: that one is needed as well, up to a smaller one.
    needed = np.zeros(n, bool)
    needed[np.flatnonzero(wanted)] = True
    more = np.flatnonzero(needed & ~smaller)
    while len(more):
        more = more + 1
        more = more[~needed[more]]
        needed[more] = True
        more = more[~smaller[more]]

    direct = np.flatnonzero(needed & smaller)
    direct = direct[np.argsort(data[direct], kind="stable")]
    ends = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []
    for byte in range(256):
        bucket, new = [], induced[byte]
        while new:  # a run of one byte places suffixes in the bucket being scanned
            at = np.concatenate(new)
            bucket.append(at)
            before = at[at > 0] - 1
            before = before[needed[before] & ~smaller[before] & (data[before] == byte)]
            new = [before] if len(before) else []
        rows = direct[ends[byte]:ends[byte + 1]]
        if len(rows) > 1:
            keys = np.ascontiguousarray(_prefixes(data, rows, depth)).view(f"S{depth}").ravel()
            rows = rows[np.argsort(keys, kind="stable")]
        scanned = np.concatenate((*bucket, rows))
        ordered.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[needed[before] & ~smaller[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            induced[data[part[0]]].append(part)
    ordered = np.concatenate(ordered).astype(np.int64)
    marked = np.zeros(n, bool)
    marked[:len(wanted)] = wanted
    return ordered[marked[ordered]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the next one, ``depth`` at most."""
    shared = np.empty(max(0, len(order) - 1), np.int64)
    for at in range(0, len(shared), _ROWS):
        a, b = order[at:at + _ROWS + 1][:-1], order[at + 1:at + _ROWS + 1]
        a = a[:len(b)]
        differ = _prefixes(data, a, depth) != _prefixes(data, b, depth)
        shared[at:at + len(b)] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return shared
