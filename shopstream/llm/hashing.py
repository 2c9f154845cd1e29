"""64-bit hashes of the words of many texts at once, straight from an Arrow string column.

A word's hash depends on its bytes only.  Words are what ASCII white space separates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTE, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = (np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, b))))
                                  for b in (_BASE, _BASE_INVERSE))


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column one after the other, and where each text starts and ends.

    Null texts are empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most_bytes`` together; a longer text is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any run of bytes."""
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.up[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` up to ``ends``: equal bytes have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (with the total last)."""
    space = IS_SPACE[data]
    begins, stops = np.ones(len(data), bool), np.ones(len(data), bool)
    begins[1:], stops[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner], stops[inner - 1] = True, True
    starts, ends = np.flatnonzero(begins & ~space), np.flatnonzero(stops & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each text's first run.

    A text with fewer words, but one at least, has a single run of all its words.
    """
    counts = np.diff(first_word)
    short = np.flatnonzero((counts > 0) & (counts < size))
    total = len(words)
    summed = np.zeros(total, np.uint64)
    for k in range(min(size, total)):
        summed[:total - k] += mix(words[k:] + np.uint64(k + 1))
    inside = np.zeros(total, bool)
    text_of = np.repeat(np.arange(len(counts)), counts)
    inside[np.arange(total) + size <= first_word[1:][text_of]] = True
    for text in short:
        run = words[first_word[text]:first_word[text + 1]]
        summed[first_word[text]] = mix(run + np.arange(1, len(run) + 1, dtype=np.uint64)).sum(dtype=np.uint64)
        inside[first_word[text]] = True
    kept = np.flatnonzero(inside)
    return mix(summed[kept]), np.searchsorted(kept, first_word)
