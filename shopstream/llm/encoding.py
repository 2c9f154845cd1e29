"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library.

Both kinds of byte-pair files used here never merge across white space, so a text's ids are
the ids of its words in a row.  Words repeat: each different word of a batch of texts is looked up
or encoded once, and the texts' ids are gathered from those.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstream.llm import hashing

ID_TYPE = np.dtype("<u4")
# White space beyond ASCII, as the number that its two or three UTF-8 bytes make.
_WIDE_SPACE = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_ASCII_SPACE = np.array([chr(b).isspace() and b < 0x80 for b in range(256)])
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Few different words at a time: their table stays in the processor's cache, and no task holds much beside its texts.
BATCH_BYTES = 4 << 20
WORDS_AT_ONCE = 10_000


def _listed(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order for those from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


class _WordIds:
    """Ids of words (UTF-8) seen lately, a space before them included, as unsigned 32-bit bytes.

    Words seen before the last ``most`` new ones are forgotten, unless they were met again since.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer, most: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.most, self.newer, self.older = tokenizer, most, {}, {}
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.with_space = len(tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]) == 2
        # The merges alone, for many words with a line feed between them.
        self.merges = Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Split(chr(self.letters[10]), "isolated")
        self.line_feed, = self.merges.encode(chr(self.letters[10])).ids

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def look_up(self, words: pa.Array) -> list[bytes]:
        """The ids of each of some different words (a binary column)."""
        if len(self.newer) >= self.most:
            self.older, self.newer = self.newer, {}
        keys = _listed(words)
        found = list(map(self.newer.get, keys))
        new = []
        for at in [at for at, ids in enumerate(found) if ids is None]:
            ids = self.older.get(keys[at])
            if ids is None:
                new.append(at)
            else:
                self.newer[keys[at]] = found[at] = ids
        for first in range(0, len(new), WORDS_AT_ONCE):
            some = new[first:first + WORDS_AT_ONCE]
            for at, ids in zip(some, self._encoded_words(words.take(pa.array(some)).cast(pa.large_string())), strict=True):
                self.newer[keys[at]] = found[at] = ids
        return found

    def _encoded_words(self, words: pa.Array) -> list[bytes]:
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        # One run of letters: straight to the merges, without the steps that find such runs.
        runs = words if self.with_space else pc.utf8_ltrim(words, " ")
        runs = _listed(pc.if_else(plain, pc.utf8_lower(runs) if self.lower else runs, None))
        merged = self._merged(sorted({run for run in runs if run is not None}))
        return [self._encoded(words[at].as_py()) if run is None else merged[run] for at, run in enumerate(runs)]

    def _merged(self, runs: list[str]) -> dict[str, bytes]:
        if not runs:
            return {}
        text = "\n".join([*runs, ""]).encode().decode("latin-1").translate(self.letters)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE)
        stops = np.flatnonzero(ids == self.line_feed) * ID_TYPE.itemsize
        starts, ids = [0, *(stops[:-1] + ID_TYPE.itemsize).tolist()], ids.tobytes()
        return {run: ids[start:stop] for run, start, stop in zip(runs, starts, stops.tolist(), strict=True)}


def _is_space(data: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """Whether the character before (``step`` -1) or after (1) each place is white space."""
    near = data[at + step]
    space = _ASCII_SPACE[near]
    wide = np.flatnonzero(near >= 0x80)
    first, second, third = (data[np.clip(at[wide] + n, 0, len(data) - 1)].astype(np.int32)
                            for n in ((1, 2, 3) if step > 0 else (-3, -2, -1)))
    two = (first << 8) | second if step > 0 else (second << 8) | third
    space[wide] = np.isin(two, _WIDE_SPACE) | np.isin((first << 16) | (second << 8) | third, _WIDE_SPACE)
    return space


def _word_starts(data: np.ndarray, offsets: np.ndarray, opening: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: at single spaces and line feeds inside them, and
    between a letter and a sign, as tokenizers never join those.

    ``opening`` tells which bytes are signs to cut before, ``closing`` which are signs to cut behind.  How
    tokenizers group other white space depends on what surrounds it, so it is never cut.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[~edge[at] & ~edge[at + 1]]
    at = at[~_is_space(data, at, -1) & ~_is_space(data, at, 1)]
    edge[at] = True
    edge[at[data[at] == 10] + 1] = True  # a line feed is a piece of its own, a space goes with the word behind it
    letter = _LETTER[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]  # the signs for times and divided by
    letter[latin + 1] = True  # its last byte
    edge[1:-1] |= letter[:-1] & opening[data[1:]]
    letter[latin + 1], letter[latin] = False, True  # its first byte
    edge[1:-1] |= closing[data[:-1]] & letter[1:]
    return np.flatnonzero(edge)


class TextEncoder:
    """Encodes texts exactly as the tokenizer file does.

    The name of a special token in a text becomes that token, as the library does by default;
    ``special_names=False`` reads it as plain text.  ``most_words`` bounds the memory for
    remembered words; it doesn't change any result.
    """

    def __init__(self, tokenizer_file: str, *, special_names: bool = True, most_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = not special_names
        self._words = _WordIds(tokenizer, most_words)
        # Names of special tokens stay whole, and an apostrophe with the letters behind it.
        names = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self._signs = [np.isin(np.arange(256), [b for b in _SIGNS if b not in inner])
                       for inner in (b"".join(n[1:] for n in names), b"'" + b"".join(n[:-1] for n in names))]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit bytes; none for null."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The same for every text of an Arrow column, in order."""
        data, offsets = hashing.text_bytes(texts)
        for first, last in hashing.slices(offsets, BATCH_BYTES):
            begin = offsets[first]
            yield from self._encoded(np.ascontiguousarray(data[begin:offsets[last]]), offsets[first:last + 1] - begin)

    def _encoded(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        starts = _word_starts(data, offsets, *self._signs)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        known = self._words.look_up(pieces.dictionary.cast(pa.large_binary()))
        stops = np.cumsum(np.fromiter(map(len, known), np.int64, len(known))) // ID_TYPE.itemsize
        words = pa.LargeListArray.from_arrays(np.concatenate(([0], stops)), np.frombuffer(b"".join(known), ID_TYPE))
        found = pc.take(words, pieces.indices)
        ids = memoryview(found.values.to_numpy()).cast("B")
        bounds = found.offsets.to_numpy()[np.searchsorted(starts, offsets)] * ID_TYPE.itemsize
        for start, stop in zip(bounds[:-1], bounds[1:]):
            yield bytes(ids[start:stop])


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> TextEncoder:
    """An encoder that stays with its Python worker, so that later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_file)
