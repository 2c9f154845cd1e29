"""Language identification by known words, with character n-grams for the others.

A word that the training texts hold counts by its log frequency in each language.  Any other
word falls back to its character n-grams, the longest first, and to shorter ones while none is
known.  A text's language is the one with the highest sum over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm import corpus, encoding

UNDETERMINED = "und"
_LONGEST = 5


@dataclass
class LanguageModel:
    """Log frequencies in each language (columns of ``table``) of words and of character n-grams.

    ``words`` and ``grams`` give the row of each.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def rows_of(self, word: str) -> list[int]:
        """The rows to average for a lower-case word of letters: its own, or those of its longest known n-grams."""
        known = self.words.get(word)
        if known is not None:
            return [known]
        padded = f" {word} "
        for n in range(_LONGEST, 0, -1):
            found = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in self.grams]
            if found:
                return found
        return [-1]  # the last row is neutral

    def has_long_gram(self, word: str) -> bool:
        """Whether three of the word's characters in a row (with its ends) are known."""
        padded = f" {word} "
        return any(padded[i:i + 3] in self.grams for i in range(len(padded) - 2))

    def word_score(self, word: str) -> np.ndarray:
        """Log frequencies of a lower-case word made of letters only."""
        return self.table[self.rows_of(word)].mean(axis=0)


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """A row for each key with its log frequency in every language, half a count where it wasn't seen."""
    keys = {key: row for row, key in enumerate(sorted(set().union(*counts.values())))}
    table = np.full((len(keys), len(languages)), 0.5)
    for column, language in enumerate(languages):
        found = counts[language]
        table[[keys[key] for key in found], column] = list(found.values())
    return keys, np.log(table / [sum(counts[language].values()) + 1.0 for language in languages])


def learn_languages(docs: DataFrame, *, texts_per_language: int = 2_000, words_per_language: int = 20_000,
                    seed: int = 5) -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a ``lang``.

    About ``texts_per_language`` whole texts of each language are read, chosen by a hash of
    ``doc_id``, and the ``words_per_language`` most frequent words kept, so that the model has a
    fixed size for a given number of languages.  Without labelled rows the model knows no language.
    """
    labelled = docs.select("doc_id", docs["text"].alias("text"), docs["lang"].alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    read = labelled.where(draw < F.element_at(share, F.col("lang")))
    # Words are what white space separates, without anything but their letters.
    words = read.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts = (words.select("lang", F.regexp_replace("word", r"[^\p{L}]+", "").alias("word"))
              .where("word <> ''").groupBy("lang", "word").count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    kept: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= words_per_language).collect():
        kept[r["lang"]][r["word"]] = r["count"]
    grams: dict[str, Counter] = {lang: Counter() for lang in kept}
    for lang, found in kept.items():
        for word, count in found.items():
            padded = f" {word} "
            for n in range(1, _LONGEST + 1):
                for i in range(len(padded) - n + 1):
                    grams[lang][padded[i:i + n]] += count
    languages = sorted(kept)
    (word_rows, word_table), (gram_rows, gram_table) = (_log_frequencies(c, languages) for c in (kept, grams))
    table = np.concatenate((word_table, gram_table, np.zeros((1, len(languages))))).astype(np.float32)
    return LanguageModel(languages, word_rows, {g: len(word_rows) + row for g, row in gram_rows.items()}, table)


class _SeenWords(dict):
    """Rows of scores for the words seen so far, as they stand in the text; row 0 is for no letters."""

    def __init__(self, model: LanguageModel, most: int = 100_000):
        super().__init__()
        self.model, self.most = model, most
        self.scores = np.zeros((most + 1, len(model.languages)), np.float32)
        self.known = np.zeros(most + 1, bool)
        self.new: list[tuple[int, list[int]]] = []

    def __missing__(self, word: str) -> int:
        letters = (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()
        row = len(self) + 1 if letters else 0
        if row:
            self.new.append((row, self.model.rows_of(letters)))
            self.known[row] = letters in self.model.words or self.model.has_long_gram(letters)
        self[word] = row
        return row

    def _score_new(self) -> None:
        """Average the rows of all words met since the last call at once."""
        sizes = np.array([len(rows) for _, rows in self.new])
        parts = self.model.table[[row for _, rows in self.new for row in rows]]
        sums = np.add.reduceat(parts, np.cumsum(sizes) - sizes, axis=0)
        self.scores[[row for row, _ in self.new]] = sums / sizes[:, None]
        self.new = []

    def total(self, text: str) -> tuple[np.ndarray, float] | None:
        """The sum of the scores of a text's words, and the share of them that the model knows something of;
        None if it has no letter."""
        total, lettered, known = np.zeros(len(self.model.languages)), False, 0
        words = text.split()
        for start in range(0, len(words), self.most // 2):
            part = words[start:start + self.most // 2]
            if len(self) + len(part) >= self.most:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            if self.new:
                self._score_new()
            lettered = lettered or bool(rows.any())
            total += self.scores[rows].sum(axis=0, dtype=float)
            known += int(self.known[rows].sum())
        return (total, known / len(words)) if lettered else None


_FOUND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.float64())])


def identified(batches: Iterator[pa.Array], model: LanguageModel) -> Iterator[pa.Array]:
    """The columns of ``language_of`` for batches of texts, in a Python worker that keeps nothing of them afterwards."""
    encoding.worker_encoder.cache_clear()  # tasks that encoded texts leave theirs in the worker
    seen = _SeenWords(model)
    for texts in batches:
        found = []
        for value in texts:
            text = value.as_py()  # one at a time: as Python strings, a batch would be in memory twice
            scored = seen.total(text) if text and model.languages else None
            if scored is None:
                found.append((UNDETERMINED, 0.0, 0.0))
                continue
            total, known = scored
            share = np.exp(total - total.max())
            best = int(share.argmax())
            found.append((model.languages[best], float(share[best] / share.sum()), known))
        yield pa.array(found, _FOUND)
    seen = texts = value = text = found = None  # what is still held can't be given back
    corpus.give_back_memory()


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (the language's share of the likelihood, 0 to 1) and ``known`` (the
    share of the text's words that are known, or hold three letters in a row that are).

    A null text, a text without letters, or any text for a model that knows no language is
    ``und`` with score 0.
    """
    @F.arrow_udf("lang_pred string, score double, known double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from identified(batches, model)

    return identify.asNondeterministic()(text)  # else a filter on the result has it computed twice


def keep_identified(docs: DataFrame, model: LanguageModel, *, least_known: float = 0.25) -> DataFrame:
    """The rows of ``docs`` whose language can be told; a null ``lang`` is filled with it.

    Texts without letters go, and those of whose words the model knows less than ``least_known``: noise, and
    languages it has never seen.  A model that knows no language rejects nothing.  Repeated rows, extra
    columns and an empty table pass unchanged.
    """
    if not model.languages:
        return docs
    found = corpus.packed(docs, language_of(docs["text"], model).alias("found"))
    found = found.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.known") >= least_known))
    row = F.col(corpus.ROW)
    lang = F.coalesce(row["lang"], F.col("found.lang_pred")).alias("lang")
    return found.select(*[lang if c == "lang" else row[c].alias(c) for c in docs.columns])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = corpus.read_corpus(spark, tables_dir)
    aside = held_out(docs["doc_id"], 4, 2)
    model = learn_languages(docs.where(~aside))
    return (docs.select("doc_id", aside.alias("held_out"), language_of(docs["text"], model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
