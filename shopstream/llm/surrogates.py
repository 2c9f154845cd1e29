"""Replace personal data by surrogates: made-up values of the same kind, format, gender and script.

A surrogate depends on a secret key and on the value it replaces, so one value has one surrogate
in the whole corpus and mentions of a person still belong together.  Before texts are changed, the
surrogates of all values found are checked against each other and against the values
themselves; where two meet, one is drawn again.  So different values stay different, and no
surrogate is a value that the corpus holds.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus

# Given names that are recognized without a title or context, by script and gender; surrogates come from the same list.
GIVEN_NAMES = {
    ("latin", "f"): ("Anna Alice Barbara Carmen Charlotte Claire Elena Elizabeth Emma Greta Hannah Helga Ingrid Isabelle "
                     "Jennifer Julia Katharina Laura Linda Lucia Maria Martina Mary Monika Nathalie Patricia Sabine "
                     "Sarah Sophie Susan").split(),
    ("latin", "m"): ("Alejandro Andreas Antonio Carlos Charles Daniel David Diego Fernando Frank Georg Hans Henri James "
                     "Jean John Jorge Klaus Louis Matthias Michael Miguel Paul Peter Pierre Richard Robert Stefan "
                     "Thomas William").split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Александр Алексей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
_GENDERS = {name: key for key, names in GIVEN_NAMES.items() for name in names}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
_SYLLABLES = {"latin": ("ba be bor dal den dor fal gar hel kas kor lan len mar mer nor pel ran rik sal sol tan tor val "
                        "ver vin wel zan").split(),
              "cyrillic": "бо бел вар гор дол зим кор кра лав лож мир мол нов пол руд сав сол тар фед чер".split()}

# Words around a name that tell that it is a person's, whatever the name.
_INTRODUCTIONS = ("[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут")
_PERSONAL_VERBS = ("said|says|wrote|told|asked|replied|married|was born|lives in|sagte|schrieb|wurde geboren|a dit|est née?|"
                   "dijo|nació|сказала?|написала?|родил(?:ся|ась)")
# Capitalized words before such verbs that are no names of people.
_NO_PERSON = ("The|This|That|These|Our|Their|His|Her|My|Der|Die|Das|Le|La|Les|El|Los|Las|"
              r"\w+ (?:House|Court|Police|Bank|Ministry|Department|University|Company|Group|Council|Agency|Times|Post)")

_NAME = r"(?:[A-Z]['’])?[^\W\d_a-zà-ÿа-я]\w*[^\W\d_]"
_NEXT_NAME = rf"(?:-| (?:[A-ZА-Я]\. ?){{0,2}}(?:(?:van|von|de|del|der|den|la) ){{0,2}}){_NAME}"
# What is looked for, the most specific first; the named group is the part that is replaced.
_EMAIL = r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
_ALL_OTHERS = "|".join((
    r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,9}[=:]\s*[\"']?(?P<secret>[\w+/-]{8,})",
    r"\b(?P<access_key>AKIA[0-9A-Z]{16})\b",
    r"(?<![\w.])(?P<address>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)",
    r"\b(?P<account>[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?)\b",
    r"(?<![\w+.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])",
    r"(?<![\w-])(?P<social>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![\w+])(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?|\d{3}[ .-](?=\d{3}[ .-]\d{4}\b))"
    r"\d{2,4}(?:[ .-]?\d{2,4}){1,4})(?!\w)",
    rf"\b(?:(?:{'|'.join(TITLES)})\.? )+(?P<titled>{_NAME}(?:{_NEXT_NAME}){{0,2}})\b",
    rf"\b(?P<listed>(?:{'|'.join(_GENDERS)})(?:{_NEXT_NAME}){{1,2}})\b",
    rf"\b(?:{_INTRODUCTIONS}) (?P<introduced>{_NAME}(?:{_NEXT_NAME}){{0,2}})\b",
    rf"\b(?!(?:{_NO_PERSON})\b)(?P<speaking>{_NAME}(?:{_NEXT_NAME}){{1,2}})(?= (?:{_PERSONAL_VERBS})\b)",
))
# Most characters are white space or small letters that none of the others starts with: these are passed over at once.
_OTHERS = rf"(?=[^b-hklnoqru-z\s])(?:{_ALL_OTHERS})"
_FINDER, _FINDER_WITHOUT_EMAIL = re.compile(f"{_EMAIL}|{_OTHERS}"), re.compile(_OTHERS)
_NAME_PART = re.compile(rf"\b{_NAME}")
# Texts that can hold any of these; the others are passed on without a search.  The first character is
# looked at before anything else, as this runs over every character of the corpus.  Java looks up characters
# that a class lists (up to ÿ) in one table, but compares with each range and with each class like \s in turn.
_FIRST = "0123456789@=:" + "".join(map(chr, [*range(ord("A"), ord("Z") + 1), *range(ord("À"), ord("Þ") + 1)])) + "ЁА-Я"
_SUSPECT = (rf"(?=[{_FIRST}])(?:[0123456789@]|[=:](?<=(?i:password|passwd|secret|token|api[_-]?key)\s{{0,9}}[=:])"
            rf"|(?<!\w)(?:{'|'.join([*TITLES, *_GENDERS])})(?!\w)|(?<=(?:{_INTRODUCTIONS}) )"
            rf"|[^ \t\n\x0B\f\r.,;:!?]++ (?:{_PERSONAL_VERBS})(?!\w))")
_PEOPLE = ("titled", "listed", "introduced", "speaking")


def _name_kind(name: str) -> str:
    """Listed given names have surrogates of their gender; all other names are treated as family names."""
    return "given" if name in _GENDERS else "family"


def _canonical(kind: str, value: str) -> str:
    """The same for all ways to write a value."""
    if kind == "email":
        return value.lower()
    if kind == "phone" and value[0] == "+":
        country, _, rest = re.split(r"([ .(-]|$)", value, maxsplit=1)
        return f"{country}-{re.sub(r'\D', '', rest)}"
    if kind in ("card", "phone", "account"):
        return "".join(c for c in value if c.isalnum())
    return value


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of all personal data in ``text``, in order.

    Every part of a person's name is found wherever it stands in the text.
    """
    found = []
    for match in (_FINDER if "@" in text else _FINDER_WITHOUT_EMAIL).finditer(text):
        kind = match.lastgroup
        if kind in _PEOPLE:
            found += [(*m.span(), _name_kind(m[0]), m[0]) for m in _NAME_PART.finditer(text, *match.span(kind))]
        else:
            found.append((*match.span(kind), kind, _canonical(kind, match[kind])))
    names = {value for _, _, kind, value in found if kind in ("given", "family")}
    if names:
        taken = {start for start, *_ in found}
        alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, reverse=True)))})\b")
        found += [(*m.span(), _name_kind(m[0]), m[0]) for m in alone.finditer(text) if m.start() not in taken]
    found.sort()
    return [f for i, f in enumerate(found) if not i or f[0] >= found[i - 1][1]]


def _redrawn(value: str, draw: random.Random) -> str:
    """Every digit by a digit and every letter by a letter of its case, hexadecimal ones by such."""
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    return "".join(draw.choice("0123456789") if c.isdigit() else draw.choice(letters) if c.islower()
                   else draw.choice(letters.upper()) if c.isupper() else c for c in value)


def _check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` a valid card number."""
    doubled = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value; another one for each ``attempt``."""
    digest = hashlib.blake2b(f"{kind}\0{attempt}\0{value}".encode(), key=key.encode()[:64]).digest()
    draw = random.Random(digest)
    if kind == "email":
        name = _redrawn(value.split("@")[0], draw)
        return f"{name}@{''.join(draw.choices('bcdfghklmnprstvz', k=6 + attempt))}.example.{draw.choice(['com', 'net', 'org'])}"
    if kind == "address":
        return ".".join(str(draw.randint(1, 254)) for _ in range(4))
    if kind == "access_key":
        return value[:4] + _redrawn(value[4:], draw)
    if kind == "card":
        body = value[0] + _redrawn(value[1:-1], draw)
        check = int(_check_digit(body))
        return body + str(check if value[-1] == _check_digit(value[:-1]) else (check + draw.randint(1, 9)) % 10)
    if kind == "account":
        return value[:2] + _redrawn(value[2:], draw)
    if kind == "given":
        names = GIVEN_NAMES[_GENDERS[value]]
        order = random.Random(hashlib.blake2b(str(_GENDERS[value]).encode(), key=key.encode()[:64]).digest())
        ring = order.sample(names, len(names))  # each name takes the next: no two take the same
        return ring[(ring.index(value) + 1) % len(ring)]
    if kind == "family":
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        name = "".join(draw.choices(_SYLLABLES[script], k=3 + attempt // 2))
        ending = re.search("(ова|ева|ина|ая|ов|ев|ин|ий)$", value) if script == "cyrillic" else None
        name += ending[0] if ending else ""
        return name.upper() if value.isupper() and len(value) > 1 else name.capitalize()
    if kind == "phone" and value[0] == "+":
        country, _, rest = value.partition("-")
        return f"{country}-{_redrawn(rest, draw)}" if rest else country[:2] + _redrawn(country[2:], draw)
    return _redrawn(value, draw)


def _formatted(kind: str, written: str, new: str) -> str:
    """A canonical surrogate written as the value was: with its separators, or its capitals."""
    if kind in ("card", "phone", "account"):
        left = filter(str.isalnum, new)
        return "".join(next(left) if c.isalnum() else c for c in written)
    return new.upper() if kind == "email" and written.isupper() else new


def _entities(text: Column) -> Column:
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": v} for k, v in sorted({f[2:] for f in find_entities(t)})])

    return found(text)


def surrogate_table(values: DataFrame, key: str, most_attempts: int = 40) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``kind, value``, no two alike and none among the values."""
    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, found: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kinds, found, attempts)], dtype=object)

    attempt = F.lit(0)
    table = session.materialize(values.withColumn("attempt", attempt).withColumn("surrogate", drawn("kind", "value", "attempt")))
    for _ in range(most_attempts):
        # Given names map one to one onto their own list, so they meet only known names.
        checked = table.where("kind <> 'given'")
        first = checked.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        held = checked.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("held"))
        checked = checked.join(first, ["kind", "surrogate"]).join(held, ["kind", "surrogate"], "left")
        again = F.col("held").isNotNull() | (F.col("first.value") != F.col("value"))
        again = session.materialize(checked.where(again).select("kind", "value", F.lit(True).alias("again")))
        if again.isEmpty():
            return table.select("kind", "value", "surrogate")
        table = table.join(again, ["kind", "value"], "left")
        attempt = F.col("attempt") + F.when(F.col("again"), 1).otherwise(0)
        table = session.materialize(table.select("kind", "value", attempt.alias("attempt"))
                                    .withColumn("surrogate", drawn("kind", "value", "attempt")))
    raise RuntimeError("surrogates still collide; there are too few of a format")


def replace_personal_data(docs: DataFrame, *, key: str) -> DataFrame:
    """The rows of ``docs`` with surrogates in ``text``; everything else in them stays as it is.

    Null and empty texts, and texts without personal data, are returned unchanged, and so are extra
    columns.  Repeated rows stay repeated.  Only texts that may hold personal data are shuffled.
    """
    suspect = F.coalesce(docs["text"].rlike(_SUSPECT), F.lit(False))
    row, text = F.col(corpus.ROW), F.col(f"{corpus.ROW}.text")
    text_key = F.concat_ws(" ", F.xxhash64(docs["text"]), F.xxhash64(F.lit(1), docs["text"]), F.length(docs["text"]))
    searched = corpus.packed(docs.where(suspect), text_key.alias("key"))
    found = session.materialize(searched.select("key", _entities(text).alias("found"))
                                .where(F.size("found") > 0).dropDuplicates(["key"]))
    mentions = found.select("key", F.inline("found"))
    table = session.materialize(surrogate_table(mentions.select("kind", "value").distinct(), key))
    of_text = (mentions.join(corpus.broadcast_if_small(table), ["kind", "value"]).groupBy("key")
               .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("replacements")))

    @F.pandas_udf("string")
    def replaced(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, tables in batches:
            yield pd.Series([_replace(t, r) for t, r in zip(texts, tables)], dtype=object)
        corpus.give_back_memory()

    changed = searched.join(of_text, "key", "left")
    changed = changed.withColumn("new_text", replaced(text, "replacements")).select(
        *[F.col("new_text").alias(c) if c == "text" else row[c].alias(c) for c in docs.columns])
    return docs.where(~suspect).unionByName(changed)


def _replace(text: str, replacements) -> str:
    if replacements is None:
        return text
    new = {(r["kind"], r["value"]): r["surrogate"] for r in replacements}
    parts, done = [], 0
    for start, end, kind, value in find_entities(text):
        parts += [text[done:start], _formatted(kind, text[start:end], new[kind, value])]
        done = end
    return "".join([*parts, text[done:]])


def surrogate_key() -> str:
    """The secret from the environment variable SURROGATE_KEY; without it surrogates can be guessed."""
    return os.environ.get("SURROGATE_KEY", "")


def replace_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with surrogates for personal data."""
    return replace_personal_data(corpus.read_corpus(spark, tables_dir), key=surrogate_key())
