"""Repairs the structure of conversations with the fewest changes.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn, without blank,
repeated or cut-off texts.  Turns can be kept, given another role, deleted or inserted.  Each way through a
conversation is weighed by one integer: its high digits are the cost, its low digits the letters of the edits
in fixed places, so the least integer is the cheapest way and, among equals, the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
_DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}  # 0 fills the places that a turn leaves free
_LETTER = " DIKR"
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
# What may follow: nothing yet, a system turn, a user turn, an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SOUND_ENDS = (0, 3)
_SLOT = 9  # bits for the edits at one turn: two insertions at most, then its own
_BLOCK = 256
ROLES = {2: "user", 3: "assistant"}


@cache
def _edges(initial: str, deleted: bool, cut_off: bool) -> list[tuple[int, int, int, int]]:
    """The best edits at a turn between each two states: ``from, to, cost, digits``.

    ``initial`` '' stands for the end of the conversation.
    """
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(4):
        reached = [(start, 0, "")]
        for inserted in range(2):
            reached += [(after, cost + COST[INSERT], letters + INSERT) for state, cost, letters in reached
                        if len(letters) == inserted for role, after in _NEXT[state].items() if role != "s"]
        for state, cost, letters in reached:
            if not initial:
                ways = [(state, 0, "")] if state in _SOUND_ENDS else []
            else:
                ways = [(state, COST[DELETE], DELETE)]
                if not deleted:
                    ways += [(_NEXT[state][initial], cut_off, KEEP)] if initial in _NEXT[state] else []
                    ways += [(after, COST[REROLE] + cut_off, REROLE) for role, after in _NEXT[state].items() if role != "s"]
            for after, more, letter in ways:
                digits = 0
                for place in (letters + letter).ljust(3):
                    digits = digits << 3 | _DIGIT.get(place, 0)
                best[start, after] = min(best.get((start, after), (1 << 30, 0)), (cost + more, digits))
    return [(start, after, cost, digits) for (start, after), (cost, digits) in best.items()]


def _least(turns: list[tuple[str, bool, bool]], start: int) -> dict[int, int]:
    """The least weight of a way from ``start`` to each state it can end in."""
    high = _SLOT * len(turns)
    least = {start: 0}
    for k, turn in enumerate(turns, 1):
        reached: dict[int, int] = {}
        for before, after, cost, digits in _edges(*turn):
            if before in least:
                weight = least[before] + (cost << high) + (digits << high - _SLOT * k)
                if after not in reached or weight < reached[after]:
                    reached[after] = weight
        least = reached
    return least


def _joined(left: list[dict[int, int]], a: int, right: list[dict[int, int]], b: int) -> list[dict[int, int]]:
    """Least weights through two neighbouring blocks whose letters take ``a`` and ``b`` bits."""
    def both(x: int, y: int) -> int:
        return (((x >> a) + (y >> b) << a | x & (1 << a) - 1) << b) | y & (1 << b) - 1

    out: list[dict[int, int]] = []
    for ways in left:
        reached: dict[int, int] = {}
        for middle, x in ways.items():
            for after, y in right[middle].items():
                weight = both(x, y)
                if after not in reached or weight < reached[after]:
                    reached[after] = weight
        out.append(reached)
    return out


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> list[str]:
    """Letters of the edits at each turn (insertions before it, then its own), and those after the last.

    A turn is its role's initial, whether it has to go, and whether its text is cut off.  Long conversations
    are weighed in blocks, so that the integers stay short; neighbouring blocks are then joined in pairs.
    """
    turns = [*turns, ("", False, False)]
    if len(turns) <= _BLOCK:
        weight = min(_least(turns, 0).values())
    else:
        blocks = [turns[k:k + _BLOCK] for k in range(0, len(turns), _BLOCK)]
        parts = [([_least(block, start) for start in range(4)], _SLOT * len(block)) for block in blocks]
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [(_joined(*x, *y), x[1] + y[1]) for x, y in pairs] + (parts[-1:] if len(parts) % 2 else [])
        weight = min(parts[0][0][0].values())
    digits = f"{weight & (1 << _SLOT * len(turns)) - 1:0{3 * len(turns)}o}"
    letters = digits.translate({ord("0") + k: x for k, x in enumerate(_LETTER)})
    return [letters[k:k + 3].rstrip() for k in range(0, len(letters), 3)]


def _edit_rows(conv_id: object, turns: list[tuple[str, bool, bool]]) -> Iterator[tuple]:
    state, step = 0, 0
    for place, letters in enumerate(cheapest_edits(turns), 1):
        for letter in letters:
            step += 1
            if letter == KEEP:
                state = _NEXT[state][turns[place - 1][0]]
            elif letter != DELETE:
                state = 3 if state == 2 else 2
            yield conv_id, step, letter, None if letter == INSERT else place, ROLES[state] if letter in (INSERT, REROLE) else None


def _grouped(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, Iterator[list[tuple]]]]:
    """Conversations of a stream sorted by ``conv_id``: pieces of rows, each with its conversation."""
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        rows = list(zip(*(batch[c].to_pylist() for c in columns)))
        first = 0
        for k in range(1, len(ids) + 1):
            if k == len(ids) or ids[k] != ids[first]:
                yield ids[first], rows[first:k]
                first = k


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def fault(text: Column, seen: Column) -> Column:
    """A turn's first fault: ``blank``, ``duplicate``, ``truncated`` or null."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return (F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))


def edit_log(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken by ``turn`` (nulls first), then role and
    text, so repeated rows and equal numbers have a fixed order.  A null role or text reads as one space,
    rows without ``conv_id`` are one conversation, other columns are ignored.

    Returns ``conv_id, step, edit, turn, was_role, role, text, fault``: a row for each edit (D, I, K or R).
    Inserted turns have an empty text and neither ``turn`` nor ``was_role``; deleted ones keep their text
    here.  Texts stay in Spark's rows: a task holds three letters for each turn of one conversation.
    """
    space = F.lit(" ")
    rows = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"),
                        F.coalesce(turns["role"], space).alias("was_role"), F.coalesce(turns["text"], space).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "was_role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_order))
    alike = Window.partitionBy("conv_id", "was_role", "text").orderBy("place")
    rows = rows.withColumn("fault", fault(F.col("text"), F.row_number().over(alike) > 1))

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    to_weigh = rows.select("conv_id", "place", F.left("was_role", F.lit(1)).alias("initial"),
                           F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("deleted"),
                           F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("cut_off"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                id_type[:] = [batch.schema.field("conv_id").type]
                yield batch

        def edits() -> Iterator[tuple]:
            current, held = None, []
            for conv_id, piece in _grouped(noted(), ["initial", "deleted", "cut_off"]):
                if held and conv_id != current:
                    yield from _edit_rows(current, held)
                    held = []
                current = conv_id
                held += [(initial or " ", deleted, cut_off) for initial, deleted, cut_off in piece]
            if held:
                yield from _edit_rows(current, held)

        rows_out = edits()
        first = next(rows_out, None)
        if first is not None:
            schema = pa.schema([("conv_id", id_type[0]), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int32()),
                                ("new_role", pa.string())])
            yield from _in_batches((r for part in ([first], rows_out) for r in part), schema)

    edits = to_weigh.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        weighed, f"conv_id {conv_type}, step bigint, edit string, place int, new_role string")
    same = edits["conv_id"].eqNullSafe(rows["conv_id"]) & (edits["place"] == rows["place"])
    return edits.join(rows, same, "left").select(
        edits["conv_id"], "step", "edit", "turn", "was_role", F.coalesce("new_role", "was_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "fault")


def repaired_turns(log: DataFrame) -> DataFrame:
    """The sound conversations of an edit log: ``conv_id, turn, role, text``, numbered from 0."""
    kept = log.where(F.col("edit") != DELETE)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("step")) - 1
    return kept.select("conv_id", place.cast("bigint").alias("turn"), "role", "text")


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


class _Summary:
    """What one conversation's edits add up to; only digests and letters are kept."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = self.lines = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.letters: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit: str, turn: int | None, was_role: str | None, role: str, text: str, fault: str | None) -> None:
        self.letters.append(edit)
        self.cost += COST[edit] + (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
            if self.last_role is not None and self.last_role[:1] + was_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = was_role
        if edit != DELETE:
            self.digest.update(f"{'' if not self.lines else chr(10)}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()


def summarize(log: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: faults found, and what was done.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that can't follow each other,
    ``audit`` has the edits' letters and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    Conversations without edits have zeros, an empty audit and the digest of nothing.
    """
    conv_type = log.schema["conv_id"].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, id_type = None, None, pa.null()

        def out() -> pa.RecordBatch:
            values = [[v] for v in (current, *held.row())]
            types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return [pa.array(v, t) for v, t in zip(values, types)]

        names = ["conv_id", *(c.split()[0] for c in SUMMARY.split(", "))]
        for batch in batches:
            id_type, done = batch.schema.field("conv_id").type, []
            for conv_id, piece in _grouped(iter([batch]), ["edit", "turn", "was_role", "role", "text", "fault"]):
                if held is not None and conv_id != current:
                    done.append(out())
                    held = None
                current, held = conv_id, held or _Summary()
                for row in piece:
                    held.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*done)], names=names)
        if held is not None:
            yield pa.RecordBatch.from_arrays(out(), names=names)

    found = log.repartition("conv_id").sortWithinPartitions("conv_id", "step") \
        .select("conv_id", "edit", F.col("turn").cast("bigint").alias("turn"), "was_role", "role", "text", "fault") \
        .mapInArrow(summed, f"conv_id {conv_type}, {SUMMARY}")
    ids = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [c.split()[0] for c in SUMMARY.split(", ")]
    return ids.join(found, ids["conv_id"].eqNullSafe(found["conv_id"]), "left").select(
        ids["conv_id"], *[F.coalesce(found[c], F.lit(empty.get(c, 0))).alias(c) for c in columns])
