"""Periodic runs and the repair of conversations, against plain versions of the same rules."""

import hashlib
import heapq
import random

import numpy as np

from shopstream.llm import conversations, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_texts():
    draw = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 6)):
            n, kinds = draw.choice([0, 1, 23, 24, 25, 40, 80, 200]), draw.choice([1, 2, 3, 50])
            text = [draw.randrange(kinds) for _ in range(n)]
            for _ in range(draw.randint(0, 3) if n > 30 else 0):
                start = draw.randrange(n)
                period, stop = draw.randint(1, max(1, (n - start) // 3)), draw.randint(start, n)
                text[start:stop] = [text[start + k % period] for k in range(stop - start)]
            texts.append(text)
        first = np.cumsum([0, *map(len, texts)])
        runs, owners = periodic_runs.find_runs(np.array([w for t in texts for w in t], np.uint64), first)
        assert [[tuple(r) for r in runs[owners == k]] for k in range(len(texts))] == [plain_runs(t) for t in texts]


def test_collapsed_texts(spark):
    # Texts made up for this test.
    rows = [(1, "start " + "a b c " * 10 + "end", 0), (2, None, 0), (3, "", 0), (4, " \n ", 0), (5, "x\ty\nz", 0), (5, "x\ty\nz", 0),
            (None, "w " * 30, 0), (7, "w " * 23, 0), (8, "long" * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {(r.doc_id, r.collapsed[:20]): [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs).collect()}
    assert found == {(1, "start a b c end"): [(1, 30, 3)], (2, ""): [], (3, ""): [], (4, ""): [], (5, "x y z"): [], (None, "w"): [(0, 30, 1)],
                     (7, "w w w w w w w w w w "): [], (8, "long" * 5): []}
    digests = {r.doc_id: r for r in periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect()}
    assert (digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 30, 3, 10_000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"1,30,3\n").hexdigest()
    assert digests[2].start is None and digests[2].collapsed_sha256 == hashlib.sha256().hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def plain_edits(turns):
    """Search by cost, then letters."""
    waiting = [(0, "", 0, 0)]
    while True:
        cost, letters, at, state = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return letters
        after = [(r, FOLLOWS[state][r]) for r in "ua" if r in FOLLOWS[state]]
        for _, then in after:
            heapq.heappush(waiting, (cost + 2, letters + "I", at, then))
        if at < len(turns):
            initial, deleted, cut_off = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, state))
            if not deleted:
                for _, then in after:
                    heapq.heappush(waiting, (cost + cut_off + 2, letters + "R", at + 1, then))
                if initial in FOLLOWS[state]:
                    heapq.heappush(waiting, (cost + cut_off, letters + "K", at + 1, FOLLOWS[state][initial]))


def test_cheapest_edits(monkeypatch):
    draw = random.Random(7)
    for _ in range(300):
        turns = [(draw.choice("suat"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randint(0, 6))]
        for block in (2, 3, 256):  # also in blocks that are joined
            monkeypatch.setattr(conversations, "_BLOCK", block)
            assert "".join(conversations.cheapest_edits(turns)) == plain_edits(turns)


def test_repaired_conversations(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 5, "user", " \t"),
            (2, None, None, None), (3, 0, "assistant", "Yes."), (4, 0, "user", "Why"), (4, 1, "assistant", "Because."),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (6, 2, "user", "Same."), (6, 2, "user", "Same.")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id bigint, turn bigint, role string, text string, step int")
    log = conversations.edit_log(turns)
    known = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id bigint"))
    found = {r.conv_id: tuple(r)[1:8] for r in conversations.summarize(log, known).collect()}
    assert found == {1: (1, 1, 1, 0, 1, 6, "KKKDD"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 1, 0, 1, "KK"),
                     None: (0, 0, 0, 0, 0, 0, "KK"), 6: (0, 0, 1, 0, 1, 5, "KDI"), 99: (0, 0, 0, 0, 0, 0, "")}
    repaired = {}
    for r in conversations.repaired_turns(log).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert repaired[1] == [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")]
    assert repaired[3] == [(0, "user", ""), (1, "assistant", "Yes.")] and 2 not in repaired
    assert conversations.summarize(conversations.edit_log(turns.limit(0)), turns.limit(0)).count() == 0
