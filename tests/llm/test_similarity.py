"""Near duplicates, repeated strings, components and neighbours, against brute force."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.llm import near_duplicates, neighbours, repeats
from shopstream.llm.components import connected_components
from shopstream.llm.suffixes import common_prefixes, sort_suffixes


def groups(nodes, links):
    """The smallest member of each node's group."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_components(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(150)] + [(7, 7), (900, 900)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == groups(nodes, [p for p in links if p[0] != p[1]])
    assert len(found) == len(nodes)


def near_copies(draw):
    """Made-up texts with near copies at all distances, a large group of them and a shared passage."""
    def prose(n):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    texts = []
    for _ in range(40):
        text = prose(draw.randrange(30, 120))
        texts += [text] + [[w if draw.random() > rate else "new" + str(draw.random()) for w in text] for rate in (0, 0.01, 0.03, 0.06)]
    common, passage = prose(80), prose(40)
    texts += [[w if draw.random() > 0.01 else "x" + str(draw.random()) for w in common] for _ in range(60)]
    texts += [prose(60) + passage for _ in range(60)]
    return [" ".join(t) for t in texts] + [None, "", " \n", "few words", "few words", "few other words"]


@pytest.mark.parametrize("block", [400, 16])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", block)
    texts = near_copies(random.Random(8))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, set_id string")
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, recall=1 - 1e-7).collect()}
    assert {i: r.class_id for i, r in found.items()} == groups(range(len(texts)), links)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in links) for i in range(len(texts))}


def test_one_of_each_near_duplicate_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(3, text, 1), (2, text, 1), (2, text, 1), (None, text, 1), (5, None, 1), (6, None, 1), (7, "other words", 1), (None, "alone", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5, 6, 7]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.binary(min_size=8, max_size=120).map(lambda b: bytes(x % 3 for x in b)), st.integers(0, 2 ** 32))
def test_suffixes_in_order(data, seed):
    depth, array = 6, np.frombuffer(data, np.uint8)
    wanted = np.random.default_rng(seed).random(len(array)) < 0.6
    wanted[len(array) - depth + 1:] = False
    order = sort_suffixes(array, wanted, depth)
    assert sorted(order) == np.flatnonzero(wanted).tolist()
    prefixes = [data[i:i + depth] for i in order]
    assert prefixes == sorted(prefixes)
    shared = [next((i for i in range(depth) if a[i] != b[i]), depth) for a, b in zip(prefixes, prefixes[1:])]
    assert common_prefixes(array, order, depth).tolist() == shared


@pytest.mark.parametrize("segments_per_task", [8_000, 3])
def test_repeated_strings(spark, monkeypatch, segments_per_task):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_TASK", segments_per_task)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 3_000)
    draw, length = random.Random(2), 50

    def prose(n):
        return "".join(draw.choice("abcdé fgh\n") for _ in range(n))

    passages = [prose(n) for n in (49, 50, 51, 80, 300)]
    texts = [prose(draw.randrange(200)) + draw.choice(passages) + prose(draw.randrange(200)) for _ in range(60)]
    texts += [texts[0], texts[0], "a" * 400, None, "", "short", prose(9000) + passages[4] + prose(2000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    found = repeats.repeated_spans(docs, length).select("row.doc_id", "spans", repeats.kept_digest("row.text", "spans").alias("digest"))
    data = [(t or "").encode() for t in texts]
    starts = {}
    for i, d in enumerate(data):
        for at in range(len(d) - length + 1):
            starts.setdefault(d[at:at + length], []).append((i, at))
    gone = [bytearray(len(d)) for d in data]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at:at + length] = b"\1" * length
    for row in found.collect():
        kept = bytes(b for b, g in zip(data[row.doc_id], gone[row.doc_id]) if not g)
        assert row.digest == hashlib.sha256(kept).hexdigest()
        assert len(row.spans) == len([s for s in bytes(gone[row.doc_id]).split(b"\0") if s])
    assert repeats.repeated_spans(docs.limit(0), length).count() == 0


def test_a_line_in_very_many_texts_does_not_fill_a_task(spark, monkeypatch):
    sort = repeats._repeated_starts

    def checked(rows, length):
        assert len(rows) < 60, "a task got the segments of all texts"
        return sort(rows, length)

    monkeypatch.setattr(repeats, "SEGMENTS_PER_TASK", 20)
    monkeypatch.setattr(repeats, "_repeated_starts", checked)
    draw = random.Random(3)
    around = ["".join(draw.choices("abcdefgh ", k=300)) for _ in range(160)]
    line = " This line stands in all of the texts, and what stands around it is different in each of them, so it is not repeated. "
    texts = [a + line + b for a, b in zip(around[::2], around[1::2])]
    texts.append(texts[0][:320] + texts[1][320:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.repeated_spans(docs).select("row.doc_id", "spans").collect()}
    shared = 300 + len(line)
    assert found.pop(0) == [(0, shared)] and found.pop(1) == [(300, shared + 300)] and found.pop(80) == [(0, shared + 300)]
    assert not any(found.values())


def exact(vectors, k, step=100):
    found = set()
    for query in vectors:
        if query[0] % step == 0:
            near = sorted((float(np.linalg.norm(np.array(v, float) - np.array(query[1], float))), i) for i, v in vectors if i != query[0])
            found |= {(query[0], rank + 1, i) for rank, (_, i) in enumerate(near[:k])}
    return found


def test_neighbours_of_a_small_table_are_exact(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, np.float32(draw.normal(size=8)).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(60)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [None] + [1.0] * 7), (1300, [float("nan")] * 8), (1400, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id bigint, embedding array<float>, leaf int")
    found = neighbours.nearest_neighbours(table)
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == exact(vectors, 10)
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0
    few = neighbours.nearest_neighbours(table.where("vec_id < 3")).collect()
    assert len(few) == 2


def test_neighbours_recall(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v) for i, v in enumerate(np.float32(draw.normal(size=(6000, 16)) + 3 * draw.integers(0, 2, (6000, 1))).tolist())]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").select("*", F.lit(1).alias("ids"))
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, candidates=3000, sample_rows=2000).collect()}
    wanted = {(q, v) for q, _, v in exact(vectors, 10)}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_a_query_looks_through_no_more_leaves_in_a_large_table(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = [(i, v) for i, v in enumerate(np.float32(draw.normal(size=(4000, 8))).tolist())]
    grown = []
    grow = neighbours.grow_forest
    monkeypatch.setattr(neighbours, "grow_forest", lambda *a: grown.append(grow(*a)) or grown[-1])
    monkeypatch.setattr(neighbours, "LEAVES_PER_TREE", 10, raising=False)
    monkeypatch.setattr(neighbours, "VECTORS_PER_PART", 150)
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>"), leaf_size=5)
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == exact(vectors, 10)
    assert len(grown[0].shares) <= 12 * 40


def test_strings_of_crowded_anchors_are_not_stored(spark, monkeypatch):
    # Made-up texts: one line with other text around it each time.
    line = "".join(chr(97 + i * i % 26) for i in range(230))
    docs = spark.createDataFrame([(i, f"{i * 7919:060d}{line}{i * 104729:060d}") for i in range(12)], "doc_id bigint, text string")
    stored, keep = [], repeats.session.materialize
    monkeypatch.setattr(repeats, "SEGMENTS_PER_TASK", 4)
    monkeypatch.setattr(repeats.session, "materialize", lambda df: (stored.append(df.columns), keep(df))[1])
    found = repeats.repeated_spans(docs).select("spans").collect()
    assert all(len(r.spans) == 1 and r.spans[0].stop - r.spans[0].start >= 230 for r in found)
    assert len(stored) == 3 and not any("digest" in columns for columns in stored)
