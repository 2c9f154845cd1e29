"""Find near duplicates: texts whose sets of five-word shingles are similar, by a chosen-path join.

Sets are split recursively on sampled shared tokens: a node of the recursion picks coordinates
of the sets' min-hash sketches, and sets go on together when the token sampled there is the
same.  Small nodes are compared by brute force.  Nodes that a split hardly makes smaller hold sets
that really are alike; they are compared too, in blocks.  Independent runs are repeated until a
pair at the threshold is met with the target probability.

Texts with the same set count as one set throughout, so copies cost nothing extra.  Inside a
node, sketches rule out sets without a likely partner; only the others' shingles are compared,
exactly.  No list of pairs leaves a task: it returns each set's number of links and a link to the
smallest set it is connected to.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus, hashing
from shopstream.llm.components import connected_components

SHINGLE_WORDS = 5
SKETCH = 32
SETS_PER_BLOCK = 400
ROWS_PER_TASK = 4_000
_DRAWS = hashing.mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _text_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's shingle hashes, with repeats; none for a text without words."""
    data, offsets = hashing.text_bytes(texts)
    for first, last in hashing.slices(offsets):
        part, ends = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, stops, first_word = hashing.word_bounds(part, ends)
        words = hashing.range_hashes(hashing.prefix_hashes(part), starts, stops)
        shingles, first_shingle = hashing.windows(words, first_word, SHINGLE_WORDS)
        for a, b in zip(first_shingle, first_shingle[1:]):
            yield shingles[a:b]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the shingle that comes first in that coordinate's random order."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # a long text in parts that stay in the cache
        np.minimum(least, (shingles[at:at + 4096] * _DRAWS[:, None]).min(axis=1), out=least)
    return least.view(np.int64)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.lit(SHINGLE_WORDS), text)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, set_id, sketch`` for every row of ``docs``; no set for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = [], []
            for shingles in _text_shingles(batch["text"]):
                if not len(shingles):
                    ids.append(None)
                    sketches.append(None)
                    continue
                distinct = np.unique(shingles)
                ids.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
                sketches.append(_sketch(distinct))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "set_id", "sketch"])
        corpus.give_back_memory()

    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), _text_key(docs["text"]).alias("text_key"),
                        docs["text"].alias("text"))
    return texts.mapInArrow(sign, "doc_id bigint, text_key bigint, set_id binary, sketch array<bigint>")


def runs_for(recall: float, threshold: float) -> int:
    """How many runs meet a pair at the threshold with probability ``recall``.

    A node has two children, and a pair goes on to each with a probability of its similarity; the
    chance that no child holds it, however deep, is the fixed point below.
    """
    lost = 0.0
    for _ in range(200):
        lost = (1 - threshold * (1 - lost)) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold * (1 - lost)))


def chosen_nodes(sets: DataFrame, runs: int, most_levels: int = 12) -> DataFrame:
    """``set_id, node``: the nodes to compare by brute force (``sets``: ``set_id, sketch``).

    A node is final when it has at most ``SETS_PER_BLOCK`` sets, or more than half of the sets of
    the node it comes from.
    """
    def sampled(path: Column) -> Column:
        at = F.pmod(path, F.lit(SKETCH)).cast("int") + 1
        return F.xxhash64(path, F.element_at("sketch", at))

    start = F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda run: sampled(F.xxhash64(run)))
    paths = sets.select("set_id", "sketch", F.explode(start).alias("node"), F.lit(None).cast("bigint").alias("above"))
    final: DataFrame | None = None
    for level in range(most_levels):
        paths = session.materialize(paths)
        sizes = paths.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        sized = paths.join(sizes, "node")
        done = (F.col("n") <= SETS_PER_BLOCK) | (F.col("n") * 2 > F.coalesce("above", F.lit(2 ** 62)))
        if level == most_levels - 1:
            done = F.lit(True)
        found = sized.where(done).select("set_id", "node")
        final = found if final is None else final.unionByName(found)
        paths = sized.where(~done).select(
            "set_id", "sketch", F.explode(F.array(*[sampled(F.xxhash64("node", F.lit(c))) for c in (0, 1)])).alias("node"),
            F.col("n").alias("above"))
        if paths.isEmpty():
            break
    # Runs often meet in the same sets; a node whose sets are those of another adds nothing.
    final = session.materialize(final)
    members = final.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("y"))
    return final.join(members.groupBy("n", "x", "y").agg(F.min("node").alias("node")).select("node", "n"), "node")


def _compared(nodes: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``compare`` for every two blocks of a node; nodes of one block call it once.

    ``compare`` gets the rows of a block pair, with a column ``side``: 0 and 1 for the two blocks, or
    2 for all rows of a single block, which are to be compared with each other.
    """
    blocks = F.ceil(F.col("n") / SETS_PER_BLOCK).cast("int")
    rows = (nodes.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("set_id", "node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    rows = rows.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0)
                       .otherwise(1).alias("side"))
    # Small nodes share a task; two blocks of a large one fill a task by themselves.
    tasks = max(1, math.ceil((nodes.agg(F.sum(blocks)).first()[0] or 0) / ROWS_PER_TASK))
    task = F.when(F.col("blocks") > 1, F.xxhash64("node", "low", "high")).otherwise(F.pmod(F.xxhash64("node"), F.lit(tasks)))

    def each(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node", "low", "high"], kind="stable")
        keys = rows[["node", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        found = [compare(rows.iloc[a:b]) for a, b in zip([0, *cuts], [*cuts, len(rows)]) if b - a > 1]
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return rows.withColumn("task", task).groupBy("task").applyInPandas(each, schema)


def _to_compare(side: np.ndarray) -> np.ndarray:
    """Which pairs of rows a call compares: those of two different blocks, or all of a single one."""
    pairs = (side[:, None] != side[None, :]) | (side == 2)[:, None]
    np.fill_diagonal(pairs, False)
    return pairs


def _likely(rows: pd.DataFrame, least_equal: int) -> pd.DataFrame:
    """The sets of a node whose sketch agrees with another's in ``least_equal`` coordinates."""
    sketches = np.stack(rows["sketch"].to_numpy())
    equal = np.zeros((len(rows), len(rows)), np.uint8)
    for column in sketches.T:
        equal += column[:, None] == column[None, :]
    return rows.loc[((equal >= least_equal) & _to_compare(rows["side"].to_numpy())).any(axis=1), ["set_id", "node"]]


def _shared_counts(owners: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each two of ``n`` owners share; an owner has a token once at most."""
    order = np.argsort(tokens, kind="stable")
    owners, tokens = owners[order], tokens[order]
    new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    owners, number = owners[shared], number[shared]
    if len(number):
        number = np.cumsum(np.concatenate(([0], number[1:] != number[:-1])))
    counts = np.zeros((n, n), np.float32)
    width = 4096
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, (at, at + width))
        has = np.zeros((n, width), np.float32)
        has[owners[a:b], number[a:b] - at] = 1
        counts += has @ has.T
    return counts


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the sets of a node: ``set_id, root, links``.

    ``links`` counts the texts behind the sets a set is linked to, and only pairs that no smaller
    node holds as well, so that a pair counts once over all nodes.
    """
    n = len(rows)
    sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets], np.float32)
    shared = _shared_counts(np.repeat(np.arange(n), sizes.astype(int)), np.concatenate(sets), n)
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    similar &= _to_compare(rows["side"].to_numpy())
    node = rows["node"].iloc[0]
    earlier = [[x for x in nodes if x < node] for nodes in rows["nodes"]]
    met = _shared_counts(np.repeat(np.arange(n), [len(x) for x in earlier]),
                         np.array([x for e in earlier for x in e], np.int64), n) > 0 if any(earlier) else False
    links = (similar & ~np.asarray(met)) @ rows["copies"].to_numpy().astype(np.int64)
    ids = rows["set_id"].to_numpy()
    rank = np.argsort(np.argsort(ids))
    low = rank.copy()
    while True:  # a set takes the smallest rank within its reach
        least = np.minimum(low, np.where(similar, low[None, :], n).min(axis=1))
        if (least == low).all():
            break
        low = least
    keep = similar.any(axis=1)
    return pd.DataFrame({"set_id": ids[keep], "root": ids[np.argsort(rank)][low[keep]], "links": links[keep]})


def near_duplicates(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The class of near duplicates of every row of ``docs``: ``doc_id, text_key, class_id, n_links``.

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
    ``threshold`` or more; a text of fewer words has all its words as its one shingle.  A class is a
    group connected by links, named by its smallest ``doc_id``; ``n_links`` counts the other rows a
    row is linked to, copies included.  Texts without words (null, empty, white space) have no links
    and are classes of their own.  Repeated rows are copies.  Extra columns are ignored; an empty
    table gives no rows.
    """
    docs = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    signed = session.materialize(shingle_sets(docs))
    sets = session.materialize(
        signed.where("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("sketch").alias("sketch"),
             F.min(F.struct("doc_id", "text_key")).alias("shown_by")))

    nodes = chosen_nodes(sets.select("set_id", "sketch"), runs_for(recall, threshold))
    # Sketches of pairs at the threshold agree in fewer coordinates about once in a million pairs.
    least_equal = math.floor(SKETCH * threshold - 5 * math.sqrt(SKETCH * threshold * (1 - threshold)))
    likely = session.materialize(_compared(nodes.join(sets.select("set_id", "sketch"), "set_id"),
                                           lambda rows: _likely(rows, least_equal), "set_id binary, node bigint").distinct())

    # The shingles of those sets, from one of the texts of each.
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in _text_shingles(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(found, pa.binary())], names=["set_id", "shingles"])
        corpus.give_back_memory()

    wanted = likely.groupBy("set_id").agg(F.sort_array(F.collect_set("node")).alias("nodes"))  # a few per run
    wanted = wanted.join(sets.select("set_id", "copies", "shown_by"), "set_id")
    keyed = docs.select("text", F.coalesce("doc_id", F.lit(-1)).alias("at"), _text_key(F.col("text")).alias("key"))
    shown = wanted.select("set_id", F.coalesce("shown_by.doc_id", F.lit(-1)).alias("at"), F.col("shown_by.text_key").alias("key"))
    shingles = (keyed.join(shown, ["at", "key"]).select("set_id", "text")
                .mapInArrow(shingle, "set_id binary, shingles binary").dropDuplicates(["set_id"]))
    sizes = likely.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    members = likely.join(sizes, "node").join(wanted.drop("shown_by"), "set_id").join(session.materialize(shingles), "set_id")
    links = session.materialize(_compared(members, lambda rows: _links(rows, threshold),
                                          "set_id binary, root binary, links bigint"))

    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    component = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classes = (sets.select("set_id", "copies", "first_doc").join(counted, "set_id", "left")
               .join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    named = classes.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    classes = classes.join(named, "component").select(
        "set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (signed.select("doc_id", "text_key", "set_id").join(classes, "set_id", "left")
            .select("doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the smallest ``doc_id``.

    Of rows repeated with that id and text one stays.  A row without a ``doc_id`` stays if its class
    has no row with one.  Options and other rules are those of ``near_duplicates``.
    """
    classes = near_duplicates(docs, **options)
    going = classes.where("class_id <> doc_id OR (doc_id IS NULL AND class_id IS NOT NULL)")
    going = going.select(F.coalesce("doc_id", F.lit(-1)).alias("at"), F.col("text_key").alias("key")).distinct()
    keyed = corpus.packed(docs, F.coalesce(docs["doc_id"].cast("bigint"), F.lit(-1)).alias("at"),
                          _text_key(docs["text"]).alias("key"))
    copy = F.row_number().over(Window.partitionBy("at", "key").orderBy("at"))
    return keyed.join(going, ["at", "key"], "left_anti").withColumn("copy", copy).where("copy = 1").select(f"{corpus.ROW}.*")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table: ``doc_id, class_id, n_links``."""
    return near_duplicates(corpus.read_corpus(spark, tables_dir)).select("doc_id", "class_id", "n_links")
