"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves space again and again by a plane between two random vectors.  A query walks all
trees with one shared priority queue: the next node visited is the one, of whichever tree, whose
planes it is least on the wrong side of.  The vectors in the leaves it reaches are its candidates;
they are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus

IDS_PER_BLOCK = 50_000
VECTORS_PER_PART = 20_000
LEAVES_PER_TREE = 500
QUERIES_AT_ONCE = 250
PAIRS_AT_ONCE = 1_000_000


@dataclass
class Forest:
    """Nodes of all trees: a plane and two children; a child below 0 is leaf ``-child - 1``.

    ``shares`` holds the share of the sampled vectors in each leaf.
    """

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    shares: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            moving = np.flatnonzero(at >= 0)
            while len(moving):
                nodes = at[moving]
                side = np.einsum("ij,ij->i", vectors[moving], self.planes[nodes]) > self.offsets[nodes]
                at[moving] = self.children[nodes, side.astype(int)]
                moving = moving[at[moving] >= 0]
            found[:, tree] = -at - 1
        return found

    def search(self, vector: np.ndarray, share: float) -> list[int]:
        """Leaves in the order of the shared queue, until they hold ``share`` of the vectors."""
        sides = self.planes @ vector - self.offsets
        queue = [(0.0, root) for root in self.roots]
        found, held = [], 0.0
        while queue and held < share:
            wrong_by, node = heapq.heappop(queue)
            while node >= 0:
                side = sides[node]
                near, far = (1, 0) if side > 0 else (0, 1)
                heapq.heappush(queue, (max(wrong_by, abs(side)), int(self.children[node, far])))
                node = int(self.children[node, near])
            found.append(-node - 1)
            held += self.shares[-node - 1]
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 3) -> Forest:
    """Grow ``trees`` trees over sampled vectors, with at most ``leaf_size`` of them in a leaf.

    Only vectors that no plane can part, as they are equal, share a larger leaf.
    """
    draw = np.random.default_rng(seed)
    planes, offsets, children, shares, roots = [], [], [], [], []
    for _ in range(trees):
        todo = [(np.arange(len(sample)), None)]
        while todo:
            rows, above = todo.pop()
            node = None
            for _ in range(5 if len(rows) > leaf_size else 0):
                a, b = sample[draw.choice(rows, 2, replace=False)]
                length = np.linalg.norm(a - b)
                if length > 0:
                    plane = (a - b) / length
                    side = sample[rows] @ plane > (offset := plane @ (a + b) / 2)
                    if 0.05 < side.mean() < 0.95:
                        node = len(planes)
                        planes.append(plane)
                        offsets.append(offset)
                        children.append([0, 0])
                        todo += [(rows[~side], (node, 0)), (rows[side], (node, 1))]
                        break
            if node is None:
                shares.append(len(rows) / max(1, len(sample)))
                node = -len(shares)
            if above is None:
                roots.append(node)
            else:
                children[above[0]][above[1]] = node
    width = sample.shape[1]
    return Forest(np.array(planes, np.float32).reshape(-1, width), np.array(offsets, np.float32),
                  np.array(children, np.int64).reshape(-1, 2), roots, np.array(shares))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector`` without vectors that are null, zero or hold null or non-finite components."""
    vector = table[vector_column].cast("array<float>")
    rows = table.select(table[id_column].cast("bigint").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(table: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", query_step: int = 100,
                       k: int = 10, trees: int = 12, leaf_size: int = 100, share: float = 0.8, candidates: int = 10_000,
                       sample_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest others of every row whose id is divisible by ``query_step``.

    Returns ``query_id, rank, vec_id, score``: score is the Euclidean distance in double precision,
    ties go to the smaller id.  The forest is grown on about ``sample_rows`` vectors; all vectors are
    indexed.  A query looks through leaves that together hold ``share`` times as many vectors as the
    table, each tree counted, and ``candidates`` at least; a table with fewer is searched whole.  The
    share decides the recall: vectors without clusters need much of the table for nine in ten true
    neighbours, clustered ones far less.  Leaves hold ``leaf_size`` vectors, or more in a large table, so
    that a query looks through no more leaves as the table grows.

    Unusable vectors (see ``usable_vectors``), vectors of another length than most and rows without an
    id take no part.  Of a repeated id with equal vectors one counts.  Equal vectors are indexed
    once, with their smallest ids, so copies don't crowd a leaf.
    """
    rows = usable_vectors(table, id_column, vector_column)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["length"])

    def smallest(ids):
        return F.slice(F.sort_array(F.array_distinct(ids)), 1, k + 1)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(math.ceil(lengths["n"] / IDS_PER_BLOCK)))
    distinct = (rows.groupBy("vector", block.alias("block")).agg(smallest(F.collect_list("vec_id")).alias("ids"))
                .groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")))
    distinct = session.materialize(distinct)
    total = distinct.count()
    draw = F.pmod(F.xxhash64(F.lit(9), "vector"), F.lit(1_000_000))
    sample = distinct.where(draw < math.ceil(1_000_000 * sample_rows / total)).select("vector").toPandas()
    sample = np.stack(sample["vector"].to_numpy()).astype(np.float32) if len(sample) else np.zeros((1, lengths["length"]), np.float32)
    leaf_size = max(leaf_size, math.ceil(total / LEAVES_PER_TREE))
    forest = grow_forest(sample, trees, max(4, math.ceil(leaf_size * len(sample) / total)))
    share = max(share, candidates / total) if candidates < total else float("inf")

    def leaves_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"leaf": forest.leaves_of(np.stack(batch["vector"].to_numpy())).ravel()})

    # A leaf with many vectors is searched in parts, each a task; there are no more leaves than the sample has vectors.
    parts = {r["leaf"]: math.ceil(r["n"] / VECTORS_PER_PART)
             for r in distinct.select("vector").mapInPandas(leaves_of, "leaf bigint").groupBy("leaf").agg(F.count("*").alias("n"))
             .where(F.col("n") > VECTORS_PER_PART).collect()}
    tasks = math.ceil(total * trees / VECTORS_PER_PART)

    def task_of(leaf: int, part: int) -> int:
        return -1 - (leaf << 24) - part if leaf in parts else leaf % tasks

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for leaves in forest.leaves_of(np.stack(batch["vector"].to_numpy())).T:
                    task = [task_of(leaf, ids[0] % parts.get(leaf, 1)) for leaf, ids in zip(leaves.tolist(), batch["ids"])]
                    yield batch.assign(leaf=leaves, task=task)

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), QUERIES_AT_ONCE):
                some = batch.iloc[first:first + QUERIES_AT_ONCE]
                rows = []
                for query_id, vector in zip(some["vec_id"], some["vector"]):
                    wanted = defaultdict(list)
                    for leaf in forest.search(vector, share):
                        for part in range(parts.get(leaf, 1)):
                            wanted[task_of(leaf, part)].append(leaf)
                    rows += [(query_id, vector, task, leaves) for task, leaves in wanted.items()]
                yield pd.DataFrame(rows, columns=["vec_id", "vector", "task", "leaves"])

    index = distinct.mapInPandas(indexed, "vector array<float>, ids array<bigint>, leaf bigint, task bigint")
    queries = rows.where(F.col("vec_id") % query_step == 0).dropDuplicates(["vec_id", "vector"])
    queries = queries.repartition(math.ceil(lengths["n"] / query_step / QUERIES_AT_ONCE), "vec_id") \
        .mapInPandas(asked, "vec_id bigint, vector array<float>, task bigint, leaves array<bigint>")

    def ranked(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        asking = defaultdict(list)
        for row, leaves in enumerate(queries["leaves"]):
            for leaf in leaves:
                asking[leaf].append(row)
        for leaf, members in index.groupby("leaf") if asking else ():
            vectors, ids = np.stack(members["vector"].to_numpy()).astype(np.float64), members["ids"].to_numpy()
            squares = np.square(vectors).sum(axis=1)
            at_once = max(1, PAIRS_AT_ONCE // len(vectors))
            for first in range(0, len(asking[leaf]), at_once):
                some = queries.iloc[asking[leaf][first:first + at_once]]
                points = np.stack(some["vector"].to_numpy()).astype(np.float64)
                own = np.square(points).sum(axis=1)[:, None]
                # Rounding can shift these squared distances a little; what may be near enough is measured exactly.
                about = own + squares - 2 * (points @ vectors.T)
                edge = np.partition(about, k, axis=1)[:, k:k + 1] if len(vectors) > k + 1 else np.inf
                row, near = np.nonzero(about <= edge + 1e-12 * (own + squares.max()))
                distance = np.sqrt(np.square(vectors[near] - points[row]).sum(axis=1))
                found.append(pd.DataFrame({"query_id": some["vec_id"].to_numpy()[row], "vec_id": ids[near], "score": distance}).explode("vec_id"))
        pairs = pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})
        pairs = pairs[pairs["query_id"] != pairs["vec_id"]].drop_duplicates(["query_id", "vec_id", "score"])
        return pairs.sort_values(["score", "vec_id"]).groupby("query_id").head(k)

    found = queries.groupBy("task").cogroup(index.groupBy("task")).applyInPandas(
        ranked, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of the embeddings table."""
    return nearest_neighbours(corpus.read_corpus(spark, tables_dir, "embeddings"))
