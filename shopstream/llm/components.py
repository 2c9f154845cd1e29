"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import session


def connected_components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns ``a, b`` of one orderable type).

    A component is named by its smallest node.  Each round hangs all neighbours of a node on the
    smallest of them, first the larger neighbours, then the smaller, until nothing changes.  Links
    of a node to itself and repeated links do no harm.
    """
    links = session.materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                             F.least("a", "b").alias("b")).distinct())
    state = None
    for _ in range(most_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = smaller.select("a", F.col("low").alias("b")).unionByName(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = session.materialize(links.distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
    raise RuntimeError(f"the components did not settle in {most_rounds} rounds")
