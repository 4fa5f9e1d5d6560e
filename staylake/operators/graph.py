"""Connected components of an edge list, as rounds of DataFrame joins and aggregates.

Alternates the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
few shuffles over the edges; the number of rounds grows with the logarithm of
the component size. The edge set of every round is written as a table in the
checkpoint folder, which cuts the lineage and lets a lost executor recover
from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize, release


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u"), F.col("v")).unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour larger than a node to the smallest node of that neighbourhood."""
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return (both.filter(F.col("v") > F.col("u"))
            .join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .filter(F.col("u") != F.col("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u")
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(linked.select(F.col("u"), F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v"))
            .distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every edge links a node to its component's smallest: such a node has one edge down, and none leads to it."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("down")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least")).filter(
        "down > 1 or (down = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node that appears in ``edges``.

    ``component`` is the smallest node of the node's component, so it is a
    stable name for the component. Node values may be of any orderable type,
    structs included. Raises if the rounds do not settle within ``max_rounds``.
    """
    current = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                          .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
                          .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                          .distinct())
    for _ in range(max_rounds):
        if _settled(current):
            break
        following = materialize(_small_star(_large_star(current)))
        release(current)
        current = following
    else:
        raise RuntimeError("connected components did not settle")
    # After the last round every edge links a node to its component's smallest node.
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    linked = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return linked.unionByName(roots).distinct()
