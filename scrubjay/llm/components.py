"""Connected components of an edge table by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node around it, so the
edges turn into stars around each component's smallest node.  Every step is one
aggregation and one join; nothing is gathered per node, and a node with very many
links is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.inline(ends))


def _large_star(edges: DataFrame) -> DataFrame:
    links = _both_ways(edges)
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free fingerprint of them."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(mark % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another; ``component`` is its smallest node.

    ``edges`` has two columns of one orderable type.  Repeated, reversed and NULL
    links and links of a node to itself are harmless.  Lineage is cut by a
    reliable checkpoint after each round.
    """
    a, b = edges.columns
    stars = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter("a > b").distinct().checkpoint(eager=True)
    )
    before = _state(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
        after = _state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
