"""Connected components of a link table by alternating star contractions.

Each round points the neighbours of every node at its smallest neighbour, first the
larger ones, then the smaller ones, until the links form stars around the smallest
node of each component; the number of rounds grows with the logarithm of the longest
chain. Every step is a grouped minimum and a join, so a node with very many links is
combined before the shuffle and split by adaptive execution. Each round is written to
the shared work folder: lineage stays short and a lost executor costs one re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.session import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links (a, b)``.

    ``component`` is the smallest node reachable. Nulls and self-links are ignored;
    repeated links count once; without links the result is empty.
    """
    edges = materialize(_downward(links.select("a", "b")), "links")
    state = _digest(edges)
    while True:
        turned = materialize(_small_star(_large_star(edges)), "links")
        release(edges)
        edges, before, state = turned, state, _digest(turned)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    return _downward(both.where("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(edges.join(least, "a").select("a", F.col("low").alias("b"))))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return _downward(edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(least.select("a", F.col("low").alias("b"))))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
