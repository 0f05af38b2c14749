"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is the smallest node reachable.

    Large-star and small-star steps alternate until no edge changes. Each step
    aggregates before it shuffles, so a node with very many links costs no task
    more than its share; the number of steps grows with the logarithm of the
    longest chain. Null ends and self-links are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct())
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        size, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, total) == before:
            break
        before = size, total
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(edges: DataFrame, both: DataFrame) -> DataFrame:
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    return (_star(both, both).filter("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest neighbour."""
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    joined = _star(down, down)
    return (joined.select(F.col("other").alias("a"), F.col("root").alias("b"))
            .unionByName(joined.select(F.col("node").alias("a"), F.col("root").alias("b")))
            .filter("a > b").distinct())
