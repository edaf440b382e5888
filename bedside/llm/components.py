"""Connected components of large graphs in Spark: every node learns the smallest id it can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.common import checkpointed


def smallest_reachable(nodes: DataFrame, node: str, rank: str, links: DataFrame) -> DataFrame:
    """Rows (node, component_id): the smallest ``rank`` among the nodes that ``links`` (a, b) connect.

    Each round hangs the neighbours of a node on the smallest of them, first those above the node and
    then those below it, so trees become stars in a number of rounds that grows with the logarithm of
    their depth.  A node without links is its own component.
    """
    ranked = nodes.select(F.col(node).alias("node"), F.col(rank).alias("rank"))
    edges = (
        links.join(ranked.toDF("a", "u"), "a")
        .join(ranked.toDF("b", "v"), "b")
        .where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    edges = checkpointed(edges)
    size = _size(edges)
    while size[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.where("u <> v").distinct())
        before, size = size, _size(edges)
        if size == before:
            break
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    found = ranked.join(roots, F.col("rank") == F.col("u"), "left")
    return found.select(F.col("node").alias(node), F.coalesce("root", "rank").alias("component_id"))


def _size(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their ends' hashes: equal only when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
