"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node with the smallest id next to that node."""
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("other", "node")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.filter("other > node").join(least, "node")
        .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour below a node, and the node, with the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(least.select(F.col("least").alias("low"), "high")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links``, a table of two id columns.

    ``component_id`` is the smallest id reachable, the id itself included.
    Links that repeat, point both ways or join an id to itself are fine; links
    with a NULL end are ignored.  Each round contracts stars with two joins and
    aggregations and stores its few edges, so that the number of rounds grows
    with the logarithm of the longest path and no node's neighbours are ever
    gathered in one row.
    """
    one, two = links.columns
    edges = (
        links.filter(F.col(one) != F.col(two))
        .select(F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).distinct()
    )
    edges = stored(edges, "links")
    before = _digest(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    )
