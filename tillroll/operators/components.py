"""Connected components of a large graph by alternating star contraction.

Every round rewires the neighbours of each node to the smallest node among
them, first for larger neighbours, then for smaller ones, until the graph is a
set of stars.  Edges never multiply, the number of rounds grows with the
logarithm of the graph's size, and neither edges nor labels pass through the
driver; it sees one count and one checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` holds two columns of one comparable type, in any order and with
    any repeats; edges with a NULL end and loops are passed over.  A component
    is named after its smallest node.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges, seen = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
