"""Connected components of a large graph, by alternating stars.

Each round links every node's larger neighbours, then its smaller ones, to the smallest
it knows. The number of rounds grows with the logarithm of a component's length, and
each round is two shuffles of the edges, stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node of each node's component, except for roots.

    Takes edges as two columns of one orderable type; loops and repeats change nothing.
    """
    a, b = edges.columns
    current = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "edges",
    )
    state = lambda e: tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
    before, after = None, state(current)
    while before != after:
        current = stored(_small_star(_large_star(current)), "edges")
        before, after = after, state(current)
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
