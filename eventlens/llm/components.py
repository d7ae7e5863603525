"""Connected components of a graph by alternating large-star and small-star steps.

Each step links nodes to the smallest neighbour it can see, so paths shrink until every component is one
star around its smallest node. Nodes with very many links are joined, not collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import staged


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Joined as a table of its own, it leaves Spark free to split a node with very many links over tasks.
    least = staged(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least_neighbours")
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges lead from larger to smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, for all nodes of the edges (u, v).

    Loops and repeated edges are allowed; nodes with loops alone are left out.
    """
    smaller = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    stars, before = staged(smaller.distinct(), "edges"), None
    while True:
        stars = staged(small_star(large_star(stars)), "edges")
        # Unchanged stars have unchanged sums; a further step on stars changes nothing.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
