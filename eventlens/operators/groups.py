"""Groups of things that links join, directly or through others.

Large-star and small-star steps take turns: each moves links to the smallest neighbour in
sight, so even long chains end as one star per group after a few steps. Smallest neighbours are kept as tables of
their own, which leaves Spark free to split a node with very many links over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = around.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")).checkpoint()
    return around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.toDF("high", "low")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one link to a smaller node or is linked by larger ones only."""
    roles = links.select(F.col("high").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("up")))
    ups = roles.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return ups.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``member`` and ``group``, the smallest member, for everything that a link joins to something else."""
    checkpoint_root(links.sparkSession)
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = ends.distinct().checkpoint()
    while not _are_stars(stars):
        stars = _small_star(_large_star(stars).checkpoint()).checkpoint()
    return stars.toDF("member", "group").unionByName(stars.select(F.col("low").alias("member"), F.col("low").alias("group")).distinct())
