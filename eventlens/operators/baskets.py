"""Which items the same users took: pairs counted over all users' baskets.

A basket of d items has about d * d / 2 pairs. Those of large baskets are spread over tasks: the items fall into
parts of about ``PART``, and each pair of parts is joined on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n

PART = 1000


def common_takers(takes: DataFrame, user: str, item: str, part: int = PART) -> DataFrame:
    """For each ordered pair of different items, how many users took both: ``item, other, cnt``.

    A user and item count once, however often they occur.
    """
    pairs = takes.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct()
    sizes = pairs.groupBy("user").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 1")
    placed = pairs.join(sizes, "user", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.hash("item"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.select("user", "item", own.alias("a"), every.alias("b"))
    right = placed.select("user", F.col("item").alias("other"), own.alias("b"), every.alias("a"))
    met = left.join(right, ["user", "a", "b"]).where("item < other").groupBy("item", "other").agg(F.count("*").alias("cnt"))
    return met.unionByName(met.select(F.col("other").alias("item"), F.col("item").alias("other"), "cnt"))


def taken_together(takes: DataFrame, user: str, item: str, n: int = 3, part: int = PART) -> DataFrame:
    """The ``n`` items that most takers of each item took too: ``item, rank, other, cnt``; ties go to the smaller one."""
    return top_n(common_takers(takes, user, item, part), ["item"], "other", n).select("item", "rank", "other", "cnt")
