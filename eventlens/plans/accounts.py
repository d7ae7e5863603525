"""What is known about users across the logs: their profiles, and which accounts belong together."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.events import dedupe
from eventlens.operators.groups import linked_groups
from eventlens.session import checkpoint_root, prepare, scratch_path
from eventlens.sources.tables import read_table

ACTIONS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
COUNTS = [*ACTIONS, "ad_clicks", "logins", "login_fails"]


def _seen() -> list[Column]:
    return [F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")]


def user_profiles(behavior: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per user of any log: counts of their actions, the category they view most, and when they were seen.

    Returns ``user_id``, the ``COUNTS``, ``top_category`` (the smaller one of equals), ``first_seen`` and ``last_seen``.
    Each log is summed up per user before the three meet, so no join is needed.
    """
    actions = dedupe(behavior.select("user_id", "category_id", "behavior", "ts", "seq")).groupBy("user_id", "category_id").agg(
        *[F.count_if(F.col("behavior") == value).alias(name) for name, value in ACTIONS.items()], *_seen())
    liked = F.when(F.col("category_id").isNotNull() & (F.col("views") > 0), F.struct("views", (-F.col("category_id").cast("long")).alias("minus")))
    clicked = dedupe(clicks.select("user_id", "ts", "seq")).groupBy("user_id").agg(F.count("*").alias("ad_clicks"), *_seen())
    tried = dedupe(logins.select("user_id", "status", "ts", "seq")).groupBy("user_id").agg(
        F.count_if(F.col("status") == "success").alias("logins"), F.count_if(F.col("status") == "fail").alias("login_fails"), *_seen())
    facts = actions.withColumn("liked", liked).drop("category_id")
    for more in (clicked, tried):
        facts = facts.unionByName(more, allowMissingColumns=True)
    totals = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS}
    top = (-F.max("liked")["minus"]).cast("int").alias("top_category")
    ends = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    return facts.groupBy("user_id").agg(*[totals[name] for name in ACTIONS], top, *[totals[name] for name in COUNTS[len(ACTIONS):]], *ends)


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Accounts that successful logins from shared addresses join, directly or through others.

    Returns ``user_id, group_id, accounts`` for each account of a group of two or more; ``group_id`` is the
    group's smallest account.
    """
    checkpoint_root(logins.sparkSession)
    used = logins.where((F.col("status") == "success") & F.col("ip").isNotNull()).select("ip", "user_id").distinct()
    # All accounts of an address are linked to its smallest one, so an address of n accounts has n - 1 links.
    first = used.groupBy("ip").agg(F.min("user_id").alias("first")).checkpoint()
    groups = linked_groups(used.join(first, "ip"), "user_id", "first").checkpoint()
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts")).checkpoint()
    return groups.join(sizes, "group").select(F.col("member").alias("user_id"), F.col("group").alias("group_id"), "accounts")


def run_user_profiles_job(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the profiles of all users in ``input_dir``'s logs to ``<output_dir>/profiles``."""
    prepare(spark)
    logs = [read_table(spark, input_dir, name) for name in ("user_behavior", "ad_click_log", "login_log")]
    path = os.path.join(output_dir, "profiles")
    user_profiles(*logs).write.mode("overwrite").parquet(path)
    return {"profiles": path}


def user_profiles_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the profile job on ``input_dir`` and read the profiles back."""
    return spark.read.parquet(run_user_profiles_job(spark, input_dir, scratch_path(spark, "profiles"))["profiles"])


def linked_accounts_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of accounts in the login log that share addresses."""
    prepare(spark)
    return linked_accounts(read_table(spark, input_dir, "login_log"))
