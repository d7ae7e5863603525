"""What users do one after another: from ad or view to purchase, sessions, returns, installs that do not last."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of, floor_div
from eventlens.operators.baskets import taken_together
from eventlens.operators.events import dedupe, filter_page_views
from eventlens.operators.ordered import latest_before, previous_row
from eventlens.operators.sequences import assign_segments
from eventlens.operators.visitors import HOUR
from eventlens.operators.ingest import parse_access_lines
from eventlens.plans.trending import requests
from eventlens.session import prepare, scratch_path
from eventlens.sources.tables import read_path, read_table, table_path

SESSION_GAP = 1800
DAY_MS = 86_400_000


def _at() -> Column:
    """An event's place in time: ``ts``, then ``seq``."""
    return F.struct("ts", "seq")


def _funnel(behavior: DataFrame, *groups: Column) -> DataFrame:
    """Users per group of views who viewed, later carted, and then bought: the groups, ``viewers, carted, bought``.

    A view leads to a cart if the user's last cart of the item is later, and on to
    a purchase if the last cart that a purchase follows is later. So three times per
    user and item decide, and no user's events are walked in order. Views with a null group are left out.
    """
    events = behavior.where(F.col("behavior").isin("pv", "cart", "buy"))
    timed = events.select("user_id", "item_id", "behavior", _at().alias("at"))
    pair = ["user_id", "item_id"]
    last = timed.groupBy(*pair).agg(F.max(F.when(F.col("behavior") == "cart", F.col("at"))).alias("last_cart"),
                                    F.max(F.when(F.col("behavior") == "buy", F.col("at"))).alias("last_buy"))
    last = last.where("last_cart is not null")
    bought = (timed.where("behavior = 'cart'").join(last.where("last_buy is not null"), pair).where("at < last_buy")
                   .groupBy(*pair).agg(F.max("at").alias("bought_cart")))
    viewed = events.where("behavior = 'pv'").select(*pair, _at().alias("at"), *groups)
    names = viewed.columns[3:]
    views = viewed.dropna(subset=names).groupBy(*pair, *names).agg(F.min("at").alias("view"))
    seen = views.join(last, pair, "left").join(bought, pair, "left")
    users = seen.groupBy(*names, "user_id").agg(F.max(F.coalesce(F.col("last_cart") > F.col("view"), F.lit(False))).alias("carted"),
                                                F.max(F.coalesce(F.col("bought_cart") > F.col("view"), F.lit(False))).alias("bought"))
    return users.groupBy(*names).agg(F.count("user_id").alias("viewers"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought"))


def behavior_funnel(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Per hour, the users who viewed, later carted, and then bought: ``window_end, viewers, carted, bought``."""
    return _funnel(behavior, ((floor_div("ts", size) + 1) * size).alias("window_end"))


def funnel_by_category(behavior: DataFrame) -> DataFrame:
    """The same per item category and UTC day of the view: ``category_id, day, viewers, carted, bought``."""
    return _funnel(behavior, F.col("category_id"), day_of("ts").alias("day"))


def user_sessions(behavior: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's actions grouped where less than ``gap`` seconds lie between them.

    Returns ``user_id, session_start, session_end, actions, items, views, buys``.
    Very active users are spread over many tasks.
    """
    events = dedupe(behavior.select("user_id", "item_id", "behavior", "ts", "seq"))
    linked = previous_row(events, ["user_id"], "ts", "seq", [])
    starts = F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") >= gap)
    rows = assign_segments(linked, "user_id", "ts", "seq", starts)
    return rows.groupBy("user_id", "_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("actions"), F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys")).select(
        "user_id", F.col("_start.ts").alias("session_start"), "session_end", "actions", "items", "views", "buys")


def channel_daily_installs(marketing: DataFrame) -> DataFrame:
    """Installs per channel and UTC day, and how many of them the user later uninstalled.

    Returns ``channel, day, installs, uninstalled, uninstall_share``. A user's last
    uninstall decides about all earlier installs, on any day and channel.
    """
    actions = dedupe(marketing.where(F.col("behavior").isin("INSTALL", "UNINSTALL")))
    gone = actions.where("behavior = 'UNINSTALL'").groupBy("user_id").agg(F.max(_at()).alias("gone"))
    installs = actions.where("behavior = 'INSTALL'").select("user_id", "channel", _at().alias("at")).join(gone, "user_id", "left")
    day = F.date_from_unix_date(floor_div(F.col("at.ts"), DAY_MS).cast("int")).alias("day")
    counts = installs.groupBy("channel", day).agg(F.count("*").alias("installs"), F.count_if(F.col("gone") > F.col("at")).alias("uninstalled"))
    return counts.withColumn("uninstall_share", F.col("uninstalled") / F.col("installs"))


def ad_purchases(clicks: DataFrame, behavior: DataFrame) -> DataFrame:
    """Clicks per ad, and the purchases whose buyer clicked it last before: ``ad_id, clicks, purchases, buyers``."""
    clicks = dedupe(clicks.select("user_id", "ad_id", "ts", "seq"))
    bought = dedupe(behavior.where("behavior = 'buy'").select("user_id", "ts", "seq"))
    credited = latest_before(bought, clicks, "user_id", "ad_id", "ad_id").where("ad_id is not null")
    earned = credited.groupBy("ad_id").agg(F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    return clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(earned, "ad_id", "left").fillna(0, ["purchases", "buyers"])


def also_bought(behavior: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` items that most buyers of each item bought too: ``item_id, rank, other_item_id, buyers``."""
    return taken_together(behavior.where("behavior = 'buy'"), "user_id", "item_id", n).toDF("item_id", "rank", "other_item_id", "buyers")


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """How many visitors of each day's first-timers come back on later days: ``cohort_day, days_after, users, share``."""
    days = filter_page_views(behavior).select("user_id", day_of("ts").alias("day")).distinct()
    joined = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    after = F.date_diff("day", "cohort_day").alias("days_after")
    back = days.join(joined, "user_id").groupBy("cohort_day", after).agg(F.count("*").alias("users"))
    sizes = joined.groupBy("cohort_day").agg(F.count("*").alias("size"))
    return back.join(sizes, "cohort_day").select("cohort_day", "days_after", "users", (F.col("users") / F.col("size")).alias("share"))


def page_flow(access_lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """How often visitors go from one page directly to another: ``from_url, to_url, cnt, share``.

    Two requests of one address in a row are a step if less than ``gap`` seconds lie between them. ``share`` is that
    of all steps from the page.
    """
    visits = requests(access_lines, ("seq", "client_id", "url", "ts")).select("client_id", "url", F.unix_seconds("ts").alias("ts"), "seq")
    moves = previous_row(visits, ["client_id"], "ts", "seq", ["url"]).where(F.col("ts") - F.col("prev_ts") < gap)
    steps = moves.groupBy(F.col("prev_url").alias("from_url"), F.col("url").alias("to_url")).agg(F.count("*").alias("cnt"))
    leaving = moves.groupBy(F.col("prev_url").alias("from_url")).agg(F.count("*").alias("all"))
    return steps.join(leaving, "from_url").select("from_url", "to_url", "cnt", (F.col("cnt") / F.col("all")).alias("share"))


def run_page_flow_job(spark: SparkSession, input_path: str, output_dir: str, gap: int = SESSION_GAP) -> dict[str, str]:
    """Write the steps between pages to ``<output_dir>/steps`` and lines that do not parse to ``rejects``."""
    prepare(spark)
    lines = read_path(spark, input_path, "access_lines")
    paths = {name: os.path.join(output_dir, name) for name in ("steps", "rejects")}
    parse_access_lines(lines)[1].write.mode("overwrite").parquet(paths["rejects"])
    page_flow(lines, gap).write.mode("overwrite").parquet(paths["steps"])
    return paths


def page_flow_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the page-flow job on ``input_dir``'s access lines and read the steps back."""
    return spark.read.parquet(run_page_flow_job(spark, table_path(input_dir, "access_lines"), scratch_path(spark, "page-flow"))["steps"])


def ad_purchases_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clicks and credited purchases of every ad."""
    prepare(spark)
    return ad_purchases(read_table(spark, input_dir, "ad_click_log"), read_table(spark, input_dir, "user_behavior"))


def also_bought_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """What buyers of each item bought besides."""
    prepare(spark)
    return also_bought(read_table(spark, input_dir, "user_behavior"))


def visitor_retention_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Returning visitors per day of their first page view."""
    prepare(spark)
    return visitor_retention(read_table(spark, input_dir, "user_behavior"))


def behavior_funnel_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Viewers, and those who went on to cart and to buy, per hour of the behavior log."""
    prepare(spark)
    return behavior_funnel(read_table(spark, input_dir, "user_behavior"))


def funnel_by_category_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Viewers, and those who went on to cart and to buy, per item category and day."""
    prepare(spark)
    return funnel_by_category(read_table(spark, input_dir, "user_behavior"))


def user_sessions_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sessions of every user in the behavior log."""
    prepare(spark)
    return user_sessions(read_table(spark, input_dir, "user_behavior"))


def channel_daily_installs_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily installs of each marketing channel, with the share uninstalled later."""
    prepare(spark)
    return channel_daily_installs(read_table(spark, input_dir, "app_marketing"))
