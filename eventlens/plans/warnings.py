"""One feed of all warnings: click fraud, failed logins and unpaid orders, each with a message to show."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.caps import MAX_CLICKS, ad_blacklist
from eventlens.operators.events import dedupe
from eventlens.operators.orders import order_timeouts
from eventlens.plans.payments import order_events
from eventlens.plans.security import login_fail_alerts
from eventlens.session import prepare, scratch_path
from eventlens.sources.tables import read_table

IDS = ("user_id", "ad_id", "order_id")


def as_warnings(rows: DataFrame, kind: str, ts: str, message: str | Column) -> DataFrame:
    """Rows of a detector as warnings: ``kind``, the ids they have (others null), ``ts`` and ``message``."""
    ids = [(F.col(c) if c in rows.columns else F.lit(None)).cast("long").alias(c) for c in IDS]
    text = F.lit(message) if isinstance(message, str) else message
    return rows.select(F.lit(kind).alias("kind"), *ids, F.col(ts).alias("ts"), text.alias("message"))


def warning_feed(clicks: DataFrame, logins: DataFrame, orders: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """All warnings of the three logs: ``kind, user_id, ad_id, order_id, ts, message``. Equal ones all stay."""
    over = ad_blacklist(dedupe(clicks.select("user_id", "ad_id", "ts", "seq")), max_clicks)
    feed = as_warnings(over, "ad_clicks", "ts", f"Click over{max_clicks}times today")
    feed = feed.unionByName(as_warnings(login_fail_alerts(logins), "login_fail", "last_fail_ts", "login fail in 2 seconds"))
    return feed.unionByName(as_warnings(order_timeouts(order_events(orders)), "order_timeout", "deadline", "time out"))


def run_warning_feed_job(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the warnings of ``input_dir``'s logs to ``<output_dir>/warnings``."""
    prepare(spark)
    logs = [read_table(spark, input_dir, name) for name in ("ad_click_log", "login_log", "order_log")]
    path = os.path.join(output_dir, "warnings")
    warning_feed(*logs).write.mode("overwrite").parquet(path)
    return {"warnings": path}


def warning_feed_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the warning job on ``input_dir`` and read the feed back."""
    return spark.read.parquet(run_warning_feed_job(spark, input_dir, scratch_path(spark, "warnings"))["warnings"])
