"""What is trending: top items, categories and URLs per sliding window.

Each ``*_table(spark, input_dir, ...)`` builds the result DataFrame from the
log tables under ``input_dir``; each ``run_*`` job reads an input, writes its
outputs as Parquet tables and returns their paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.events import dedupe, filter_page_views, filter_static_assets
from eventlens.operators.ingest import parse_access_lines
from eventlens.operators.ranking import leaderboard_report, top_n, top_n_counts
from eventlens.operators.windows import sliding_count
from eventlens.session import prepare, scratch_path
from eventlens.sources.tables import read_path, read_table, table_path

ITEM_WINDOW = 3600   # one hour
ITEM_SLIDE = 300     # five minutes
URL_WINDOW = 600     # ten minutes
URL_SLIDE = 5        # five seconds
PART_ROWS = 100_000  # rows of a log that one task holds to find copies


def distinct_views(behavior: DataFrame, *cols: str) -> DataFrame:
    """Page views with one row per delivered event, keeping only ``cols`` and ``seq``.

    Copies are found in parts of about ``PART_ROWS`` rows, so a larger log makes more tasks, not larger ones.
    """
    views = filter_page_views(behavior).select(*dict.fromkeys([*cols, "ts", "seq"]))
    return dedupe(views.repartition(behavior.count() // PART_ROWS + 1, "seq"))


def item_view_counts(behavior: DataFrame, size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE,
                     key: str = "item_id") -> DataFrame:
    """Views per key in every sliding window: ``window_end, <key>, cnt``."""
    views = distinct_views(behavior, key)
    if key != "item_id":
        views = views.where(F.col(key).isNotNull())
    counts = sliding_count(views, [key], "ts", size, slide)
    return counts.select("window_end", key, "cnt")


def hot_items(behavior: DataFrame, n: int = 3, size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE,
              key: str = "item_id") -> DataFrame:
    """The ``n`` most viewed keys per window: ``window_end, rank, <key>, cnt``."""
    ranked = top_n(item_view_counts(behavior, size, slide, key), ["window_end"], key, n)
    return ranked.select("window_end", "rank", key, "cnt")


def item_view_counts_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Page views per item in one-hour windows sliding by five minutes."""
    prepare(spark)
    return item_view_counts(read_table(spark, input_dir, "user_behavior"))


def hot_items_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top three items per one-hour window sliding by five minutes."""
    prepare(spark)
    return hot_items(read_table(spark, input_dir, "user_behavior"))


def hot_categories_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top three item categories per one-hour window sliding by five minutes."""
    prepare(spark)
    return hot_items(read_table(spark, input_dir, "user_behavior"), key="category_id")


def hot_items_report_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The hot-items ranking rendered as one text report per window."""
    prepare(spark)
    return leaderboard_report(hot_items_table(spark, input_dir), "item_id")


def run_hot_items_job(spark: SparkSession, input_path: str, output_dir: str, n: int = 3,
                      size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE) -> dict[str, str]:
    """Rank items per window from a behavior table and publish rows and reports.

    Writes ``<output_dir>/ranked`` (window_end, rank, item_id, cnt) and
    ``<output_dir>/reports`` (window_end, report). The ranking is computed once
    and both outputs are written from the stored table.
    """
    prepare(spark)
    behavior = read_path(spark, input_path, "user_behavior")
    ranked_path = os.path.join(output_dir, "ranked")
    report_path = os.path.join(output_dir, "reports")
    hot_items(behavior, n, size, slide).write.mode("overwrite").parquet(ranked_path)
    ranked = spark.read.parquet(ranked_path)
    leaderboard_report(ranked, "item_id").write.mode("overwrite").parquet(report_path)
    return {"ranked": ranked_path, "reports": report_path}


def requests(access_lines: DataFrame, keep: tuple[str, ...] = ("seq", "url", "ts")) -> DataFrame:
    """Parsed, non-static requests, one per delivered line.

    Static assets are dropped before copies are removed, so neither they nor
    unused columns reach the shuffle.
    """
    parsed, _ = parse_access_lines(access_lines, on_error="drop", distinct=False,
                                   keep=tuple(dict.fromkeys(("seq", "url", *keep))))
    return dedupe(filter_static_assets(parsed))


def url_view_counts(access_lines: DataFrame, size: int = URL_WINDOW, slide: int = URL_SLIDE) -> DataFrame:
    """Requests per url in every sliding window: ``window_end, url, cnt``."""
    reqs = requests(access_lines).select("url", F.unix_seconds("ts").alias("ts"))
    return sliding_count(reqs, ["url"], "ts", size, slide).select("window_end", "url", "cnt")


def hot_urls(access_lines: DataFrame, n: int = 5, size: int = URL_WINDOW, slide: int = URL_SLIDE) -> DataFrame:
    """The ``n`` most requested non-static urls per window: ``window_end, rank, url, cnt``."""
    ranked = top_n_counts(url_view_counts(access_lines, size, slide), "window_end", "url", n)
    return ranked.select("window_end", "rank", "url", "cnt")


def url_view_counts_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-static requests per url in ten-minute windows sliding by five seconds."""
    prepare(spark)
    return url_view_counts(read_table(spark, input_dir, "access_lines"))


def hot_urls_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top five non-static urls per ten-minute window sliding by five seconds."""
    prepare(spark)
    return hot_urls(read_table(spark, input_dir, "access_lines"))


def run_hot_urls_job(spark: SparkSession, input_path: str, output_dir: str, n: int = 5,
                     size: int = URL_WINDOW, slide: int = URL_SLIDE) -> dict[str, str]:
    """Rank urls per window from raw access lines.

    Writes ``ranked``, ``reports`` (key label ``URL=``) and ``rejects`` (lines
    that do not parse, with seq and raw text) under ``output_dir``.
    """
    prepare(spark)
    lines = read_path(spark, input_path, "access_lines")
    paths = {k: os.path.join(output_dir, k) for k in ("ranked", "reports", "rejects")}
    _, rejects = parse_access_lines(lines)
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    hot_urls(lines, n, size, slide).write.mode("overwrite").parquet(paths["ranked"])
    ranked = spark.read.parquet(paths["ranked"])
    leaderboard_report(ranked, "url", key_label="URL=").write.mode("overwrite").parquet(paths["reports"])
    return paths


def hot_items_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the hot-items job on ``input_dir``'s behavior log and read its ranked rows back."""
    out = scratch_path(spark, "hot-items")
    paths = run_hot_items_job(spark, table_path(input_dir, "user_behavior"), out)
    return spark.read.parquet(paths["ranked"])


def hot_items_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the hot-items job and read its text reports back."""
    out = scratch_path(spark, "hot-items")
    paths = run_hot_items_job(spark, table_path(input_dir, "user_behavior"), out)
    return spark.read.parquet(paths["reports"])


def hot_urls_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the hot-urls job on ``input_dir``'s access lines and read its ranked rows back."""
    out = scratch_path(spark, "hot-urls")
    paths = run_hot_urls_job(spark, table_path(input_dir, "access_lines"), out)
    return spark.read.parquet(paths["ranked"])


__all__ = [
    "distinct_views", "item_view_counts", "hot_items", "hot_urls", "url_view_counts", "requests",
    "item_view_counts_table", "hot_items_table", "hot_categories_table", "hot_items_report_table",
    "url_view_counts_table", "hot_urls_table", "run_hot_items_job", "run_hot_urls_job",
    "hot_items_job", "hot_items_reports", "hot_urls_job",
]
