"""How much traffic: hourly page views and visitors from the behavior log.

Every count here is over page views (behavior exactly ``pv``) with one row per
delivered event (equal ``seq`` is one event). Each ``*_table`` function builds
the result from the log tables under ``input_dir``; each ``run_*`` job reads a
table, writes its outputs and returns their paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import visitors as V
from eventlens.plans.trending import distinct_views
from eventlens.session import prepare, scratch_path
from eventlens.sinks.keyed import KeyedTable
from eventlens.sources.tables import read_path, read_table, table_path

HOUR = 3600


def _views(spark: SparkSession, input_dir: str, *cols: str) -> DataFrame:
    prepare(spark)
    return distinct_views(read_table(spark, input_dir, "user_behavior"), *cols)


def page_view_table(spark: SparkSession, input_dir: str, size: int = HOUR) -> DataFrame:
    """Views per hour: ``window_end, cnt``."""
    return V.page_views(_views(spark, input_dir), size)


def unique_visitor_table(spark: SparkSession, input_dir: str, size: int = HOUR) -> DataFrame:
    """Exact distinct visitors per hour: ``window_end, uv``."""
    return V.unique_visitors(_views(spark, input_dir, "user_id"), size)


def slot_visitor_table(spark: SparkSession, input_dir: str, size: int = HOUR) -> DataFrame:
    """Distinct bitmap slots of the visitors per hour: ``window_end, uv``."""
    return V.slot_visitors(_views(spark, input_dir, "user_id"), size)


def traffic_summary_table(spark: SparkSession, input_dir: str, size: int = HOUR) -> DataFrame:
    """``window_end, pv, uv, uv_slots`` per hour."""
    return V.traffic_summary(_views(spark, input_dir, "user_id"), size)


def approx_visitor_table(spark: SparkSession, input_dir: str, size: int = HOUR) -> DataFrame:
    """HyperLogLog estimate of the visitors per hour: ``window_end, uv_estimate``."""
    prepare(spark)
    views = _raw_views(read_table(spark, input_dir, "user_behavior"))
    return V.approx_visitors(views, size)


def _raw_views(behavior: DataFrame) -> DataFrame:
    """Page views without removing copies (a sketch ignores repeated users anyway)."""
    return behavior.where(F.col("behavior") == F.lit("pv")).select("user_id", "ts")


def uv_running_table(spark: SparkSession, input_dir: str, size: int = HOUR, skip_first: int = 0) -> DataFrame:
    """Running slot count per hour, one row per new slot: ``window_end, ts, uv``."""
    return V.uv_running(_views(spark, input_dir, "user_id"), size, skip_first)


def uv_every_n_table(spark: SparkSession, input_dir: str, size: int = HOUR, n: int = 100) -> DataFrame:
    """Slot count after every n-th view of each hour: ``window_end, rows_seen, uv``."""
    return V.uv_every_n(_views(spark, input_dir, "user_id"), size, n)


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def run_page_view_job(spark: SparkSession, input_path: str, output_dir: str, size: int = HOUR) -> dict[str, str]:
    """Hourly page views of a behavior table, written to ``<output_dir>/counts``."""
    prepare(spark)
    views = distinct_views(read_path(spark, input_path, "user_behavior"))
    return {"counts": _write(V.page_views(views, size), os.path.join(output_dir, "counts"))}


def run_unique_visitor_job(spark: SparkSession, input_path: str, output_dir: str,
                           size: int = HOUR) -> dict[str, str]:
    """Hourly exact unique visitors of a behavior table, written to ``<output_dir>/counts``."""
    prepare(spark)
    views = distinct_views(read_path(spark, input_path, "user_behavior"), "user_id")
    return {"counts": _write(V.unique_visitors(views, size), os.path.join(output_dir, "counts"))}


def run_unique_visitor_bloom_job(spark: SparkSession, input_path: str, output_dir: str, size: int = HOUR,
                                 n: int = 100) -> dict[str, str]:
    """Hourly bitmap-slot visitors, kept as one upserted row per hour, with early counts.

    Writes ``early`` (the count after every n-th view of an hour) and merges the
    final counts into the keyed table ``counts``: a rerun replaces each hour's
    row, it never adds to it.
    """
    prepare(spark)
    views = distinct_views(read_path(spark, input_path, "user_behavior"), "user_id")
    paths = {"early": os.path.join(output_dir, "early"), "counts": os.path.join(output_dir, "counts")}
    _write(V.uv_every_n(views, size, n), paths["early"])
    # Copies of a view change no count of distinct slots, so they need not be removed here.
    raw = _raw_views(read_path(spark, input_path, "user_behavior"))
    slot_table(spark, paths["counts"]).merge(V.slot_visitors(raw, size))
    return paths


def slot_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table of hourly slot counts, ``window_end, uv``; of several counts of an hour the largest holds."""
    return KeyedTable(spark, path, ["window_end"], {"uv": F.max})


def _behavior_path(input_dir: str) -> str:
    return table_path(input_dir, "user_behavior")


def page_view_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the page-view job on ``input_dir`` and read the hourly counts back."""
    paths = run_page_view_job(spark, _behavior_path(input_dir), scratch_path(spark, "page-views"))
    return spark.read.parquet(paths["counts"])


def unique_visitor_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the unique-visitor job on ``input_dir`` and read the hourly counts back."""
    paths = run_unique_visitor_job(spark, _behavior_path(input_dir), scratch_path(spark, "unique-visitors"))
    return spark.read.parquet(paths["counts"])


def unique_visitor_bloom_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the bitmap-slot visitor job on ``input_dir`` and read the keyed table back."""
    paths = run_unique_visitor_bloom_job(spark, _behavior_path(input_dir), scratch_path(spark, "uv-bloom"))
    return slot_table(spark, paths["counts"]).read()
