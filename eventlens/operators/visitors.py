"""Traffic per tumbling window: page views and unique visitors.

Exact distinct counts are two-level aggregates (first per window and user, with
a partial aggregate before the shuffle, then per window), so a crawler with
millions of views costs one row per window and map task. The bitmap-slot count
maps each distinct (window, user) once to its slot in a one-hash filter; the
result never exceeds the exact count. The estimate uses HyperLogLog sketches,
whose state per window has a fixed size and merges across windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import SLOT_BITS, SLOT_SEED, floor_div, slot_of
from eventlens.operators.ordered import blocked_running_sum, ordered_index
from eventlens.operators.windows import window_end_of

HOUR = 3600


def page_views(views: DataFrame, size: int = HOUR) -> DataFrame:
    """Views per tumbling window: ``window_end, cnt`` (``views`` already one row per event)."""
    return (views.select(window_end_of("ts", size).alias("window_end"))
                 .groupBy("window_end").agg(F.count(F.lit(1)).alias("cnt")))


def window_users(views: DataFrame, size: int = HOUR) -> DataFrame:
    """One row per window and visiting user, with that user's views: ``window_end, user_id, views``."""
    return (views.select(window_end_of("ts", size).alias("window_end"), "user_id")
                 .groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("views")))


def unique_visitors(views: DataFrame, size: int = HOUR) -> DataFrame:
    """Distinct users per tumbling window: ``window_end, uv``. Copies do not matter."""
    return (window_users(views, size).groupBy("window_end")
                                     .agg(F.count(F.lit(1)).alias("uv")))


def slot_visitors(views: DataFrame, size: int = HOUR, bits: int = SLOT_BITS,
                  seed: int = SLOT_SEED) -> DataFrame:
    """Distinct bitmap slots of the visitors per window: ``window_end, uv``."""
    slots = window_users(views, size).select("window_end", slot_of("user_id", bits, seed).alias("slot"))
    return slots.groupBy("window_end").agg(F.countDistinct("slot").alias("uv"))


def traffic_summary(views: DataFrame, size: int = HOUR, bits: int = SLOT_BITS,
                    seed: int = SLOT_SEED) -> DataFrame:
    """``window_end, pv, uv, uv_slots`` side by side, from one pass over (window, user) counts."""
    users = window_users(views, size).withColumn("slot", slot_of("user_id", bits, seed))
    return users.groupBy("window_end").agg(F.sum("views").cast("long").alias("pv"),
                                           F.count(F.lit(1)).alias("uv"),
                                           F.countDistinct("slot").alias("uv_slots"))


def visitor_sketches(views: DataFrame, size: int = HOUR, lg_config_k: int = 12) -> DataFrame:
    """A HyperLogLog sketch of the visitors of each window: ``window_end, sketch``.

    A sketch has a fixed size (2^lg_config_k registers) whatever the number of
    visitors, and sketches of several windows merge with ``hll_union_agg``.
    """
    return (views.select(window_end_of("ts", size).alias("window_end"), "user_id")
                 .groupBy("window_end")
                 .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))


def approx_visitors(views: DataFrame, size: int = HOUR, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per window: ``window_end, uv_estimate``.

    With 2^12 registers the relative standard error is about 1.6%, and small
    counts are nearly exact, well inside a 10% bound.
    """
    sketches = visitor_sketches(views, size, lg_config_k)
    return sketches.select("window_end", F.hll_sketch_estimate("sketch").cast("long").alias("uv_estimate"))


def merge_visitor_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Estimate distinct users of unions of windows from their sketches alone."""
    return (sketches.groupBy(*group_cols)
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("long")
                         .alias("uv_estimate")))


def _with_slots(views: DataFrame, size: int, bits: int, seed: int, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    return views.select(window_end_of("ts", size).alias("window_end"), *order,
                        slot_of("user_id", bits, seed).alias("slot"))


def uv_running(views: DataFrame, size: int = HOUR, skip_first: int = 0, bits: int = SLOT_BITS,
               seed: int = SLOT_SEED) -> DataFrame:
    """A running slot count per window, one row per view that adds a new slot.

    Views are walked per window in (ts, seq) order after skipping the first
    ``skip_first``; returns ``window_end, ts, uv``. The first view of each slot
    is a grouped minimum (no per-window sort of all views); only those first
    views are numbered, by the range-partitioned index.
    """
    rows = _with_slots(views, size, bits, seed)
    if skip_first > 0:
        rows = ordered_index(rows, ["window_end"], ["ts", "seq"], "_n").where(F.col("_n") > skip_first)
    firsts = (rows.groupBy("window_end", "slot")
                  .agg(F.min(F.struct("ts", "seq")).alias("_f"))
                  .select("window_end", F.col("_f.ts").alias("ts"), F.col("_f.seq").alias("seq")))
    numbered = ordered_index(firsts, ["window_end"], ["ts", "seq"], "uv")
    return numbered.select("window_end", "ts", "uv")


def uv_every_n(views: DataFrame, size: int = HOUR, n: int = 100, bits: int = SLOT_BITS,
               seed: int = SLOT_SEED, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Slot count after every ``n``-th view of each window: ``window_end, rows_seen, uv``.

    Views are numbered per window in the order of the columns ``order``; each slot counts from its
    first view's number. The count at view ``k*n`` is a running sum over
    checkpoints of the slots first seen since the previous checkpoint.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    rows = ordered_index(_with_slots(views, size, bits, seed, order), ["window_end"], list(order), "_n")
    new_slots = (rows.groupBy("window_end", "slot").agg(F.min("_n").alias("_first"))
                     .select("window_end", floor_div(F.col("_first") + F.lit(n - 1), n).alias("_k"))
                     .groupBy("window_end", "_k").agg(F.count(F.lit(1)).alias("_new")))
    checkpoints = rows.where(F.col("_n") % n == 0).select("window_end", floor_div("_n", n).alias("_k"))
    joined = (checkpoints.join(new_slots, ["window_end", "_k"], "left")
                         .select("window_end", "_k", F.coalesce("_new", F.lit(0)).cast("long").alias("_new")))
    running = blocked_running_sum(joined, ["window_end"], "_k", "_new", "uv")
    return running.select("window_end", (F.col("_k") * F.lit(n)).alias("rows_seen"), "uv")
