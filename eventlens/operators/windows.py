"""Event-time window counts on integer epoch times.

Windows are epoch-aligned and half-open: a window starting at ``s`` (a multiple
of ``slide``) holds rows with ``s <= ts < s + size``. Only windows holding a row
are emitted. ``ts``, ``size`` and ``slide`` share one unit (seconds or
milliseconds); results keep that unit.

Copying each row into every window it belongs to costs ``size / slide`` rows per
input row (360 for one hour sliding by ten seconds). Instead a row makes two
changes: one more from the first window that holds it, one less after the last.
Changes are summed per key and window start before the shuffle, so hot keys
collapse on the map side; a running sum over them is the count, which holds until
the next change. Only then does each stretch of equal counts become windows, which
no further shuffle carries. Windows are dealt out by key and time bucket, with a
row's changes cut at the buckets' borders, so no task grows with the data even for
a single global key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div

#: Windows of one key that are summed up in one go.
BUCKET_WINDOWS = 4096


def _ceil_div(c: Column, d: int) -> Column:
    return -floor_div(-c, d)


def sliding_count(df: DataFrame, keys: list[str], ts_col: str, size: int, slide: int,
                  bucket_windows: int = BUCKET_WINDOWS, weight: str | None = None) -> DataFrame:
    """Rows per key in every window of ``size`` starting at multiples of ``slide``.

    Returns ``*keys, window_start, window_end, cnt`` (times in the unit of
    ``ts_col``). Null keys form their own group. With ``weight``, a row counts as
    many times as that column says, as rows that were counted before do.
    """
    if size <= 0 or slide <= 0:
        raise ValueError("size and slide must be positive")
    ts, b = F.col(ts_col), bucket_windows
    first, after = _ceil_div(ts - F.lit(size - 1), slide), floor_div(ts, slide) + 1
    times = F.lit(1) if weight is None else F.col(weight)
    held = df.select(*keys, times.cast("long").alias("_w"), first.alias("_first"), after.alias("_after")).where("_first < _after")
    buckets = F.sequence(floor_div("_first", b), floor_div(F.col("_after") - 1, b))
    cut = held.select(*keys, "_w", "_first", "_after", F.explode(buckets).alias("_bucket"))
    start = F.struct(F.greatest(F.col("_first"), F.col("_bucket") * b).alias("k"), F.col("_w").alias("d"))
    end = F.struct(F.least(F.col("_after"), (F.col("_bucket") + 1) * b).alias("k"), (-F.col("_w")).alias("d"))
    changes = (cut.select(*keys, "_bucket", F.explode(F.array(start, end)).alias("_c"))
                  .groupBy(*keys, "_bucket", F.col("_c.k").alias("_k")).agg(F.sum("_c.d").alias("_d")))
    in_order = Window.partitionBy(*keys, "_bucket").orderBy("_k")
    counted = changes.select(*keys, "_k", F.sum("_d").over(in_order).alias("cnt"),
                             F.lead("_k").over(in_order).alias("_next")).where("cnt > 0")
    windows = counted.select(*keys, "cnt", F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_k"))
    window_start = F.col("_k") * F.lit(slide)
    return windows.select(*keys, window_start.alias("window_start"), (window_start + F.lit(size)).alias("window_end"), "cnt")


def tumbling_count(df: DataFrame, keys: list[str], ts_col: str, size: int) -> DataFrame:
    """Rows per key in each tumbling window of ``size``: ``*keys, window_start, window_end, cnt``."""
    start = floor_div(F.col(ts_col), size) * F.lit(size)
    return (df.select(*keys, start.alias("window_start"))
              .groupBy(*keys, "window_start")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("window_end", F.col("window_start") + F.lit(size))
              .select(*keys, "window_start", "window_end", "cnt"))


def window_end_of(ts: Column | str, size: int) -> Column:
    """End of the tumbling window of ``size`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (floor_div(ts, size) + F.lit(1)) * F.lit(size)
