"""Event-time window counts on streams, emitted once per closed window.

Sliding windows are counted in two chained stateful aggregations. The first
counts rows per key and *pane* (a tumbling slice of width gcd(size, slide)); a
pane is emitted when the watermark passes its end. The second sums closed panes
into the sliding windows that contain them, keyed by the pane's
``window_time``. Each row is stored once, in one pane, instead of once per
window holding it (360 copies for one hour sliding by ten seconds); only pane
counts, one per key and pane, are copied into windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.streaming.sources import EVENT_TIME


# Above this many windows per pane, start the query without whole-stage code
# generation (see ``eventlens.streaming.sinks``).
CODEGEN_MAX_COPIES = 32


def codegen_ok(size: int, slide: int) -> bool:
    """Whether a sliding count of ``size`` by ``slide`` can run with whole-stage code generation."""
    return -(-size // slide) <= CODEGEN_MAX_COPIES


def _span(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def stream_tumbling_count(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Rows per key and tumbling window: ``*keys, window_start, window_end, cnt`` (epoch seconds)."""
    counts = df.groupBy(F.window(EVENT_TIME, _span(size)).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.unix_seconds(F.col("_w.start")).alias("window_start"),
                         F.unix_seconds(F.col("_w.end")).alias("window_end"), "cnt")


def stream_sliding_count(df: DataFrame, keys: list[str], size: int, slide: int) -> DataFrame:
    """Rows per key in every window of ``size`` seconds starting at multiples of ``slide``.

    Returns ``*keys, window_start, window_end, cnt`` (epoch seconds) for every
    window holding a row, once the watermark passes its end.
    """
    pane = math.gcd(size, slide)
    panes = (df.groupBy(F.window(EVENT_TIME, _span(pane)).alias("_p"), *keys)
               .agg(F.count(F.lit(1)).alias("_cnt"))
               .select(F.window_time("_p").alias("_pt"), *keys, "_cnt"))
    if pane == size == slide:
        windows = panes.groupBy(F.window("_pt", _span(size)).alias("_w"), *keys)
    else:
        windows = panes.groupBy(F.window("_pt", _span(size), _span(slide)).alias("_w"), *keys)
    counts = windows.agg(F.sum("_cnt").cast("long").alias("cnt"))
    return counts.select(*keys, F.unix_seconds(F.col("_w.start")).alias("window_start"),
                         F.unix_seconds(F.col("_w.end")).alias("window_end"), "cnt")
