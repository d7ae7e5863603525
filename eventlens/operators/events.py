"""Row-level operators: copy removal and the event filters.

A log row delivered twice comes back with the same ``seq`` and identical values,
so ``dedupe`` keeps one row per ``seq``. Spark plans it as a partial hash
aggregate before the shuffle, so only distinct rows of each input partition
cross the network, and only the columns the caller kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per delivered event (rows with equal ``key`` are copies)."""
    return df.dropDuplicates([key])


def filter_page_views(df: DataFrame, behavior_col: str = "behavior", value: str = "pv") -> DataFrame:
    """Keep rows whose behavior is exactly ``pv`` (case and white space matter)."""
    return df.where(F.col(behavior_col) == F.lit(value))


def filter_uninstalls(df: DataFrame, behavior_col: str = "behavior",
                      dropped: tuple[str, ...] = ("UNINSTALL",)) -> DataFrame:
    """Drop marketing actions whose behavior is exactly one of ``dropped``."""
    return df.where(~F.col(behavior_col).isin(*dropped))


def filter_static_assets(df: DataFrame, url_col: str = "url",
                         suffixes: tuple[str, ...] = (".css", ".js")) -> DataFrame:
    """Drop requests whose url ends in a static-asset suffix, case-sensitively.

    ``/a.js?v=1``, ``/a.JS`` and ``/a.json`` stay; only a literal ending counts.
    """
    url = F.col(url_col)
    static = None
    for s in suffixes:
        cond = url.endswith(s)
        static = cond if static is None else (static | cond)
    return df.where(~static)
