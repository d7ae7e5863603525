"""Comparing a DataFrame with SQL that DuckDB runs over the same tables.

The test tables live in the folder named by TEST_DATA_DIR, which holds
``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from eventlens.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_rows(sql: str, input_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every log table of ``input_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(input_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """The DataFrame's rows equal ``expected_rows`` as a multiset."""
    got = [tuple(r) for r in (spark_df.select(*columns) if columns else spark_df).collect()]
    g, e = as_multiset(got), as_multiset(expected_rows)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected_rows)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
