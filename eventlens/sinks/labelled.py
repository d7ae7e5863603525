"""Labelled outputs: one result written under several labels or destinations.

``write_labelled`` keeps all labels under one root, one folder per label, and
rewrites only the labels present in the data (dynamic partition overwrite), so
other labels survive and a rewrite never doubles rows. ``write_routes`` splits
one result into separate tables (a main output and side outputs); the result
is computed once and stored in the shared checkpoint folder first, so the
routes never recompute it, and every route is written even when it is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def write_labelled(df: DataFrame, root: str, label_col: str = "label") -> None:
    """Write ``df`` under ``root`` partitioned by ``label_col``, replacing only the labels written.

    Rows are rebalanced by label: small labels give one file each, and a large one is split over tasks.
    """
    (df.hint("rebalance", label_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(label_col).parquet(root))


def read_labelled(spark: SparkSession, root: str, labels: list[str] | None = None,
                  label_col: str = "label") -> DataFrame:
    """Read labelled outputs back, all labels or only ``labels``."""
    df = spark.read.parquet(root)
    if labels is not None:
        df = df.where(F.col(label_col).isin(*labels))
    return df


def write_routes(spark: SparkSession, df: DataFrame, route_col: str, routes: list[str],
                 output_dir: str) -> dict[str, str]:
    """Write the rows of each route value to ``<output_dir>/<route>``; returns the paths."""
    staged_path = scratch_path(spark, "routes")
    df.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    paths = {}
    for route in routes:
        paths[route] = os.path.join(output_dir, route)
        staged.where(F.col(route_col) == F.lit(route)).write.mode("overwrite").parquet(paths[route])
    return paths


def read_routes(spark: SparkSession, paths: dict[str, str], name_col: str = "output") -> DataFrame:
    """The routed outputs read back, each row tagged with the output it came from."""
    frames = [spark.read.parquet(p).select(F.lit(name).alias(name_col), "*") for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
