"""Raw logs in and out: text scans, typed ingest, event filters and topic records.

Text is always read with Spark's text source (one ``value`` column, a fixed
schema) and parsed with column expressions, so ingest is a single scan that
scales with the files. Lines that do not parse follow the ``on_error`` policy
of :mod:`eventlens.operators.ingest`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import ingest as I
from eventlens.operators.events import dedupe, filter_page_views, filter_static_assets, filter_uninstalls
from eventlens.operators.ordered import arrival_lateness
from eventlens.session import prepare, scratch_path
from eventlens.sources.tables import read_path, read_table, table_path

#: The raw logs, with the milliseconds in a unit of their ``ts``; access lines hold theirs in the text.
LOG_UNITS = {"user_behavior": 1000, "access_lines": None, "app_marketing": 1, "ad_click_log": 1000, "login_log": 1000,
             "order_log": 1000, "receipt_log": 1000}

TEXT_FIELDS = {
    "behavior": I.BEHAVIOR_FIELDS,
    "ad_clicks": I.AD_CLICK_FIELDS,
    "logins": I.LOGIN_FIELDS,
    "order_events": I.ORDER_FIELDS,
    "receipts": I.RECEIPT_FIELDS,
}


def scan_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in ``folder``: ``line``, without its terminator.

    Lines end at ``\\n``; one ``\\r`` just before it is removed, and any other ``\\r``
    stays part of the line. Files are split across tasks.
    """
    lines = spark.read.text(folder, lineSep="\n")
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("line"))


def ingest_text(spark: SparkSession, folder: str, kind: str,
                on_error: str = "fail") -> tuple[DataFrame, DataFrame | None]:
    """Parse comma-separated log files of ``kind`` into a typed table and a quarantine."""
    lines = scan_log_files(spark, folder).select(F.col("line").alias("value"))
    return I.parse_delimited(lines, TEXT_FIELDS[kind], "value", on_error, what=f"{kind} line")


def run_ingest_text(spark: SparkSession, folder: str, kind: str, output_dir: str,
                    on_error: str = "keep") -> dict[str, str]:
    """Write the typed table to ``<output_dir>/rows`` and, with ``keep``, bad lines to ``quarantine``."""
    prepare(spark)
    rows, bad = ingest_text(spark, folder, kind, on_error)
    paths = {"rows": os.path.join(output_dir, "rows")}
    rows.write.mode("overwrite").parquet(paths["rows"])
    if bad is not None:
        paths["quarantine"] = os.path.join(output_dir, "quarantine")
        bad.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def ingested(spark: SparkSession, folder: str, kind: str, on_error: str = "keep") -> DataFrame:
    """Run :func:`run_ingest_text` into a fresh folder and read the typed rows back."""
    paths = run_ingest_text(spark, folder, kind, scratch_path(spark, f"ingest-{kind}"), on_error)
    return spark.read.parquet(paths["rows"])


def run_ingest_access_log(spark: SparkSession, input_path: str, output_dir: str, on_error: str = "keep",
                          zone: str = "UTC") -> dict[str, str]:
    """Parse an access-lines table into ``requests`` and, with ``keep``, a ``quarantine``."""
    prepare(spark)
    good, bad = I.parse_access_lines(read_path(spark, input_path, "access_lines"), zone, on_error)
    paths = {"requests": os.path.join(output_dir, "requests")}
    good.write.mode("overwrite").parquet(paths["requests"])
    if bad is not None:
        paths["quarantine"] = os.path.join(output_dir, "quarantine")
        bad.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def ingest_access_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse ``input_dir``'s access lines, quarantining bad ones, and read the requests back."""
    paths = run_ingest_access_log(spark, table_path(input_dir, "access_lines"), scratch_path(spark, "access"))
    return spark.read.parquet(paths["requests"])


def filter_page_views_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The page-view rows of the behavior log, unchanged, copies included."""
    prepare(spark)
    return filter_page_views(read_table(spark, input_dir, "user_behavior"))


def filter_uninstalls_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The marketing log without uninstall actions."""
    prepare(spark)
    return filter_uninstalls(read_table(spark, input_dir, "app_marketing"))


def filter_static_assets_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed requests without stylesheet and script files."""
    prepare(spark)
    good, _ = I.parse_access_lines(read_table(spark, input_dir, "access_lines"), on_error="drop")
    return filter_static_assets(good)


def behavior_records(behavior: DataFrame) -> DataFrame:
    """The topic records of a behavior log: one ``value`` per delivered event."""
    return I.encode_behavior(dedupe(behavior))


def behavior_topic_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """The records that publishing ``input_dir``'s behavior log puts on the topic."""
    prepare(spark)
    return behavior_records(read_table(spark, input_dir, "user_behavior"))


def lateness_summary(late: DataFrame, keys: list[str], share: int = 999) -> DataFrame:
    """Per group of ``keys``: ``events, late, max_lateness_ms, usual_lateness_ms`` of the column ``lateness``.

    ``share`` in a thousand events are no later than usual. Events are counted per lateness first, so the running
    counts cover different values only.
    """
    counts = late.groupBy(*keys, "lateness").agg(F.count("*").alias("n"))
    upto = Window.partitionBy(*keys).orderBy("lateness")
    ranked = counts.withColumn("upto", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(Window.partitionBy(*keys)))
    usual = F.min(F.when(F.col("upto") * 1000 >= F.col("all") * share, F.col("lateness")))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("events"), F.coalesce(F.sum(F.when(F.col("lateness") > 0, F.col("n"))), F.lit(0)).alias("late"),
                                     F.max("lateness").alias("max_lateness_ms"), usual.alias("usual_lateness_ms"))


def log_lateness_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """How late events arrive in each raw log, to choose the delay of the jobs that read it as a stream."""
    prepare(spark)
    parts = []
    for log, unit in LOG_UNITS.items():
        rows = read_table(spark, input_dir, log)
        if unit is None:
            rows, _ = I.parse_access_lines(rows, on_error="drop", distinct=False, keep=("seq", "ts"))
        time = F.unix_millis("ts") if unit is None else F.col("ts") * unit
        parts.append(arrival_lateness(rows.select("seq", time.alias("ts"))).withColumn("log", F.lit(log)))
    late = parts[0]
    for part in parts[1:]:
        late = late.unionByName(part)
    return lateness_summary(late, ["log"])
