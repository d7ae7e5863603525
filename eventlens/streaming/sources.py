"""Log folders read as unbounded streams, with event time and watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import TABLES

EVENT_TIME = "_et"


def read_log_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``folder`` (any depth) with table ``name``'s schema.

    Each micro-batch takes all new files, or the oldest ``max_files`` of them, so
    that a folder filled in log order can be read in log order.
    """
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream the lines of text files landing under ``folder``: one ``value`` per line.

    Lines end at ``\\n``; one ``\\r`` just before it is removed, and any other
    ``\\r`` stays part of the line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.load(folder)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def with_event_time(df: DataFrame, ts: Column, delay_seconds: int) -> DataFrame:
    """Add the event time ``_et`` from ``ts`` and a watermark ``delay_seconds`` behind the largest seen.

    The clock is the largest event time seen minus the delay; a row is late
    only when it is strictly before the clock. Spark treats rows at or before
    its watermark as late, so the watermark is set one millisecond behind the
    clock: with a delay of 0, later rows sharing the newest time still count.
    """
    delay_ms = int(delay_seconds) * 1000 + 1
    return df.withColumn(EVENT_TIME, ts).withWatermark(EVENT_TIME, f"{delay_ms} milliseconds")


def seconds_time(col: str = "ts") -> Column:
    """Event time of an epoch-seconds column."""
    return F.timestamp_seconds(F.col(col))


def millis_time(col: str = "ts") -> Column:
    """Event time of an epoch-milliseconds column."""
    return F.timestamp_millis(F.col(col))


def distinct_events(df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop copies of a delivered event (equal ``key``).

    The event time is part of the key, so a copy's state is dropped once the
    watermark passes it; a copy arriving after that is late and dropped anyway.
    """
    return df.dropDuplicates([key, EVENT_TIME])
