"""Checkpointed stream sinks that neither lose nor repeat output across restarts.

``append_table`` uses the Parquet file sink, whose commit log records every
written file under the output folder, so readers see each micro-batch once.
``batch_tables`` hands each micro-batch to a function that writes it under
``<output>/batch=<id>`` in overwrite mode: a batch replayed after a failure
replaces its own folder instead of adding to the output.

A streaming query copies the session's settings when it starts, so two of them can
be chosen for one query alone. ``codegen=False`` turns whole-stage code generation
off. It is used for sliding windows with hundreds of windows per pane, whose
generated expand code is too large to compile; Spark would retry and fall back on
every micro-batch. ``tasks`` is the largest number of tasks that keep the query's
state. Each writes files of its own in every micro-batch, however little it keeps.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


WHOLE_STAGE = "spark.sql.codegen.wholeStage"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def _start(spark: SparkSession, codegen: bool, tasks: int | None, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    settings = {} if codegen else {WHOLE_STAGE: "false"}
    if tasks is not None and tasks < int(spark.conf.get(SHUFFLE_TASKS)):
        settings[SHUFFLE_TASKS] = str(tasks)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_table(df: DataFrame, path: str, checkpoint: str, once: bool = True,
                 name: str | None = None, codegen: bool = True, tasks: int | None = None) -> StreamingQuery:
    """Append the stream's rows to the Parquet table at ``path``."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _start(df.sparkSession, codegen, tasks, lambda: _trigger(writer, once).start(path))


def batch_tables(df: DataFrame, write: Callable[[DataFrame, str], None], path: str, checkpoint: str,
                 once: bool = True, codegen: bool = True, tasks: int | None = None) -> StreamingQuery:
    """Call ``write(batch_df, folder)`` for every non-empty micro-batch; ``folder`` is per batch id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, os.path.join(path, f"batch={batch_id}"))

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(run)
    return _start(df.sparkSession, codegen, tasks, lambda: _trigger(writer, once).start())


def each_batch(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True,
               tasks: int | None = None) -> StreamingQuery:
    """Call ``handle(batch_df, batch_id)`` for every micro-batch, again with the same id after a failure."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _start(df.sparkSession, True, tasks, lambda: _trigger(writer, once).start())


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until an available-now query has consumed its input, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything a :func:`batch_tables` sink wrote, without the batch column."""
    return spark.read.parquet(path).drop("batch")
