"""Message-topic transport for log records (Kafka source and sink).

Records are unkeyed UTF-8 text values. Reading starts at the latest offset by
default; the checkpoint of a streaming query keeps the offsets, so a restart
loses no record. Publishing is at least once: a micro-batch that failed half way
is published again, so consumers should expect repeated records. The Kafka connector package must be on the
cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A stream of the topic's records (``key, value, topic, partition, offset, ...``)."""
    return (spark.readStream.format("kafka")
                 .option("kafka.bootstrap.servers", servers)
                 .option("subscribe", topic)
                 .option("startingOffsets", starting)
                 .load())


def publish_stream(records: DataFrame, servers: str, topic: str, checkpoint: str,
                   trigger_available_now: bool = True) -> StreamingQuery:
    """Publish a stream of ``value`` records; the checkpoint makes a restart resume.

    A micro-batch that had failed is published again as a whole.
    """
    writer = (records.selectExpr("CAST(value AS STRING) AS value").writeStream.format("kafka")
                     .option("kafka.bootstrap.servers", servers)
                     .option("topic", topic)
                     .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_batch(records: DataFrame, servers: str, topic: str) -> None:
    """Publish a bounded table of ``value`` records once."""
    (records.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
