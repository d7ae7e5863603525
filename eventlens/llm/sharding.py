"""Writing a corpus as shards in random order by a two-pass external shuffle.

The first pass scatters rows into buckets that fit in memory, by a seeded hash. The second shuffles each
bucket by Fisher-Yates. Read one after another, the buckets are a random order of the whole corpus, which
is cut into shards whose row counts differ by at most one.

A task sorts the buckets of its partition apart and holds one of them at a time, so a large corpus needs far
fewer partitions than buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.sql.window import Window

from eventlens.llm.staging import fresh_name

SHARDS = 16
#: Text bytes that a bucket holds on average, and buckets that share a partition at most.
BUCKET_BYTES, SHARED = 32 << 20, 64
#: Rows that a task hands on at a time.
BATCH_ROWS = 2048


def text_bytes(text: Column) -> Column:
    """Bytes of a row: those of its text and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled_buckets(scattered: DataFrame, seed: int, most_bytes: int) -> DataFrame:
    """Rows (bucket, row) that lie together by bucket, each bucket in random order, with their ``slot`` in it.

    A bucket of more than ``most_bytes`` is shuffled in parts of about that size. Only rows that are repeated very
    often, and so belong to one bucket, can fill one that far.
    """

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, size, first = None, [], 0, 0

        def shuffled() -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(held)
            order = np.random.default_rng([seed, bucket, first]).permutation(len(rows))  # a Fisher-Yates shuffle
            for at in range(0, len(rows), BATCH_ROWS):
                part = rows.take(pa.array(order[at : at + BATCH_ROWS]))
                slots = np.arange(first + at, first + at + len(part))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(slots)], ["bucket", "row", "slot"])

        for batch in batches:
            numbers = batch["bucket"].to_numpy()
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)]):
                if held and (numbers[start] != bucket or size > most_bytes):
                    yield from shuffled()
                    first = first + sum(map(len, held)) if numbers[start] == bucket else 0
                    held, size = [], 0
                if start < end:
                    bucket = int(numbers[start])
                    held.append(batch.slice(start, end - start))
                    size += held[-1].nbytes
        if held:
            yield from shuffled()

    return scattered.mapInArrow(mix, StructType([*scattered.schema.fields]).add("slot", LongType()))


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal documents (doc_id, text) into shards in random order, all their columns kept.

    Adds ``shard`` and ``slot``, the place in the shard without gaps (with ``_`` after the name where the
    table has such a column). The order depends on the seed, which is not negative, and on ids and texts, so reruns
    agree. Null texts and ids are dealt out like others. An empty table gives an empty result.
    """
    shard, slot = fresh_name(docs, "shard"), fresh_name(docs, "slot")
    rows, size = docs.select(F.count("*"), F.sum(text_bytes(docs["text"]))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = min(buckets, max(usual, -(-buckets // SHARED)))
    mark = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    marked = docs.select(F.pmod(mark, F.lit(buckets)).cast("int").alias("bucket"), mark.alias("mark"), F.struct(*docs.columns).alias("row"))
    # Rows arrive in any order, so each bucket is put in a fixed one first.
    scattered = marked.repartitionById(parts, F.pmod("bucket", F.lit(parts))).sortWithinPartitions("bucket", "mark")
    mixed = shuffled_buckets(scattered.select("bucket", "row"), seed, 8 * bucket_bytes)
    counts = marked.groupBy("bucket").agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, so this table's size is bounded by the input's bytes over those of a bucket.
    starts = counts.select("bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    placed = mixed.join(F.broadcast(starts), "bucket").select("row", (F.col("first") + F.col("slot")).alias("place"))
    dealt = placed.withColumn("shard", F.floor(((F.col("place") + 1) * shards - 1) / F.lit(max(rows, 1))).cast("int"))
    return dealt.select("row.*", F.col("shard").alias(shard), (F.col("place") - F.floor(F.col("shard") * F.lit(rows) / shards)).alias(slot))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the shuffled shards as Parquet folders ``shard=0``, ``shard=1`` and so on; each task writes its bucket."""
    dealt = shuffled_shards(docs, shards)
    dealt.write.partitionBy(dealt.columns[-2]).parquet(path)


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document of a folder's ``documents`` table, with its size and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shuffled_shards(docs).select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
