"""Packing documents into training sequences by concatenate and cut.

All documents form one long row of tokens, cut into windows of equal length. The first pass turns texts
into token ids and notes where each document starts within its partition. The partitions' totals, summed
in order, give each partition its place in the long row; the second pass cuts every document at the window
boundaries it crosses. Only the last window has room to spare.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.staging import staged

WINDOW, END_ID = 2048, 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary was built to split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Special tokens that the vocabulary's own tokenizer finds in texts.
SPECIAL = {"<|endoftext|>": 50256}


@cache
def tokenizer(path: str, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file. Names in ``special`` are one token each, other names are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(special))


def token_ids(docs: DataFrame, vocabulary: str, end_id: int, special: dict[str, int] | None = None) -> DataFrame:
    """Per document: doc_id, its partition, the partition's tokens before it, its own, and their ids.

    Ids are stored as little-endian integers of 32 bits. ``vocabulary`` must be readable on all executors.
    """

    names = tuple((special or {}).items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, codes = TaskContext.get().partitionId(), 0, tokenizer(vocabulary, names)
        for batch in batches:
            ids = [np.append(codes.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id) for text in batch.column(1)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(lengths), packed],
                ["doc_id", "part", "before", "tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, part int, before long, tokens long, ids binary")


def pack_documents(
    docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID, special: dict[str, int] | None = None
) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before the piece), length, doc_tokens,
    sequence_id, offset within the sequence, and ids as little-endian integers of 32 bits. Each document
    ends with ``end_id``; a null or empty text is that token alone. Rows that repeat are packed each time.
    An empty table gives no pieces. Names of special tokens in a text are ordinary text, so that no text can
    end a document early, unless ``special`` gives their ids.
    """
    encoded = staged(token_ids(docs, vocabulary, end_id, special), "token_ids")
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input, so this table's size is bounded by their number.
    places = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("place"))
    first = F.col("place") + F.col("before")
    placed = encoded.join(F.broadcast(places), "part").select("doc_id", "tokens", first.alias("first"), "ids")
    number = F.explode(F.sequence(F.floor(F.col("first") / window), F.floor((F.col("first") + F.col("tokens") - 1) / window)))
    start = F.greatest(F.lit(0), F.col("sequence_id") * window - F.col("first"))
    end = F.least(F.col("tokens"), (F.col("sequence_id") + 1) * window - F.col("first"))
    return (
        placed.withColumn("sequence_id", number)
        .withColumn("start", start)
        .withColumn("length", end - F.col("start"))
        .select(
            "doc_id", "start", "length", F.col("tokens").alias("doc_tokens"), "sequence_id",
            (F.col("first") + F.col("start") - F.col("sequence_id") * window).alias("offset"),
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        )
    )


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of a folder's ``documents`` lies, with a checksum of its token ids.

    ``tokenizers`` is the folder with the vocabulary, by default that of the variable TOKENIZER_DIR. Ids are those of
    the vocabulary's own tokenizer, special tokens included.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, special=SPECIAL)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
