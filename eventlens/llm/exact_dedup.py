"""Exact deduplication by naming blocks of text.

Each text is cut into blocks of a fixed number of bytes. Sorting the distinct blocks gives each an
integer name; then adjacent names are paired and the distinct pairs named in turn, until every document
has one name. Two documents share it exactly when their texts are equal, whatever their length.

Only the first step handles text. It moves each distinct block once and checks that no two different
blocks share a 128-bit fingerprint, so all later joins carry integers alone.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import document_key, keep_documents, staged

#: Small enough that most texts have several blocks, which many share even where whole texts differ.
BLOCK_BYTES = 512
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rounds of pairing that fit in an identity beside the name: texts of up to 2**64 blocks.
ROUNDS = 64


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_blocks(text: Column, block_bytes: int) -> Column:
    """The text's bytes cut into blocks; an empty text is one empty block."""

    def cut(raw: Column) -> Column:
        last = F.greatest(F.ceil(F.octet_length(raw) / block_bytes) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))

    return F.transform(F.array(text.cast("binary")), cut)[0]  # binds the bytes, so the text is converted once


def fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("f1"), F.xxhash64(block, F.lit(seed)).alias("f2"))


def name_rows(rows: DataFrame, name: str) -> DataFrame:
    """Give distinct rows integer names, in sorted order within each partition."""
    return staged(rows.sortWithinPartitions(*rows.columns).withColumn("name", F.monotonically_increasing_id()), name)


def name_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Integer names by fingerprint, and the seed whose fingerprints tell all blocks apart."""
    blocks = docs.select(F.explode(text_blocks(normalised(docs["text"]), block_bytes)).alias("block"))
    for seed in count():
        marked = blocks.select(fingerprint(F.col("block"), seed).alias("f"), "block").select("f.*", "block")
        named = name_rows(marked.groupBy("f1", "f2").agg(F.count_distinct("block").alias("texts")), "block_names")
        if named.filter("texts > 1").isEmpty():
            return named.drop("texts"), seed


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``row``, doc_id, key, text_sha256 and ``identity``, equal for equal texts only."""
    names, seed = name_blocks(docs, block_bytes)
    text = normalised(docs["text"])
    listed = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            docs["doc_id"],
            document_key(docs["doc_id"], docs["text"]).alias("key"),
            F.sha2(text, 256).alias("text_sha256"),
            F.transform(text_blocks(text, block_bytes), lambda b: fingerprint(b, seed)).alias("blocks"),
        ),
        "block_lists",
    )
    marks = listed.select("row", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("pos", "f")).select("row", "parts", "pos", "f.*")
    level = staged(marks.join(names, ["f1", "f2"]).select("row", "parts", "pos", "name"), "named_blocks")
    done = []
    for round_ in range(ROUNDS):
        done.append(level.filter("parts = 1").select("row", (F.col("name") * ROUNDS + round_).alias("identity")))
        longer = level.filter("parts > 1")
        if longer.isEmpty():
            break
        at = lambda side: F.max(F.when(F.col("pos") % 2 == side, F.col("name")))
        pairs = staged(
            longer.groupBy("row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(at(0).alias("left"), F.coalesce(at(1), F.lit(-1)).alias("right")),
            "block_pairs",
        )
        names = name_rows(pairs.select("left", "right").distinct(), "pair_names")
        level = staged(pairs.join(names, ["left", "right"]).select("row", "parts", "pos", "name"), "named_pairs")
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return listed.drop("blocks").join(identities, "row")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents (doc_id, text) whose texts are equal once A-Z is lower-cased.

    Returns one row per document: doc_id, keep_id (the group's largest doc_id), group_size, kept,
    text_sha256 of the normalised text, and the document's key. Null texts count as empty ones, so they
    form one group with them. A null doc_id ranks below all others. Of rows that repeat the same doc_id
    exactly one is kept. An empty table gives an empty result; columns besides doc_id and text are not read.
    """
    named = staged(name_documents(docs, block_bytes), "document_names")
    groups = named.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    # Joined as a table of its own, the groups leave Spark free to split a large one over tasks.
    return named.join(staged(groups, "text_groups"), "identity").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "key"
    )


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with all their columns, of equal texts only the one with the largest doc_id."""
    return keep_documents(docs, exact_groups(docs, block_bytes).filter("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a folder's ``documents`` table."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("key")
