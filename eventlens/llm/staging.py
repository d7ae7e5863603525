"""Intermediate tables and row keys that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor, and ids that Spark
    assigned to rows stay as they are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def document_key(doc_id: Column, text: Column) -> Column:
    """A string of the id and a hash of the text, which tells documents apart even where ids repeat or are missing."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), F.xxhash64(text).cast("string"))


def keep_documents(docs: DataFrame, kept_keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document key is in the column ``key`` of ``kept_keys``, each key once.

    The join leaves the rows dealt out and sorted by key, so dropping repeated rows moves nothing.
    """
    key = fresh_name(docs, "document_key")
    keyed = docs.withColumn(key, document_key(docs["doc_id"], docs["text"]))
    return keyed.join(kept_keys.select(F.col("key").alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)
