"""Removing passages that earlier documents already hold, by level-wise doubling.

A passage is a window of words. If a window is repeated, so is every run of half its length in it. The
first level therefore looks at half-length runs, and of each window only at the run with the least hash,
which is the same wherever the window stands. Only windows whose run is repeated are extended to twice
that length; those that then stand in a document with a smaller doc_id are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import document_key, staged
from eventlens.llm.words import WORD, run_hashes, split_words, word_hashes

#: Words in a window.
WINDOW = 50


def window_marks(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window of words, the least hash of the runs of ``length`` words in it."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least, have, want = run_hashes(hashes, length), 1, window - length + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least.view(np.int64)


def doubled_lengths(window: int, levels: int) -> list[int]:
    """Run lengths that double from level to level and end at the window's."""
    return [-(-window // 2**left) for left in reversed(range(levels))]


def level_marks(docs: DataFrame, window: int, length: int, before: int | None) -> DataFrame:
    """Marks (mark, doc_id) of the windows that are left, each once for a document.

    ``before`` is the run length of the level before, whose repeated marks are in the column ``marks``.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                hashes = word_hashes(split_words(text.as_py()))
                found = window_marks(hashes, window, length)
                if before:
                    found = found[np.isin(window_marks(hashes, window, before), batch.column(2)[row].values.to_numpy())]
                if len(found := np.unique(found)):
                    ids = np.full(len(found), batch.column(0)[row].as_py(), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids)], ["mark", "doc_id"])

    return docs.select("doc_id", "text", *(["marks"] if before else [])).mapInArrow(mark, "mark long, doc_id long")


def cut_windows(docs: DataFrame, window: int) -> DataFrame:
    """Remove the words that windows with a hash in ``marks`` cover: key, n_removed, text of the words kept."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, texts = [], []
            for text, marks in zip(batch.column(1), batch.column(2)):
                words = split_words(text.as_py())
                found = window_marks(word_hashes(words), window, window)
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(np.isin(found, marks.values.to_numpy()))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                kept = np.cumsum(edges[:-1]) == 0
                removed.append(int(len(words) - kept.sum()))
                texts.append(" ".join([word for word, keep in zip(words, kept) if keep]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["key", "n_removed", "text"])

    return docs.select("key", "text", "marks").mapInArrow(cut, "key string, n_removed long, text string")


def shortened_documents(docs: DataFrame, window: int = WINDOW, levels: int = 2) -> DataFrame:
    """The documents (doc_id, text) that lose words, with what is left of them.

    Words are runs of characters other than ASCII white space. Returns key, n_removed and text, the words
    kept, joined by spaces. Each word goes that lies in a window whose words also stand in a row in a
    document with a smaller doc_id. Repeats within a document, or between rows with the same doc_id, stay;
    so do rows without doc_id, which have no place in the order. Windows are told apart by 64-bit hashes.
    """
    left = docs.filter("doc_id is not null").select(docs["doc_id"].cast("long").alias("doc_id"), document_key(docs["doc_id"], docs["text"]).alias("key"), "text")
    before = None
    for length in doubled_lengths(window, levels):
        marks = staged(level_marks(left, window, length, before), "marks")
        repeated = staged(marks.groupBy("mark").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last"), "repeated_marks")
        later = "doc_id > first" if length == window else "true"
        lists = marks.join(repeated, "mark").filter(later).groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
        left = staged(left.drop("marks").join(lists, "doc_id"), "candidates")
        before = length
    return cut_windows(left, window).filter("n_removed > 0").dropDuplicates(["key"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder's ``documents`` table: its words, those removed, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    whole = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.sha2(F.array_join(w, " "), 256).alias("digest")))[0].alias("all"))
    cut = shortened_documents(docs).select("key", "n_removed", F.sha2("text", 256).alias("digest"))
    return whole.join(cut, "key", "left").select("doc_id", "all.n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("digest", "all.digest").alias("kept_sha256"))
