"""Language identification for documents that may mix languages.

Each language is a distribution of character n-grams. A document's words are taken as draws from a mixture
of these distributions, and expectation-maximisation estimates the languages' shares in it. A language
stays in the set only if leaving it out would lower the likelihood by more than the penalty for one more
share, so stray foreign words do not count as a second language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
#: Documents that each language is learned from at most.
FIT_ROWS = 1000
#: Letters in an n-gram, and slots that n-grams are hashed to.
ORDER, SLOTS = 3, 1 << 17
#: Characters handled at once, so that long texts need no more memory.
STRETCH = 1 << 20
ROUNDS = 20


@cache
def letter_table() -> np.ndarray:
    """For each character its lower-case letter's code, or 0 where it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.uint32)


def letter_codes(text: str, table: np.ndarray) -> np.ndarray:
    """The text's letters as codes; each run of other characters is one 0, as are both ends."""
    codes = table[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    codes = np.concatenate([[np.uint32(0)], codes, [np.uint32(0)]])
    return codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]


def gram_slots(codes: np.ndarray) -> np.ndarray:
    """The slot of the n-gram that starts at each code."""
    mixed = codes[: 1 - ORDER].astype(np.uint64)
    for n in range(1, ORDER):
        mixed = mixed * np.uint64(0x9E3779B1) + codes[n : len(codes) - ORDER + 1 + n]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(47)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram slots (rows) by language (columns)."""

    languages: list[str]
    weights: np.ndarray

    def word_likelihoods(self, text: str, table: np.ndarray) -> np.ndarray:
        """The log-likelihood of each word in each language."""
        parts = []
        for start in range(0, len(text), STRETCH):
            codes = letter_codes(text[start : start + STRETCH], table)
            if len(codes) > ORDER - 1 and codes.any():
                spaces = np.flatnonzero(codes[: 1 - ORDER] == 0)
                parts.append(np.add.reduceat(self.weights[gram_slots(codes)], spaces, axis=0))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def shares(self, words: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, float]:
        """The chosen languages' shares in a document and its log-likelihood under them."""
        words = words[:, chosen]
        top = words.max(axis=1, keepdims=True)
        chances, share = np.exp(words - top), np.full(len(chosen), 1 / len(chosen))
        for _ in range(ROUNDS if len(chosen) > 1 else 0):
            draws = chances * share
            new = (draws / draws.sum(axis=1, keepdims=True)).mean(axis=0)
            change, share = np.abs(new - share).max(), new
            if change < 1e-3:
                break
        return share, float(np.log(chances @ share + 1e-300).sum() + top.sum())

    def mixture(self, text: str | None, table: np.ndarray) -> dict[str, float]:
        """Shares of the languages in a text, largest first; empty without letters or known languages."""
        words = self.word_likelihoods(text or "", table)
        if not len(words) or not self.languages:
            return {}
        chosen = [*range(len(self.languages))]
        share, fit = self.shares(words, chosen)
        while len(chosen) > 1:
            fewer = [k for n, k in enumerate(chosen) if n != int(share.argmin())]
            less, lower = self.shares(words, fewer)
            if fit - lower > np.log(len(words)) / 2:
                break
            chosen, share, fit = fewer, less, lower
        return {self.languages[chosen[n]]: float(share[n]) for n in np.argsort(-share, kind="stable")}


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn n-gram distributions from documents (doc_id, text, lang), at most FIT_ROWS of each language."""
    known = docs.filter("lang is not null and text is not null")
    # Those with the least hashes are chosen. A hash bound that about four times as many pass keeps the rest from the sort.
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    low = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= 4 * FIT_ROWS / F.col("size")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    few = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").filter(low)
    chosen = few.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= FIT_ROWS)
    # At most FIT_ROWS ids for each language.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = letter_table(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                for start in range(0, len(text), STRETCH):
                    codes = letter_codes(text[start : start + STRETCH], table)
                    if len(codes) >= ORDER:
                        counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                        counts[lang] += np.bincount(gram_slots(codes), minlength=SLOTS)
        for lang, count in counts.items():
            slots = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(count[slots])], ["lang", "slot", "n"])

    sums = sample.mapInArrow(tally, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((SLOTS, len(languages)), 0.1)
    for column, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        counts[own["slot"].to_numpy(), column] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32) if languages else counts.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every document (doc_id, text), from its whole text.

    Returns doc_id, lang_pred (the language with the largest share), score (that share) and ``mixture``, the
    shares of all languages in the set. A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Repeated rows get equal results; an empty table gives none.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            mixtures = [learned.value.mixture(text.as_py(), table) for text in batch["text"]]
            best = [next(iter(shares.items()), (UNKNOWN, 0.0)) for shares in mixtures]
            columns = [batch["doc_id"], pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())]
            columns.append(pa.array([[*shares.items()] for shares in mixtures], pa.map_(pa.string(), pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "mixture"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, mixture map<string, double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure what was learned: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of a folder, learned from the ``lang`` of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs.filter(~held_out(docs["doc_id"]))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
