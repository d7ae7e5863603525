"""Removed passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm.staging import document_key
from eventlens.llm.substring_dedup import doubled_lengths, shortened_documents
from eventlens.llm.words import split_words


def brute_cut(rows, window):
    first = {}
    for r in sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id):
        words = split_words(r.text)
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), r.doc_id)
    out = {}
    for r in rows:
        words, gone = split_words(r.text), set()
        for i in range(len(words) - window + 1 if r.doc_id is not None else 0):
            if first[tuple(words[i : i + window])] < r.doc_id:
                gone |= {*range(i, i + window)}
        if gone:
            out[r.key] = (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("window, levels", [(7, 2), (50, 2), (10, 3), (1, 1)])
def test_matches_all_windows(spark, window, levels):
    rng = random.Random(window)
    passages = [" ".join(f"p{rng.randint(0, 50)}" for _ in range(rng.randint(5, 80))) for _ in range(12)]
    rows = [document(i, " ".join(rng.choice(passages) if rng.random() < 0.4 else f"u{rng.randint(0, 9)}" for _ in range(8))) for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA).unionByName(odd_documents(spark, repeat=2))
    keyed = docs.withColumn("key", document_key(docs["doc_id"], docs["text"])).collect()
    found = {r.key: (r.n_removed, r.text) for r in shortened_documents(docs, window, levels).collect()}
    assert found == brute_cut(keyed, window)


def test_lengths_double():
    assert doubled_lengths(50, 3) == [13, 25, 50]


def test_empty_table(spark):
    assert shortened_documents(no_documents(spark)).count() == 0
