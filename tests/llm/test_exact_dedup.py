"""Exact groups against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import exact_dedup

FOLD = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)


def fold(text):
    return (text or "").translate(FOLD)


@pytest.mark.parametrize("block_bytes", [64, 4096])
def test_groups_equal_texts(spark, block_bytes):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[fold(row.text)].append(row.doc_id)
    expected = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    found = exact_dedup.exact_groups(docs, block_bytes).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_lengths_around_block_borders(spark):
    texts = ["ab" * n + end for n in range(9) for end in ("", "a", "b", "é")]
    docs = spark.createDataFrame([document(i, t) for i, t in enumerate(texts * 2)], SCHEMA)
    found = exact_dedup.exact_groups(docs, 4).collect()
    assert {r.group_size for r in found} == {2}
    assert all(r.keep_id == r.doc_id % len(texts) + len(texts) for r in found)


def test_blocks_that_share_a_fingerprint_get_another_seed(spark, monkeypatch):
    real = exact_dedup.fingerprint
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda block, seed: real(block if seed else block.substr(1, 1), seed))
    docs = spark.createDataFrame([document(1, "xa"), document(2, "xb"), document(3, "xa")], SCHEMA)
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_groups(docs).collect()} == {1: 3, 2: 2, 3: 3}


def test_dropping_copies_keeps_all_columns_and_one_row_each(spark):
    docs = odd_documents(spark, repeat=3)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [fold(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({fold(r.text) for r in docs.collect()})


def test_empty_table(spark):
    assert exact_dedup.exact_groups(no_documents(spark)).count() == 0
    assert exact_dedup.drop_exact_copies(no_documents(spark)).count() == 0
