"""Near copies against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import near_dedup
from eventlens.llm.components import connected_components


def word_runs(text, length):
    words = (text or "").translate(near_dedup.FOLD).split()
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))}


def brute_groups(rows, length) -> dict:
    sets = {r.doc_id: word_runs(r.text, length) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if group[a] < group[b] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_documents(spark, groups=12, copies=12, words_per_edit=20):
    rng = random.Random(4)
    rows = []
    for _ in range(groups):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 120))]
        for _ in range(copies):
            other = list(words)
            for _ in range(rng.randint(0, len(words) // words_per_edit)):
                other[rng.randrange(len(other))] = rng.choice(["X", "y", "Zz"])
            rows.append(document(len(rows), " ".join(other)))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("length, words_per_edit", [(near_dedup.PAIR, 20), (near_dedup.SHINGLE_WORDS, 40)])
def test_groups_match_all_pairs(spark, monkeypatch, length, words_per_edit):
    docs = edited_documents(spark, words_per_edit=words_per_edit)
    expected = brute_groups(docs.collect(), length)
    assert len({c for _, c in expected.values()}) < len(expected) / 3
    for block in (near_dedup.BLOCK_SHINGLES, 300):  # one block for each neighbourhood, then many
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
        found = near_dedup.near_groups(docs, length).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("bucket", [near_dedup.BUCKET, 10])
def test_buckets_join_what_agrees(spark, bucket):
    """Three kinds of signatures in each of 40 buckets, one of them large; small limits join buckets as a whole."""
    rng = np.random.default_rng(8)
    kinds = rng.integers(0, 1 << 63, (3, 5)).astype(np.uint64)
    rows = [(i, [i % 40 if i < 400 else 7], (kinds[i % 3] ^ np.uint64(1 << i % 60)).tobytes()) for i in range(600)]
    sets = spark.createDataFrame(rows, "node long, keys array<long>, marks binary")
    found = {r.node: r.component for r in connected_components(near_dedup.bucket_links(sets, 12, bucket)).collect()}
    kind_of = lambda i: (7 if i >= 400 else i % 40, i % 3)
    for i in range(600):
        first = next(j for j in range(600) if kind_of(j) == kind_of(i))
        assert found.get(i, i) == found.get(first, first)
    large = {found[i] for i in range(400, 600)}
    assert len(large) == (1 if bucket == 10 else 3)


def test_signatures_of_similar_sets_agree():
    rng, minima = np.random.default_rng(6), near_dedup.MinHash(near_dedup.BANDS, near_dedup.BAND_ROWS)
    most = near_dedup.most_differing(near_dedup.BANDS * near_dedup.BAND_ROWS, 80)

    def differ(shared, own):
        sets = rng.integers(0, 1 << 63, shared + 2 * own).astype(np.uint64)
        a, b = (np.frombuffer(minima.sketch(s)[1], np.uint64) for s in (sets[: shared + own], sets[own:]))
        return np.bitwise_count(a ^ b).sum()

    assert all(differ(8 * size, size) <= most for size in (1, 3, 30) for _ in range(200))
    assert sum(differ(30, 30) > most for _ in range(100)) > 80


def test_many_short_similar_texts(spark):
    """Each shares most words with all others; blocks stay small though all shingles would fit into one."""
    start = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([document(i, f"{start} {i}") for i in range(2500)], SCHEMA)
    found = near_dedup.near_groups(docs).collect()
    assert {r.component_id for r in found} == {0}
    sets = docs.selectExpr("doc_id node", "'k' key", "57L n_shingles")
    blocks = near_dedup.neighbourhood_blocks(sets.selectExpr("*", "0L component"))
    assert blocks.first()["blocks"] == 3


def test_odd_rows(spark):
    docs = odd_documents(spark, repeat=2)
    found = near_dedup.near_groups(docs).collect()
    assert len(found) == docs.count()
    assert all(r.component_id == r.doc_id and r.kept for r in found if not r.n_shingles)
    by_id = {r.doc_id: r.component_id for r in found if r.n_shingles}
    assert by_id[5] == by_id[6] == 4 and by_id[14] == 12
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and left.filter("text = 'no id'").count() == 1


def test_empty_table(spark):
    assert near_dedup.near_groups(no_documents(spark)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 230)] + [(7, 229), (7, 7)]
    found = connected_components(spark.createDataFrame(path + star, "u long, v long")).collect()
    expected = {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 230)}
    assert {r.node: r.component for r in found} == expected


def test_linked_sets_compares_in_slices():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 9000, 8000).astype(np.uint64)) for _ in range(4)] * 2
    near = near_dedup.linked_sets(sets, None, 80)
    assert (near == (np.arange(8)[:, None] % 4 == np.arange(8) % 4)).all()
