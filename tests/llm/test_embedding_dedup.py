"""Linked vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np

from eventlens.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def brute_groups(rows, cosine):
    """Links and smallest reachable id, from every pair of one label."""
    unit = {}
    for r in rows:
        x = r.embedding
        if r.label is not None and x and all(c is not None and math.isfinite(c) for c in x) and any(x):
            unit[r.vec_id] = np.array(x, float) / np.linalg.norm(np.array(x, float)), r.label
    links = {r.vec_id: set() for r in rows}
    for a, (x, k) in unit.items():
        for b, (y, m) in unit.items():
            if a != b and k == m and len(x) == len(y) and x @ y >= cosine:
                links[a].add(b)
    out = {}
    for a in links:
        seen, queue = {a}, [a]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        out[a] = len(links[a]), min(seen)
    return out


def clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 12))
    rows = [(i, (centres[rng.integers(25)] + rng.normal(size=12) * 0.22).tolist(), int(rng.integers(3)), 1) for i in range(500)]
    rows += [(500 + i, rows[7][1], rows[7][2], 1) for i in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0], [3e38] * 12, [1e-38] * 12]
    rows += [(600 + i, x, 1, 1) for i, x in enumerate(odd)] + [(700, [1.0] * 12, None, 1), (701, [1.0] * 12, None, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_matches_all_cosines(spark, monkeypatch):
    table = clustered_vectors(spark)
    expected = brute_groups(table.collect(), 0.93)
    assert sum(n > 0 for n, _ in expected.values()) > 200
    for interval, piece in ((2048, 256), (30, 4)):
        monkeypatch.setattr(embedding_dedup, "INTERVAL", interval)
        monkeypatch.setattr(embedding_dedup, "PIECE", piece)
        found = embedding_dedup.near_vector_groups(table).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert len(found) == len(expected) and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0, 1)] * 3 + [(None, [1.0, 0.1], 0, 1), (None, None, None, None)]
    found = embedding_dedup.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_links, str(r.component_id), r.kept) for r in found) == [(0, "None", True), (3, "1", False), (3, "1", False), (3, "1", False), (3, "1", True)]


def test_empty_table(spark):
    assert embedding_dedup.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
