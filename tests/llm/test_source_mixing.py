"""The mix against a plain water-filling of its targets and the bounds that rounding promises."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm.source_mixing import WEIGHTS, mix_sources, mixed_documents
from eventlens.llm.staging import document_key


def filled_targets(sizes: dict, share=1.5, most=2.0) -> dict:
    """Share the total by weight, fix sources that would pass their cap, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * rate > most * sizes[s]}
        if not over:
            return targets | {s: weight[s] * rate for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        open_ -= over
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = [document(i, "w " * rng.randint(0, 60), source=rng.choice(["a"] * 9 + ["b", "Z", "é", None])) for i in range(3000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(corpus):
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in corpus.collect():
        n = len(re.findall(r"[^ \t-\r]+", r.text))
        sizes[r.source] += n
        longest[r.source] = max(longest[r.source], n)
    mix = mix_sources(corpus).collect()
    assert len(mix) == corpus.count()
    targets = filled_targets(sizes)
    for r in mix:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert r.taken in (r.size * int(r.target / r.source_size), r.size * -int(-r.target // r.source_size))
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= longest[s] + 1e-6 for s in sizes)


def test_reruns_agree(corpus):
    first = {r.doc_id: r.copies for r in mix_sources(corpus).collect()}
    assert first == {r.doc_id: r.copies for r in mix_sources(corpus.repartition(5)).collect()}
    assert first != {r.doc_id: r.copies for r in mix_sources(corpus, seed=8).collect()}


def test_each_document_gets_its_expected_share(spark):
    rows = [document(i, "w " * n, source=f"s{i // 20}") for i, n in enumerate([1, 2, 3, 4, 50] * 4 * 60)]
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1.0,), total_share=0.4)
    for r in mix.groupBy("size").agg({"copies": "avg"}).collect():
        assert 0.3 < r[1] < 0.5


@pytest.mark.parametrize("repeat", [1, 3])
def test_mix_delivers_what_it_plans(spark, repeat):
    docs = odd_documents(spark, repeat)
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    planned, delivered = Counter(), Counter((r.doc_id, r.text, r.source) for r in mix.collect())
    texts = {(r.doc_id, r.key): r.text for r in docs.select("doc_id", "text", document_key(docs["doc_id"], docs["text"]).alias("key")).collect()}
    for r in mix_sources(docs).collect():
        planned[r.doc_id, texts[r.doc_id, r.key], r.source] += r.copies
    assert delivered == +planned


def test_empty_table(spark):
    assert mix_sources(no_documents(spark)).count() == 0
    assert mixed_documents(no_documents(spark)).count() == 0
