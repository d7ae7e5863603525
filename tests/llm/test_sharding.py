"""Shuffled shards hold every row once, evenly and in an order that only the seed decides."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import sharding
from eventlens.llm.sharding import shuffled_shards, write_shards


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame([document(i, f"text {i % 700}") for i in range(2000)], SCHEMA)


def test_even_gapless_and_repeatable(corpus):
    places = {r.doc_id: (r.shard, r.slot) for r in shuffled_shards(corpus, bucket_bytes=3000).collect()}
    assert len(places) == 2000
    slots = defaultdict(list)
    for shard, slot in places.values():
        slots[shard].append(slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards(corpus.repartition(7), bucket_bytes=3000).collect()
    assert places == {r.doc_id: (r.shard, r.slot) for r in again}


def test_partitions_hold_several_buckets(corpus, monkeypatch):
    places = {tuple(r) for r in shuffled_shards(corpus, bucket_bytes=500).select("doc_id", "shard", "slot").collect()}
    corpus.sparkSession.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(sharding, "SHARED", 16)
    try:
        assert places == {tuple(r) for r in shuffled_shards(corpus, bucket_bytes=500).select("doc_id", "shard", "slot").collect()}
    finally:
        corpus.sparkSession.conf.set("spark.sql.shuffle.partitions", "8")


def test_rows_repeated_very_often(spark):
    docs = spark.createDataFrame([document(1, "again and again")] * 3000 + [document(2, "once")], SCHEMA)
    out = shuffled_shards(docs, bucket_bytes=200).collect()
    assert Counter((r.shard, r.slot) for r in out) == {(s, k): 1 for s in range(16) for k in range((s + 1) * 3001 // 16 - s * 3001 // 16)}
    assert Counter(r.text for r in out) == {"again and again": 3000, "once": 1}


def test_order_is_random(corpus):
    order = [r.doc_id for r in sorted(shuffled_shards(corpus).collect(), key=lambda r: (r.shard, r.slot))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 900 < rising < 1100
    assert order != [r.doc_id for r in sorted(shuffled_shards(corpus, seed=12).collect(), key=lambda r: (r.shard, r.slot))]


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark, repeat=2).withColumnRenamed("row", "shard")
    out = shuffled_shards(docs)
    assert out.columns == [*docs.columns, "shard_", "slot"]
    assert Counter(map(tuple, out.drop("shard_", "slot").collect())) == Counter(map(tuple, docs.collect()))
    assert shuffled_shards(no_documents(spark)).count() == 0


def test_written_shards(corpus, scratch_dir):
    write_shards(corpus, path := os.path.join(scratch_dir, "shards"))
    assert corpus.sparkSession.read.parquet(path).groupBy("shard").count().count() == 16
