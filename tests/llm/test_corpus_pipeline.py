"""The pipeline's stages in a row over a small folder."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from corpus_samples import SCHEMA, document, odd_documents


def test_stages_follow_each_other(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = odd_documents(spark, repeat=2)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.range(5).selectExpr("id doc_id", "1 quality", "0 toxic").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == odd_documents(spark).columns, name
    texts = [r.text for r in docs.collect()]
    assert len(texts) == len(set(texts)) < odd_documents(spark).count()
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.filter("length > 0").count() == packed.count() > 0


def test_texts_with_scattered_changes_are_no_near_copies(spark, scratch_dir):
    words = [f"w{i}" for i in range(200)]
    scattered = [f"x{i}" if i % 20 == 10 else word for i, word in enumerate(words)]
    texts = [words, scattered, [*words[:-1], "end"]]
    docs = spark.createDataFrame([document(i, " ".join(text)) for i, text in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.one_of_near_copies(spark, docs, scratch_dir)
    assert {r.doc_id for r in left.collect()} == {0, 1}
