"""Languages of held-out documents, mixtures, and texts without letters."""

from __future__ import annotations

import os

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import languages

WORDS = {"aa": ["tala", "mona", "kalu"], "bb": ["strend", "klapt", "brisk"]}


@pytest.fixture(scope="module")
def model(spark):
    """A model of two made-up languages."""
    rows = [document(i, " ".join(WORDS[k][(i + j) % 3] for j in range(20)), lang=k) for i, k in enumerate(["aa", "bb"] * 30)]
    return languages.fit_languages(spark.createDataFrame([*rows, document(99, None, lang="cc"), document(98, "x", lang=None)], SCHEMA))


def test_mixture_has_the_shares_of_both(model):
    assert model.languages == ["aa", "bb"]
    table = languages.letter_table()
    text = " ".join(WORDS["aa"] * 30 + WORDS["bb"] * 10)
    assert model.mixture(text, table) == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.02)
    assert list(model.mixture(" ".join(WORDS["bb"] * 20), table)) == ["bb"]


def test_long_texts_are_read_in_stretches(model, monkeypatch):
    table, text = languages.letter_table(), " ".join(WORDS["aa"] * 500 + WORDS["bb"] * 500)
    whole = model.mixture(text, table)
    monkeypatch.setattr(languages, "STRETCH", 1000)
    assert model.mixture(text, table) == pytest.approx(whole, abs=0.01)


def test_odd_rows(spark, model):
    docs = odd_documents(spark, repeat=2).unionByName(spark.createDataFrame([document(50, "12 + 3 ! 😀")], SCHEMA))
    found = languages.identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        if r.doc_id not in (None, 3):
            assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) and 0 <= r.score <= 1
    assert languages.identify_languages(no_documents(spark), model).count() == 0
    unlearned = languages.fit_languages(no_documents(spark))
    assert {r.lang_pred for r in languages.identify_languages(docs, unlearned).collect()} == {"und"}


def test_held_out_accuracy(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null")
    assert found.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
