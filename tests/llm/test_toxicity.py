"""The term automaton against edit distances, and the model on held-out documents."""

from __future__ import annotations

import os
import random

import pytest

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import toxicity


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, above = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_automaton_matches_edit_distances():
    rng = random.Random(1)
    terms = {"".join(rng.choices("abc", k=rng.randint(4, 6))): rng.random() + 0.5 for _ in range(6)}
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        starts = [word[:n] for n in range(len(word) + 1)]
        exact = max((w for t, w in terms.items() if word.startswith(t)), default=0.0)
        close = max((w for t, w in terms.items() if len(t) >= toxicity.MISSPELLED and min(edits(t, s) for s in starts) == 1), default=0.0)
        assert automaton.look_up(word) == (exact, 0.0 if exact else close), word


def test_short_words_and_scripts_without_spaces():
    automaton = toxicity.TermAutomaton({"oaf ": 2.0, "悪口": 3.0, "悪口雑言罵倒": 4.0})
    for word, found in {"oaf": (2, 0), "oafs": (0, 0), "loaf": (0, 0), "oa": (0, 0), "彼は悪口を言う": (3, 0), "悪口": (3, 0), "口悪": (0, 0), "x彼は悪口雑言罵倒": (4, 0), "彼は悪言雑言罵倒だ": (0, 4)}.items():
        assert automaton.look_up(word) == found, word


def test_terms_that_words_stand_for(spark):
    words = spark.createDataFrame([("oaf",), ("villains",), ("悪口を",), ("悪",)], "word string")
    found = {r.word: r.terms for r in words.select("word", toxicity.term_starts(words["word"]).alias("terms")).collect()}
    assert found == {"oaf": ["oaf "], "villains": ["vill", "villa", "villai", "villain", "villains"], "悪口を": ["悪口", "悪口を", "口を"], "悪": ["悪 "]}


def test_learns_short_and_unspaced_terms(spark):
    """Made-up documents whose toxic ones hold a short word or, within a clause, two signs."""
    plain, toxic = ["the river runs", "川は静かに流れる"], ["the oaf runs", "川は悪口に流れる"]
    docs = spark.createDataFrame([document(i, (plain if i % 4 > 1 else toxic)[i % 2]) for i in range(400)], SCHEMA)
    model = toxicity.fit_toxicity(docs, spark.range(400).selectExpr("id doc_id", "int(id % 4 < 2) toxic"))
    assert {"oaf ", "悪口"} <= model.weights.keys()
    assert {r.doc_id % 4 for r in toxicity.score_documents(docs, model).filter("score >= 0.5").collect()} == {0, 1}


def test_quoted_terms_count_apart():
    automaton = toxicity.TermAutomaton({"villain": 3.0})
    plain, quoted, wrong = (toxicity.features(t, automaton, {}) for t in ("you villain", 'they said "you villain" once', "you vilain"))
    assert plain[0] > 0 == plain[2] and quoted[2] > 0 == quoted[0] and wrong[1] > 0 == wrong[0]


def test_only_marks_with_a_partner_quote():
    far = "word " * toxicity.QUOTED_WORDS
    quoted = ['a "vilain" b', "“a vilain”, b", "„vilain“", "« a vilain »", "»vilain«", "a ”vilain” b", 'a 5" tube, "vilain"', '"one\n"two vilain."', 'a " vilain " b', '("vilain")', f'"{far[5:]}vilain"']
    plain = ['a 5" tube, you vilain', '"one\n"two" vilain', f'"{far}vilain"', "“a vilain", '"a" vilain "b"', 'a 5" vilain 6" b', "a” vilain “b", '" vilain "b"']
    for text in quoted + plain:
        found = toxicity.features(text, toxicity.TermAutomaton({"villain": 3.0}), {})
        assert (found[2] > 0) == (text in quoted) and (found[1] > 0) == (text in plain), text


def test_quotations_are_found_in_linear_time():
    for text in ['"' * 200_000, "“" * 200_000, '"' + " " * 200_000, '" a' * 60_000, "«„" * 100_000, '"' + "_a" * 100_000, "»a" * 100_000]:
        assert "".join(part for part, _ in toxicity.passages(text)) == text


def labelled(spark):
    """Made-up documents in which the word "villain" and its misspelling mark the toxic ones."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice(["river", "stone", "cloud", "willow", "meadow"]) for _ in range(30)]
        if i % 6 == 0:
            words[rng.randint(0, 29)] = words[rng.randint(0, 29)] = "villain" if i % 12 else "vilain"
        rows.append(document(i, " ".join(words)))
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, spark.range(900).selectExpr("id doc_id", "1 quality", "int(id % 6 = 0) toxic")


def test_learns_terms_and_misspellings(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out(labels["doc_id"])))
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((score >= 0.5) == (i % 6 == 0) for i, score in found.items())
    # Made-up abuse after a mark that has no partner.
    stray = spark.createDataFrame([document(1, f'a 5" stone by the river, {text} and {text}') for text in ("villain", "vilain")], SCHEMA)
    assert toxicity.drop_toxic(stray, model).count() == 0
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == 750
    odd = toxicity.score_documents(odd_documents(spark), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)
    assert toxicity.score_documents(no_documents(spark), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    labels = spark.createDataFrame([(None, 1, 1), (3, 1, None), (4, 0, 0)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(odd_documents(spark), labels)
    assert toxicity.drop_toxic(odd_documents(spark), model).count() == odd_documents(spark).count()


def test_held_out_accuracy(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.toxic_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right = scored.selectExpr("avg(int(predicted = toxic))", "avg(if(toxic = 1, predicted, null))").first()
    assert right[0] > 0.97 and right[1] > 0.85
