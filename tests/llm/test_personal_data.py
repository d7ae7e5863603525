"""Known forms against Python's re on made-up texts, and identifiers found by their context."""

from __future__ import annotations

import hashlib
import os
import random
import re

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or (16 <= len(number) <= 19 and luhn(number) if kind == "card" else 8 <= len(number) <= 15)


def brute_spans(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if holds(kind, m[0])]


def tuples(spans):
    return [(s.kind, s.start, s.end) for s in spans]


def test_known_forms(spark):
    rng = random.Random(9)
    parts = ["é😀 ", "a@b.co", "a.b+c@x-y.example.com", "@", ".", "..", "-", " ", "+1 (555) 010-9999", "+", "(", "1.2.3.4", "300.1.1.1", "0010.2.3.255.7", "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "7", "12", "x", "\n", "_q@r.s"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(700)]
    texts += ["x" * 20_000 + "@", "a." * 5_000 + "b@c" + ".d" * 5_000, "1 " * 9_000, "+1" * 3_000, "9." * 4_000]
    found = personal_data.find_personal_data(spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], SCHEMA))
    for r in found.collect():
        assert tuples(r.known) == brute_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def test_very_many_identifiers_in_one_text(spark):
    # Made-up addresses and part numbers between them.
    text = " ".join(f"é{i} user{i}@mail.example part zq{i}-7755" for i in range(20_000))
    found = personal_data.find_personal_data(spark.createDataFrame([document(1, text)], SCHEMA)).first()
    assert tuples(found.known) == brute_spans(text)


def test_context_finds_other_identifiers(spark):
    known = [document(i, f"so {'abc'[i % 3]} my contact is user{i}@mail.example today") for i in range(30)]
    other = [document(90, "well my contact is zq81-7755 today"), document(91, "the part is zq99-1234 long"), document(92, "see zq81-7755")]
    found = {r.doc_id: r.learned for r in personal_data.find_personal_data(spark.createDataFrame(known + other, SCHEMA)).collect()}
    assert [(s.value, s.start, s.end) for s in found[90]] == [("zq81-7755", 19, 28)]
    assert [s.value for s in found[92]] == ["zq81-7755"]
    assert not found[91] and not any(found[i] for i in range(30))


def learned_values(spark, texts):
    found = personal_data.find_personal_data(spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], SCHEMA))
    return {s.value for r in found.collect() for s in r.learned}


def test_unseen_identifiers_do_not_speak_against_their_context(spark):
    # Made-up contacts, a third of them of no known form and all of those before the same word.
    unseen = {f"zq{i}-7755" for i in range(10, 25)}
    texts = [f"my contact is user{i}@mail.example today" for i in range(30)] + [f"my contact is {value} mostly" for value in unseen]
    assert learned_values(spark, texts) == unseen


def test_identifiers_of_unrelated_places_speak_against_a_context(spark):
    # Made-up part numbers, which stand in a list of parts as well.
    parts = [f"zq{i}-7755" for i in range(10, 25)]
    texts = [f"then we saw {value} again" for value in [*parts, *(f"user{i}@mail.example" for i in range(30))]]
    assert not learned_values(spark, texts + [f"a spare part {value} in stock" for value in parts])


def test_counts_and_digest(spark, scratch_dir):
    texts = ["a@b.co, 1.2.3.4 and 5.6.7.8", None, "call +1 (555) 010-9999"]
    spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], SCHEMA).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for r in personal_data.personal_spans(spark, scratch_dir).collect():
        found = brute_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in found) for kind in personal_data.KINDS]
        written = ",".join(":".join(map(str, s)) for s in found)
        assert r.spans == written and r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark, repeat=2)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == docs.count() and not any(r.known or r.learned for r in found)
    assert personal_data.find_personal_data(no_documents(spark)).count() == 0
