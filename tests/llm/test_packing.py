"""Packed pieces put together again give every document's tokens."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_samples import SCHEMA, document, no_documents, odd_documents
from eventlens.llm.packing import END_ID, SPECIAL, VOCABULARY, pack_documents


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("window", [5, 2048])
def test_round_trip(spark, folder, window):
    docs = odd_documents(spark).filter("doc_id is not null and text is distinct from 'same id, other text'").repartition(3)
    pieces = defaultdict(list)
    room = defaultdict(list)
    for r in pack_documents(docs, os.path.join(folder, VOCABULARY), window).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        room[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for r in docs.collect():
        ids = [x for _, part, _ in sorted(pieces[r.doc_id]) for x in part]
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, END_ID]
        assert {n for *_, n in pieces[r.doc_id]} == {len(ids)}
    for sequence, spans in room.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == window or sequence == max(room) and end < window
    assert sorted(room) == list(range(len(room)))


def test_names_of_special_tokens(spark, folder):
    texts = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>", "<|endoftext| >", "<|<|endoftext|>|>"]
    docs = spark.createDataFrame([document(i, text) for i, text in enumerate(texts)], SCHEMA).coalesce(1)
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for special in (None, SPECIAL):
        plain.encode_special_tokens = special is None
        found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pack_documents(docs, os.path.join(folder, VOCABULARY), special=special).collect()}
        assert found == {i: [*plain.encode(text, add_special_tokens=False).ids, END_ID] for i, text in enumerate(texts)}


def test_repeated_rows_and_empty_table(spark, folder):
    vocabulary = os.path.join(folder, VOCABULARY)
    one, two = (pack_documents(odd_documents(spark, n), vocabulary).agg({"length": "sum"}).first()[0] for n in (1, 2))
    assert two == 2 * one
    assert pack_documents(no_documents(spark), vocabulary).count() == 0
