"""The trie of conversations against a plain dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from eventlens.llm import prefix_trie
from eventlens.llm.words import WORD

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(rows, ids=()):
    """Nodes of the trie by walking every conversation; turns must differ in number or content."""
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv, len(said) == depth))
    smallest = {node: min(m)[0] for node, m in members.items()}
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c, end in sorted(convs) if end)
        out.append((
            smallest[node], len(node), smallest[node[:-1]] if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(re.findall(WORD, n[-1][1])) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def trie(spark, rows, ids=None, short=prefix_trie.SHORT_LIST):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    convs = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, convs, short).collect()), key=str)


def talk(rng, conv):
    """A conversation that often starts like others."""
    return [(conv, t, rng.choice(["user", None]), rng.choice(["hello there", "yes", None, "a b  c"])) for t in range(rng.randint(1, 6))]


@pytest.mark.parametrize("short", [5, prefix_trie.SHORT_LIST])
def test_trie_of_conversations_that_share_turns(spark, short):
    rng = random.Random(3)
    rows = [turn for conv in range(40) for turn in talk(rng, conv * 3 - 9)]
    rng.shuffle(rows)
    assert trie(spark, rows, short=short) == brute_force(rows)


def test_odd_turns(spark):
    long = "word " * 30_000
    rows = [(1, None, "user", "first"), (1, 0, "user", long), (2, 5, "user", "first"), (2, 7, "user", long), (None, 0, "user", "lost"),
            (3, 0, "user", ""), (4, 0, None, None), (5, 0, "us", "erhello"), (6, 0, "user", "hello")]
    assert trie(spark, rows, [7, 1, None, 7]) == brute_force(rows, [7, 1])


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "again")] * 3 + [(2, 0, "user", "again"), (2, 1, "user", "again")]
    assert [(r[0], r[1], r[3]) for r in sorted(trie(spark, rows), key=lambda r: r[1])] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_many_equal_conversations_and_one_long(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RUN", 7)
    rows = [(c, 0, "user", "same") for c in range(300)] + [(1000, t, "user", "on and on") for t in range(400)]
    assert trie(spark, rows, short=100) == brute_force(rows)


def test_without_conversations(spark):
    assert trie(spark, []) == []
    assert [r[:4] for r in trie(spark, [], [4, 5])] == [(4, 0, None, 2)]
