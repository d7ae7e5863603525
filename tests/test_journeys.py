"""Purchases after ad clicks and items bought together, against plain loops. All events are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from eventlens.operators.baskets import common_takers
from eventlens.plans.journeys import ad_purchases
from eventlens.schemas import TABLES


def _purchases(spark, clicks, buys):
    log = spark.createDataFrame([(u, ad, None, None, ts, seq) for u, ad, ts, seq in clicks], TABLES["ad_click_log"])
    behavior = spark.createDataFrame([(u, 1, None, what, ts, seq) for u, what, ts, seq in buys], TABLES["user_behavior"])
    return {r.ad_id: (r.clicks, r.purchases, r.buyers) for r in ad_purchases(log, behavior).collect()}


def test_purchases_at_the_time_of_clicks(spark):
    clicks = [(1, 10, 100, 1), (1, 20, 100, 2), (1, 20, 100, 2), (1, 30, 101, 3), (2, 10, 50, 9), (3, 40, 7, 4)]
    buys = [(1, "buy", 100, 0), (1, "buy", 100, 0), (1, "buy", 99, 5), (1, "buy", 500, 6), (1, "buy", 501, 7), (2, "buy", 50, 1), (2, "pv", 60, 2), (4, "buy", 60, 3)]
    # At 100 the click with the larger seq is the last; before it there is none.
    assert _purchases(spark, clicks, buys) == {10: (2, 1, 1), 20: (1, 1, 1), 30: (1, 2, 1), 40: (1, 0, 0)}


def test_purchases_of_one_busy_user(spark):
    """Most slices hold that user's rows alone, and some of them no click."""
    rng = random.Random(6)
    clicks = [(1, rng.randrange(5), rng.randrange(40), seq) for seq in range(12)] + [(2, 9, 20, 99)]
    buys = [(1, "buy", rng.randrange(60), seq) for seq in range(400)]
    want = Counter()
    for _, _, ts, _ in buys:
        before = [(at, seq, ad) for user, ad, at, seq in clicks if user == 1 and at <= ts]
        want[max(before)[2] if before else None] += 1
    got = _purchases(spark, clicks, buys)
    assert {ad: n for ad, (_, n, _) in got.items() if n} == {ad: n for ad, n in want.items() if ad is not None}


@pytest.mark.parametrize("part", [3, 1000])
def test_items_of_large_baskets(spark, part):
    rng = random.Random(2)
    rows = [(user, rng.randrange(30)) for user in range(12) for _ in range(40 if user < 2 else 3)]
    baskets, want = defaultdict(set), Counter()
    for user, item in rows:
        baskets[user].add(item)
    for items in baskets.values():
        want.update((a, b) for a in items for b in items if a != b)
    found = common_takers(spark.createDataFrame(rows, "u long, i long"), "u", "i", part).collect()
    assert {(r.item, r.other): r.cnt for r in found} == want and len(found) == len(want)
