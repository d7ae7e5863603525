"""Linked accounts, recommendations and order outcomes on small tables. All events are made up."""

from __future__ import annotations

import random

import pytest

from eventlens.operators.groups import linked_groups
from eventlens.operators.orders import create_matches, order_status, order_timeouts
from eventlens.plans.accounts import linked_accounts
from eventlens.schemas import TABLES


def brute_groups(links):
    """The smallest member of each one's group, by walking the links."""
    near, least = {}, {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        waiting = [start]
        while waiting:
            if (at := waiting.pop()) not in least:
                least[at] = start
                waiting += near[at]
    return least


@pytest.mark.parametrize("shape", ["chain", "random", "star", "none"])
def test_groups_match_a_walk(spark, shape):
    rng = random.Random(4)
    links = {"chain": [(n * 7 % 41, (n + 1) * 7 % 41) for n in range(39)] + [(50, 50)],
             "random": [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] * 2,
             "star": [(99, n) for n in range(30)], "none": []}[shape]
    rows = linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.member: r.group for r in rows} == brute_groups(links) and len(rows) == len({r.member for r in rows})


def test_accounts_linked_by_addresses(spark):
    tries = [(1, "x", "success"), (2, "x", "success"), (2, "y", "success"), (3, "y", "success"), (3, "y", "success"),
             (4, "y", "fail"), (5, None, "success"), (6, None, "success"), (7, "z", "success"), (8, "Z", "success")]
    log = spark.createDataFrame([(user, ip, status, 0, seq) for seq, (user, ip, status) in enumerate(tries)], TABLES["login_log"])
    assert sorted(map(tuple, linked_accounts(log).collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_order_outcomes_by_hand(spark):
    """Orders created at 0 and paid at once, in time, too late, never, without a transaction, or before they exist."""
    events = [(order, "create", "", 0) for order in range(1, 6)] + [(6, "create", "", 10)]
    events += [(1, "pay", "t1", 0), (2, "pay", "t2", 899), (3, "pay", "t3", 900), (5, "pay", "", 10), (6, "pay", "t6", 0), (7, "pay", "t7", 5)]
    log = spark.createDataFrame([(*event, seq) for seq, event in enumerate(events)], TABLES["order_log"])
    assert sorted((r.order_id, r.status) for r in order_status(log).collect()) == [
        (1, "paid"), (2, "paid"), (3, "paid_late"), (4, "timed_out"), (5, "paid"), (6, "pay_without_create"), (6, "timed_out"), (7, "pay_without_create")]
    assert sorted((r.order_id, r.deadline) for r in order_timeouts(log).collect()) == [(3, 900), (4, 900), (5, 900), (6, 910)]
    assert {r.order_id: r.pay_ts for r in create_matches(log).where("status = 'paid'").collect()} == {1: 0, 2: 899}
