"""Operators against brute-force versions on small tables the tests build.

The inputs are invented rows chosen to hit edge cases: null keys, equal
timestamps, copies of one row, a single hot key and windows that do not divide
evenly.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.functions.columns import slot_of, slot_of_fold
from eventlens.operators import events, joins
from eventlens.operators.ordered import in_slices
from eventlens.operators.sequences import fail_bursts, fail_pairs, match_stages
from eventlens.operators.visitors import approx_visitors, unique_visitors, uv_every_n, uv_running
from eventlens.operators.windows import sliding_count, tumbling_count
from eventlens.plans import trending


def brute_sliding(rows, size, slide):
    """Count per (key, window start) by checking every window start of every row."""
    out = Counter()
    for key, ts in rows:
        start = (ts // slide) * slide
        while start > ts - size:
            out[(key, start)] += 1
            start -= slide
    return out


@pytest.mark.parametrize("size,slide", [(10, 5), (10, 4), (7, 3), (60, 1), (5, 5), (3, 10)])
@pytest.mark.parametrize("bucket_windows", [4096, 16])
def test_sliding_count_matches_brute_force(spark, size, slide, bucket_windows):
    rng = random.Random(size * 100 + slide)
    keys = ["hot"] * 200 + ["a", "b", None] * 20
    rows = [(k, rng.randint(-50, 400)) for k in keys]
    rows += [("a", 0), ("a", 0), ("b", size), ("b", -1)]
    df = spark.createDataFrame(rows, "k string, ts long")
    got = sliding_count(df, ["k"], "ts", size, slide, bucket_windows=bucket_windows)
    got_rows = Counter({(r.k, r.window_start): r.cnt for r in got.collect()})
    assert got_rows == brute_sliding(rows, size, slide)
    assert all(r.window_end - r.window_start == size for r in got.collect())


def test_slots_of_long_text_ids(spark):
    ids = ["1234567890123456789012345", "9234567890123456789012345"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select(slot_of_fold("id").alias("s"))
    assert df.distinct().count() == 2


def test_tumbling_count_negative_times(spark):
    df = spark.createDataFrame([(None, -1), (None, 0), (None, 9), ("x", 10)], "k string, ts long")
    got = {(r.k, r.window_start): r.cnt for r in tumbling_count(df, ["k"], "ts", 10).collect()}
    assert got == {(None, -10): 1, (None, 0): 2, ("x", 10): 1}


def brute_fail_pairs(rows, within):
    by_key = defaultdict(list)
    for key, ts, seq, status in rows:
        by_key[key].append((ts, seq, status))
    out = Counter()
    for key, events in by_key.items():
        events.sort()
        for (t0, _, s0), (t1, _, s1) in zip(events, events[1:]):
            if s0 == "fail" and s1 == "fail" and t1 - t0 < within:
                out[(key, t0, t1)] += 1
    return out


def brute_fail_bursts(rows, min_fails, horizon):
    by_key = defaultdict(list)
    for key, ts, seq, status in rows:
        by_key[key].append((ts, seq, status))
    out = Counter()
    for key, events in by_key.items():
        events.sort()
        burst = None  # [t0, last, n]
        for ts, _, status in events:
            if burst is not None and ts > burst[0] + horizon:
                if burst[2] >= min_fails:
                    out[(key, burst[0], burst[1], burst[2])] += 1
                burst = None
            if burst is not None:
                if status == "fail":
                    burst[1], burst[2] = ts, burst[2] + 1
                else:
                    burst = None
            elif status == "fail":
                burst = [ts, ts, 1]
        if burst is not None and burst[2] >= min_fails:
            out[(key, burst[0], burst[1], burst[2])] += 1
    return out


def _attempts(seed):
    rng = random.Random(seed)
    rows, seq = [], 0
    for key in [1, 2, 3, None]:
        ts = 1_000_000
        for _ in range(150 if key == 1 else 40):
            ts += rng.choice([0, 0, 1, 1, 2, 3, 5, 40, 4000])
            status = rng.choice(["fail", "fail", "fail", "success", "FAIL", ""])
            seq += 1
            rows.append((key, ts, seq, status))
    return rows


@pytest.mark.parametrize("within", [2, 5])
def test_fail_pairs_matches_brute_force(spark, within):
    rows = _attempts(within)
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long, status string")
    got = Counter((r.user_id, r.first_fail_ts, r.last_fail_ts) for r in fail_pairs(df, "user_id", within).collect())
    assert got == brute_fail_pairs(rows, within)


def brute_stages(rows, stages, within):
    by_key = defaultdict(list)
    for key, ts, seq, status in rows:
        by_key[key].append((ts, seq, status))
    out = Counter()
    for key, events in by_key.items():
        events.sort()
        for at in range(len(events) - len(stages) + 1):
            run = events[at:at + len(stages)]
            if all(status == wanted for (_, _, status), wanted in zip(run, stages)) and run[-1][0] - run[0][0] < within:
                out[(key, run[0][0], run[-1][0])] += 1
    return out


@pytest.mark.parametrize("stages", [["fail"], ["fail", "success"], ["fail"] * 3, ["fail", "fail", "success", "fail"]])
@pytest.mark.parametrize("slices", ["3", "64"])
def test_stages_match_brute_force(spark, stages, slices):
    """With 64 slices, most hold fewer rows than a pattern has stages."""
    rows = _attempts(len(stages))[:200 if slices == "3" else 90]
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long, status string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    try:
        found = match_stages(df, "user_id", [F.col("status") == s for s in stages], 6).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, found)) == brute_stages(rows, stages, 6)


def test_flood_of_fails_on_one_account(spark):
    """Half a million fails in a minute: every task gets its share, and bursts are still exact."""
    flood = spark.range(500_000).selectExpr("7L user_id", "id div 8334 ts", "id seq", "if(id = 300000, 'success', 'fail') status")
    sizes = [r["count"] for r in in_slices(flood, ["user_id", "ts", "seq"], context=1).groupBy("_slice").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 500_000 / 3
    bursts = sorted((r.first_fail_ts, r.last_fail_ts, r.fails) for r in fail_bursts(flood).collect())
    # The success at second 35 cancels the burst begun at 33; the next one opens with the fails after it.
    assert bursts[10] == (30, 32, 3 * 8334) and bursts[11] == (35, 37, 36 * 8334 - 300_001 + 2 * 8334)
    assert fail_pairs(flood, "user_id", 2).count() == 500_000 - 3


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fail_bursts_matches_brute_force(spark, seed):
    rows = _attempts(seed)
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long, status string")
    got = Counter((r.user_id, r.first_fail_ts, r.last_fail_ts, r.fails) for r in fail_bursts(df).collect())
    assert got == brute_fail_bursts(rows, 2, 2)


def _views(seed, n=2000):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        user = 7 if rng.random() < 0.3 else rng.randint(1, 10_000_000_000)
        rows.append((user, rng.randint(0, 3 * 3600 - 1), seq))
    rows.append(rows[5])  # one event delivered twice
    return rows


def slot_py(user_id, bits=134217728, seed=59):
    h = 0
    for ch in str(user_id):
        h = (h * seed + ord(ch)) % bits
    return h


def test_slot_expressions_agree(spark):
    ids = [0, 7, 59, -12, 9223372036854775807, -9223372036854775808, 1234567890123]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = df.select("user_id", slot_of("user_id").alias("a"), slot_of_fold("user_id").alias("b")).collect()
    for r in got:
        assert r.a == r.b == slot_py(r.user_id)


def test_uv_running_and_every_n_match_brute_force(spark):
    rows = _views(11)
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long")
    by_hour = defaultdict(list)
    for user, ts, seq in rows:
        by_hour[(ts // 3600 + 1) * 3600].append((ts, seq, slot_py(user)))
    want_running, want_every = Counter(), Counter()
    for end, events in by_hour.items():
        seen = set()
        for i, (ts, _, slot) in enumerate(sorted(events), start=1):
            if slot not in seen:
                seen.add(slot)
                want_running[(end, ts, len(seen))] += 1
            if i % 100 == 0:
                want_every[(end, i, len(seen))] += 1
    got_running = Counter((r.window_end, r.ts, r.uv) for r in uv_running(df).collect())
    got_every = Counter((r.window_end, r.rows_seen, r.uv) for r in uv_every_n(df, n=100).collect())
    assert got_running == want_running
    assert got_every == want_every


def test_approx_visitors_within_error(spark):
    rows = _views(5, n=20_000)
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long")
    exact = {r.window_end: r.uv for r in unique_visitors(df).collect()}
    approx = {r.window_end: r.uv_estimate for r in approx_visitors(df).collect()}
    assert exact.keys() == approx.keys()
    for end, uv in exact.items():
        assert abs(approx[end] - uv) <= 0.05 * uv


def test_reconciliation_by_hand(spark):
    """Payments and receipts worked out by hand: in range, both borders, out of range, and without a partner."""
    pays = spark.createDataFrame([("a", 1, 100), ("b", 2, 100), ("c", 3, 100), ("d", 4, 100), ("e", 5, 100)],
                                 "tx_id string, order_id long, pay_ts long")
    receipts = spark.createDataFrame([("a", "x", 105), ("b", "x", 97), ("c", "x", 106), ("d", "y", 96), ("f", "y", 100)],
                                     "tx_id string, pay_channel string, receipt_ts long")
    rows = {(r.status, r.tx_id) for r in joins.tx_reconcile(pays, receipts).collect()}
    assert rows == {("matched", "a"), ("matched", "b"), ("unmatched_pay", "c"), ("unmatched_receipt", "c"),
                    ("unmatched_pay", "d"), ("unmatched_receipt", "d"), ("unmatched_pay", "e"), ("unmatched_receipt", "f")}
    assert {r.tx_id for r in joins.tx_unmatched_pays(pays, receipts).collect()} == {"c", "d", "e"}
    assert {r.tx_id for r in joins.tx_unmatched_receipts(pays, receipts).collect()} == {"c", "d", "f"}
    assert {r.tx_id for r in joins.tx_interval_join(pays, receipts).collect()} == {"a", "b", "c", "d"}
    windows = {(r.tx_id, r.window_end) for r in joins.tx_window_join(pays, receipts).collect()}
    assert windows == {("b", 105), ("d", 105)}


def test_event_filters_by_hand(spark):
    actions = spark.createDataFrame([("pv",), ("PV",), (" pv",), ("buy",)], "behavior string")
    assert [r.behavior for r in events.filter_page_views(actions).collect()] == ["pv"]
    marketing = spark.createDataFrame([("UNINSTALL",), ("uninstall",), ("CLICK",)], "behavior string")
    assert [r.behavior for r in events.filter_uninstalls(marketing).collect()] == ["uninstall", "CLICK"]
    urls = spark.createDataFrame([("/a.css",), ("/a.js",), ("/a.js?v=1",), ("/a.JS",), ("/css",)], "url string")
    assert [r.url for r in events.filter_static_assets(urls).collect()] == ["/a.js?v=1", "/a.JS", "/css"]


def test_copies_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    """A larger log makes more parts. Views are made up."""
    monkeypatch.setattr(trending, "PART_ROWS", 10)
    views = spark.range(200).selectExpr("1L user_id", "1L item_id", "1 category_id", "'pv' behavior", "id ts", "id div 2 seq")
    distinct = trending.distinct_views(views, "item_id")
    assert distinct.count() == 100
    assert distinct.rdd.getNumPartitions() == 21
