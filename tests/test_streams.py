"""The stateful stream pieces: per-key folds against brute force, and a live run of one stream job.

Login attempts and orders here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
from datetime import UTC, datetime

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql.streaming import StreamingQueryListener
from eventlens.operators.visitors import unique_visitors
from eventlens.schemas import TABLES
from eventlens.streaming import jobs
from eventlens.streaming.sinks import read_batches

#: Rows in the state store after each micro-batch.
PROGRESS = []


class StateRows(StreamingQueryListener):
    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        PROGRESS.extend(max(op.numRowsTotal, op.numRowsUpdated) for op in event.progress.stateOperators)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def _fold(step, key, rows: pd.DataFrame, cuts: list[int], end_clock_ms: int) -> list[tuple]:
    """Feed ``rows`` (already in event order) to ``step`` in slices, then let the clock pass everything.

    Each slice's clock is just before the next slice's first row, as a
    watermark is: rows at or before it would be late.
    """
    out, carry = [], None
    bounds = [0, *cuts, len(rows)]
    for lo, hi in zip(bounds, bounds[1:]):
        part = rows.iloc[lo:hi]
        clock = int(rows["ts"].iloc[hi]) * 1000 - 1 if hi < len(rows) else int(rows["ts"].max()) * 1000
        got, carry, _ = step(key, carry, part, clock)
        out += got
    got, carry, _ = step(key, carry, rows.iloc[0:0], end_clock_ms)
    return out + got


def _attempts(seed: int, n: int = 60) -> pd.DataFrame:
    rnd = random.Random(seed)
    ts, rows = 1000, []
    for seq in range(n):
        ts += rnd.choice([0, 0, 1, 1, 2, 3, 7])
        rows.append((rnd.choice(["fail", "fail", "success", "FAIL"]), ts, seq))
    return pd.DataFrame(rows, columns=["status", "ts", "seq"])


def _pairs_brute(rows: pd.DataFrame, within: int) -> list[tuple]:
    recs = list(rows.itertuples(index=False))
    return [(7, a.ts, b.ts) for a, b in zip(recs, recs[1:])
            if a.status == "fail" and b.status == "fail" and b.ts - a.ts < within]


def _bursts_brute(rows: pd.DataFrame, min_fails: int, horizon: int) -> list[tuple]:
    out, burst = [], None
    for r in rows.itertuples(index=False):
        if burst and r.ts > burst[0] + horizon:
            if burst[2] >= min_fails:
                out.append((7, *burst))
            burst = None
        if burst:
            burst = [burst[0], r.ts, burst[2] + 1] if r.status == "fail" else None
        elif r.status == "fail":
            burst = [r.ts, r.ts, 1]
    if burst and burst[2] >= min_fails:
        out.append((7, *burst))
    return [tuple(b) for b in out]


def test_live_alerts_keep_rows_at_the_clock(spark, scratch_dir):
    """With delay 0, an attempt sharing the newest time, landing in a later file, still counts."""
    schema = TABLES["login_log"]
    files = [
        [Row(user_id=1, ip="a", status="fail", ts=100, seq=1)],
        [Row(user_id=1, ip="a", status="fail", ts=100, seq=2), Row(user_id=2, ip="b", status="fail", ts=101, seq=3)],
        [Row(user_id=2, ip="b", status="fail", ts=104, seq=4), Row(user_id=1, ip="a", status="fail", ts=110, seq=5)],
        [Row(user_id=9, ip="z", status="success", ts=500, seq=6)],
        [Row(user_id=9, ip="z", status="success", ts=501, seq=7)],
    ]
    landing = os.path.join(scratch_dir, "landing")
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"chunk-{k:03d}"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.login_fail_alert_stream(spark, landing, out, ck, delay=0)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 100, 100), (2, 101, 104)]


def _land(spark, rows, name: str, folder: str) -> None:
    """One more file of a log in its landing folder."""
    spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_revise_a_ranking(spark, scratch_dir):
    """A window is ranked once the clock has passed its end, and again for lines up to a minute after that. The lines are made up."""
    def line(seq, ts, url):
        time = datetime.fromtimestamp(ts, UTC).strftime("%d/%m/%Y:%H:%M:%S")
        return Row(seq=seq, line=f"1.1.1.1 - - {time} +0000 GET {url}")

    start = 1772409600
    files = [[line(1, start, "/a"), line(2, start + 601, "/a"), Row(seq=3, line="no request")],
             [line(4, start + 571, "/b"), line(5, start + 575, "/b"), line(5, start + 575, "/b"), line(6, start + 661, "/a")],
             [line(7, start + 3, "/c"), line(8, start + 595, "/c"), line(9, start + 598, "/c"), line(10, start + 599, "/c")]]
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ck"))
    ranked = []
    for rows in files:
        _land(spark, rows, "access_lines", landing)
        jobs.hot_urls_stream(spark, landing, out, ck)
        ranked.append({(r.window_end - start, r.rank): (r.url, r.cnt) for r in jobs.read_hot_urls(spark, out).collect()})
    # The clock is at 600, then 660.
    assert ranked[0] == {(end, 1): ("/a", 1) for end in range(5, 605, 5)}
    assert [ranked[1][600, rank] for rank in (1, 2)] == [("/b", 2), ("/a", 1)]
    assert ranked[1][605, 1] == ("/b", 2) and ranked[1][660, 1] == ("/b", 2) and ranked[1][660, 2] == ("/a", 1)
    assert max(end for end, _ in ranked[1]) == 660
    # Windows that ended at 600 or later can still change, earlier ones cannot.
    assert ranked[2][600, 1] == ("/c", 4) and ranked[2][605, 1] == ("/c", 3)
    assert {k: v for k, v in ranked[2].items() if k[0] < 600} == {k: v for k, v in ranked[1].items() if k[0] < 600}
    assert [r.line for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == ["no request"]


def test_visitor_counts_are_stored_every_hundred_views(spark, scratch_dir):
    """Also when one micro-batch brings hundreds of views, and across batches. Views are made up."""
    views = [Row(user_id=k % 150, item_id=1, category_id=None, behavior="pv", ts=3600 * 5 + k, seq=k) for k in range(570)]
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ck"))
    for rows in (views[:250], views[240:320], views[320:]):
        _land(spark, rows, "user_behavior", landing)
        jobs.unique_visitor_bloom_stream(spark, landing, out, ck, delay=3600)
    seen = sorted((r.views, r.uv) for r in read_batches(spark, os.path.join(out, "updates")).collect())
    assert seen == [(100, 100), (200, 150), (300, 150), (400, 150), (500, 150)]
    assert [tuple(r) for r in jobs.slot_counts(spark, out).read().collect()] == [(3600 * 6, 570, 150)]
    assert not os.path.exists(os.path.join(ck, "state"))  # no state store holds every view


def test_topic_records_become_rows_once(spark, scratch_dir):
    """Records arrive as files here; what a topic source adds is the transport."""
    landing, out, ck = (os.path.join(scratch_dir, name) for name in ("records", "rows", "ck"))
    for k, values in enumerate([["1,2,,pv,1772409600", "bad"], ["3,4,5,buy,1772409601"]]):
        spark.createDataFrame([(v,) for v in values], "value string").write.mode("append").parquet(landing)
        jobs.behavior_topic_ingest(spark.readStream.schema("value string").parquet(landing), out, ck)
        assert spark.read.parquet(os.path.join(out, "rows")).count() == k + 1
    assert [r.line for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["bad"]


def test_state_of_logins_is_written_in_one_go(spark, scratch_dir):
    """A dozen cores write all state files of a micro-batch at once, however many tasks a shuffle has. The row is made up."""
    landing, out, ck = (os.path.join(scratch_dir, part) for part in ("landing", "out", "ck"))
    _land(spark, [Row(user_id=1, ip=None, status="fail", ts=100, seq=1)], "login_log", landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        jobs.login_fail_pattern_stream(spark, landing, out, ck)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([n for n in os.listdir(os.path.join(ck, "state", "0")) if n.isdigit()]) <= 12
