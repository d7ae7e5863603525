"""Parsing, text scans, topic records and the labelled sinks.

Log lines here are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ingest import (BEHAVIOR_FIELDS, ORDER_FIELDS, decode_behavior_records,
                                        encode_behavior, parse_access_lines, parse_delimited)
from eventlens.plans import logs
from eventlens.sinks.labelled import read_labelled, read_routes, write_labelled, write_routes

ACCESS_LINES = [
    (1, "10.0.0.1 42 - 02/03/2026:10:00:00 +0000 GET /item/7"),
    (2, "10.0.0.2 - - 02/03/2026:10:00:01 +0000 get /static/app.JS"),
    (3, "10.0.0.3 5 - 02/03/2026:10:00:02 +0000 POST /cart HTTP/1.1"),
    (4, "10.0.0.4 5 - 02/03/2026:10:00:03 +0000 GET /search?q=x\r"),
    (5, "10.0.0.5 5 - 32/03/2026:10:00:03 +0000 GET /bad-day"),
    (6, "10.0.0.6 5 - 2026-03-02T10:00:03 +0000 GET /iso"),
    (7, "10.0.0.7 5 -"),
    (8, ""),
    (9, "10.0.0.9 5 -  02/03/2026:10:00:03 +0000 GET /doubled-space"),
    (1, "10.0.0.1 42 - 02/03/2026:10:00:00 +0000 GET /item/7"),
]


def test_access_lines_parse_and_quarantine(spark):
    df = spark.createDataFrame(ACCESS_LINES, "seq long, line string")
    good, bad = parse_access_lines(df)
    rows = {r.seq: r for r in good.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].user_id == "42" and rows[1].url == "/item/7"
    assert rows[1].ts == dt.datetime(2026, 3, 2, 10, 0, 0)
    assert rows[2].method == "get" and rows[2].user_id == "-"
    assert rows[4].url == "/search?q=x"
    assert sorted(r.seq for r in bad.collect()) == [5, 6, 7, 8, 9]


def test_delimited_policies(spark):
    lines = ["1,2,3,pv,1772409600", "1,2,,cart,1772409601", "x,2,3,pv,1", "1,2,3,pv", "", "1,2,3,pv,1,extra"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    good, bad = parse_delimited(df, BEHAVIOR_FIELDS, "value", "keep")
    got = sorted(((r.user_id, r.category_id, r.behavior) for r in good.collect()), key=str)
    assert got == [(1, 3, "pv"), (1, None, "cart")]
    assert bad.count() == 4
    dropped, none = parse_delimited(df, BEHAVIOR_FIELDS, "value", "drop")
    assert none is None and dropped.count() == 2
    failing, _ = parse_delimited(df, BEHAVIOR_FIELDS, "value", "fail")
    with pytest.raises(Exception):
        failing.collect()


@pytest.mark.parametrize("sep, text", [(",", ","), (";", ";"), (r"\|", "|")])
def test_numbers_parse_up_to_their_range(spark, sep, text):
    top, epoch = 2 ** 63 - 1, (2 ** 63 - 1) // 10 ** 6
    good_lines = [f"{top},{-top - 1},{2 ** 31 - 1},pv,0", f"-0,{'0' * 30}7,{-2 ** 31},,{-10 ** 11}", f"{10 ** 18},1,0999999999,a b,0{10 ** 11}"]
    bad_lines = [f"{top + 1},1,1,pv,1", f"1,{-top - 2},1,pv,1", f"1,1,{2 ** 31},pv,1", f"1,1,1,pv,{epoch + 1}", ",1,1,pv,1", "1,+1,1,pv,1",
                 "1,1,-,pv,1", "1,1,1,pv,", " 1,1,1,pv,1", "1,1,1,p,v,1", None]
    lines = [(None if s is None else s.replace(",", text),) for s in good_lines + bad_lines]
    df = spark.createDataFrame(lines, "value string")
    good, bad = parse_delimited(df, BEHAVIOR_FIELDS, "value", "keep", sep=sep)
    got = good.select("user_id", "item_id", "category_id", "behavior", F.unix_seconds("ts")).collect()
    assert [tuple(r) for r in got] == [(top, -top - 1, 2 ** 31 - 1, "pv", 0), (0, 7, -2 ** 31, "", -10 ** 11),
                                       (10 ** 18, 1, 999999999, "a b", 10 ** 11)]
    assert [r.line for r in bad.collect()] == [r[0] for r in lines[len(good_lines):]]


def test_plain_lines_are_not_checked_field_by_field(spark, capsys):
    """Each check of a field splits its line anew, so the whole line is looked at first."""
    df = spark.createDataFrame([("1,2,3,pv,1772409600",)], "value string")
    for part in parse_delimited(df, BEHAVIOR_FIELDS, "value", "keep"):
        part.explain()
        checks = capsys.readouterr().out.partition("Filter ")[2]
        assert 0 <= checks.find("RLIKE(value") < checks.find("split(")


def test_millisecond_times_parse(spark):
    df = spark.createDataFrame([("9,create,,1772409600123",)], "value string")
    good, bad = parse_delimited(df, ORDER_FIELDS, "value", "keep")
    assert good.select(F.unix_seconds("ts")).first()[0] == 1772409600123 and bad.count() == 0


def test_order_lines_read_empty_tx_as_null(spark):
    df = spark.createDataFrame([("9,create,,1772409600",), ("9,pay,abcdefghi,1772409700",)], "value string")
    good, _ = parse_delimited(df, ORDER_FIELDS, "value", "keep")
    assert sorted((r.event_type, r.tx_id) for r in good.collect()) == [("create", None), ("pay", "abcdefghi")]


def test_topic_records_round_trip(spark):
    rows = [(1, 2, None, "pv", 1772409600, 1), (3, 4, 5, " pv", 1772409601, 2), (3, 4, 5, " pv", 1772409601, 2)]
    behavior = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, "
                                           "ts long, seq long")
    records = encode_behavior(behavior).select(F.col("value").cast("binary").alias("value"))
    decoded, bad = decode_behavior_records(records)
    got = sorted(((r.user_id, r.item_id, r.category_id, r.behavior) for r in decoded.collect()), key=str)
    assert got == [(1, 2, None, "pv"), (3, 4, 5, " pv"), (3, 4, 5, " pv")]
    assert bad.count() == 0


def test_scan_log_files_every_line(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", newline="") as f:
        f.write("first\r\nsecond\n\nfourth\rstill fourth\r\r\nfifth\r")
    with open(os.path.join(folder, "b.log"), "w") as f:
        f.write("other\n")
    lines = sorted(r.line for r in logs.scan_log_files(spark, folder).collect())
    assert lines == ["", "fifth", "first", "fourth\rstill fourth\r", "other", "second"]


def test_large_label_is_written_by_many_tasks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "large")
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(200_000).selectExpr("id", "if(id = 0, 'rare', 'usual') label")
        write_labelled(rows, root)
    finally:
        spark.conf.set(advisory, before)
    assert sum(f.endswith(".parquet") for f in os.listdir(os.path.join(root, "label=usual"))) > 1
    assert read_labelled(spark, root).count() == 200_000


def test_labelled_outputs_read_alone(spark, scratch_dir):
    root = os.path.join(scratch_dir, "labelled")
    df = spark.createDataFrame([("matched", 1), ("unmatched_pay", 2), ("matched", 3)], "label string, v int")
    write_labelled(df, root)
    write_labelled(df.where("label = 'matched'"), root)
    assert sorted(r.v for r in read_labelled(spark, root, ["matched"]).collect()) == [1, 3]
    assert read_labelled(spark, root).count() == 3
    paths = write_routes(spark, df, "label", ["matched", "unmatched_pay", "unmatched_receipt"],
                         os.path.join(scratch_dir, "routes"))
    back = read_routes(spark, paths)
    assert sorted((r.output, r.v) for r in back.collect()) == [("matched", 1), ("matched", 3), ("unmatched_pay", 2)]
