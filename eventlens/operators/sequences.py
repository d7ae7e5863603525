"""Patterns in each key's events, such as repeated login failures.

All of these are defined in event order, ``(ts, tie)``, never arrival order.
Rows are cut into even slices of that order, so an account under constant attack
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import OWN, SLICE, in_slices, latest_mark, previous_row

FAIL, SUCCESS = "fail", "success"


def match_stages(events: DataFrame, key: str, stages: list[Column], within: int, ts_col: str = "ts",
                 tie_col: str = "seq") -> DataFrame:
    """Adjacent events of one key that meet one condition each, all less than ``within`` apart.

    ``stages`` are conditions on the columns of an event; a null is not met. Any event in between prevents a
    match, and matches may overlap. Returns ``key, first_ts, last_ts``, one row per match.
    """
    k = len(stages)
    met = [F.coalesce(stage, F.lit(False)).alias(f"_s{i}") for i, stage in enumerate(stages)]
    rows = in_slices(events.select(key, ts_col, tie_col, *met), [key, ts_col, tie_col], context=k - 1)
    order = Window.partitionBy(key, SLICE).orderBy(ts_col, tie_col)
    back = lambda c, n: F.lag(c, n).over(order) if n else F.col(c)
    ends = rows.select(key, OWN, back(ts_col, k - 1).alias("first_ts"), F.col(ts_col).alias("last_ts"),
                       *[back(f"_s{i}", k - 1 - i).alias(f"_s{i}") for i in range(k)])
    for i in range(k):
        ends = ends.where(f"_s{i}")
    return ends.where(F.col(OWN) & (F.col("last_ts") - F.col("first_ts") < within)).select(key, "first_ts", "last_ts")


def fail_pairs(attempts: DataFrame, key: str, within: int, ts_col: str = "ts", tie_col: str = "seq",
               status_col: str = "status", fail_value: str = FAIL) -> DataFrame:
    """Fails whose directly preceding attempt of the same key is a fail less than ``within`` earlier.

    Any other status between two fails breaks the pair. Returns
    ``key, first_fail_ts, last_fail_ts``; a run of k quick fails gives k-1 rows.
    ``ts_col`` holds integer epoch seconds.
    """
    fail = F.col(status_col) == F.lit(fail_value)
    return match_stages(attempts, key, [fail, fail], within, ts_col, tie_col).toDF(key, "first_fail_ts", "last_fail_ts")


def fail_bursts(attempts: DataFrame, key: str = "user_id", min_fails: int = 2, horizon: int = 2,
                ts_col: str = "ts", tie_col: str = "seq", status_col: str = "status",
                fail_value: str = FAIL) -> DataFrame:
    """Bursts of failed attempts per key, each with one fixed deadline.

    A fail with no open burst opens one at ``t0``; attempts up to and including
    ``t0 + horizon`` join it (a fail) or cancel it (anything else). The first
    attempt after the deadline closes it and is then handled with no burst open.
    A closed burst with at least ``min_fails`` fails gives
    ``key, first_fail_ts, last_fail_ts, fails``.

    No burst survives a non-fail or a gap longer than ``horizon`` between two
    attempts, so the attempts are cut into independent segments there. A segment
    is a run of quick consecutive fails and what ended it. It is folded with
    ``aggregate`` over one entry per second with that second's number of fails,
    so a flood of attempts costs no more than its length in seconds.
    """
    is_fail = F.coalesce(F.col(status_col) == F.lit(fail_value), F.lit(False))
    rows = attempts.select(key, ts_col, tie_col, is_fail.alias("_fail"))
    linked = previous_row(rows, [key], ts_col, tie_col, ["_fail"])
    # A segment starts at the first attempt of a key, after a non-fail, or after a gap > horizon.
    starts = (F.col(f"prev_{ts_col}").isNull() | ~F.col("prev__fail")
              | ((F.col(ts_col) - F.col(f"prev_{ts_col}")) > F.lit(horizon)))
    seg = assign_segments(linked, key, ts_col, tie_col, starts)
    # What ended a segment comes after the fails of its second.
    seconds = seg.groupBy(key, "_start", F.struct(F.col(ts_col).alias("t"), (~F.col("_fail")).alias("e")).alias("_at")).agg(F.count("*").alias("n"))
    grouped = seconds.groupBy(key, "_start").agg(F.sort_array(F.collect_list(F.struct("_at.t", "_at.e", "n"))).alias("_ev"))
    empty = F.array().cast("array<struct<t0:bigint,last:bigint,n:bigint>>")
    init = F.struct(F.lit(False).alias("open"), F.lit(0).cast("long").alias("t0"),
                    F.lit(0).cast("long").alias("last"), F.lit(0).cast("long").alias("n"),
                    empty.alias("out"))

    def emit(acc: Column) -> Column:
        closed = F.struct(acc["t0"].alias("t0"), acc["last"].alias("last"), acc["n"].alias("n"))
        return F.when(acc["open"] & (acc["n"] >= F.lit(min_fails)),
                      F.concat(acc["out"], F.array(closed))).otherwise(acc["out"])

    def step(acc: Column, e: Column) -> Column:
        inside = acc["open"] & (e["t"] <= acc["t0"] + F.lit(horizon))
        after = acc["open"] & ~inside
        out = F.when(after, emit(acc)).otherwise(acc["out"])
        # Inside the horizon: a fail joins, anything else cancels.
        joined = F.struct(F.lit(True).alias("open"), acc["t0"].alias("t0"), e["t"].alias("last"),
                          (acc["n"] + e["n"]).alias("n"), out.alias("out"))
        cancelled = F.struct(F.lit(False).alias("open"), acc["t0"].alias("t0"), acc["last"].alias("last"),
                             F.lit(0).cast("long").alias("n"), out.alias("out"))
        opened = F.struct(F.lit(True).alias("open"), e["t"].alias("t0"), e["t"].alias("last"),
                          e["n"].alias("n"), out.alias("out"))
        idle = F.struct(F.lit(False).alias("open"), acc["t0"].alias("t0"), acc["last"].alias("last"),
                        F.lit(0).cast("long").alias("n"), out.alias("out"))
        return (F.when(inside & ~e["e"], joined)
                 .when(inside, cancelled)
                 .when(~e["e"], opened)
                 .otherwise(idle))

    folded = grouped.select(key, F.aggregate("_ev", init, step, emit).alias("_bursts"))
    return (folded.select(key, F.explode("_bursts").alias("_b"))
                  .select(key, F.col("_b.t0").alias("first_fail_ts"), F.col("_b.last").alias("last_fail_ts"),
                          F.col("_b.n").alias("fails")))


def successes_after_fails(attempts: DataFrame, key: str, within: int, min_fails: int, value_cols: list[str]) -> DataFrame:
    """Successes that directly follow a run of fails, each less than ``within`` before the attempt after it.

    ``attempts`` has ``ts``, ``seq`` and ``status``. Returns ``key, first_fail_ts, success_ts, fails`` and the
    success's ``value_cols``, for runs of at least ``min_fails``.
    """
    linked = previous_row(attempts.select(key, "ts", "seq", "status", *value_cols), [key], "ts", "seq", ["status"])
    goes_on = (F.col("prev_status") == FAIL) & (F.col("ts") - F.col("prev_ts") < within)
    runs = assign_segments(linked, key, "ts", "seq", ~F.coalesce(goes_on, F.lit(False)))
    # Only fails are followed by more of their run, so a run has one success at most, its last attempt.
    ended = runs.groupBy(key, "_start").agg(F.count_if(F.col("status") == FAIL).alias("fails"),
                                            F.max(F.when(F.col("status") == SUCCESS, F.struct("ts", *value_cols))).alias("_end"))
    return ended.where(F.col("_end").isNotNull() & (F.col("fails") >= min_fails)).select(
        key, F.col("_start.ts").alias("first_fail_ts"), F.col("_end.ts").alias("success_ts"), "fails", *[F.col(f"_end.{c}").alias(c) for c in value_cols])


def assign_segments(rows: DataFrame, key: str, ts_col: str, tie_col: str, starts: Column) -> DataFrame:
    """Tag each row of :func:`previous_row`'s result with ``_start``, the (ts, tie) at which its segment starts.

    ``starts`` is true for the rows that start a segment.
    """
    place = F.struct(F.col(ts_col).alias("ts"), F.col(tie_col).alias("tie"))
    return latest_mark(rows, key, [ts_col, tie_col], F.when(starts, place), "_start")
