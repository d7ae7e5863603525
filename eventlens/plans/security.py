"""Is an account under attack: repeated failed logins.

Attempts are taken per account (or per network address) in event order
``(ts, seq)``, one row per delivered attempt. A fail is status exactly
``fail``; anything else breaks a run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.events import dedupe
from eventlens.operators.sequences import FAIL, fail_bursts, fail_pairs, match_stages, successes_after_fails
from eventlens.session import prepare, scratch_path
from eventlens.sources.tables import read_path, read_table, table_path

ALERT_WITHIN = 5     # seconds between two fails for an alert
PATTERN_WITHIN = 2   # seconds between the two fails of the pattern
BURST_HORIZON = 2
BURST_MIN_FAILS = 2


def attempts(logins: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per delivered attempt with the key, ts, seq and status."""
    return dedupe(logins.select(key, "ts", "seq", "status"))


def login_fail_alerts(logins: DataFrame, within: int = ALERT_WITHIN) -> DataFrame:
    """``user_id, first_fail_ts, last_fail_ts`` for each fail quickly after a fail."""
    return fail_pairs(attempts(logins), "user_id", within)


def login_fail_pattern(logins: DataFrame, within: int = PATTERN_WITHIN) -> DataFrame:
    """Two adjacent fails of one account less than ``within`` apart, as a two-stage pattern."""
    return fail_pairs(attempts(logins), "user_id", within)


def login_fail_sequence(logins: DataFrame, stages: list[Column] | None = None, within: int = PATTERN_WITHIN) -> DataFrame:
    """Adjacent attempts of one account that meet ``stages`` in turn within ``within`` s: ``user_id, first_ts, last_ts``.

    A stage is a condition on an attempt's ``status``, ``ts`` and ``seq``; the default is three fails.
    """
    return match_stages(attempts(logins), "user_id", stages or [F.col("status") == FAIL] * 3, within)


def account_takeovers(logins: DataFrame, min_fails: int = BURST_MIN_FAILS, within: int = ALERT_WITHIN) -> DataFrame:
    """Logins that succeed right after a rapid run of fails: ``user_id, first_fail_ts, success_ts, fails, ip``."""
    tries = dedupe(logins.select("user_id", "ip", "ts", "seq", "status"))
    return successes_after_fails(tries, "user_id", within, min_fails, ["ip"])


def login_fail_by_ip(logins: DataFrame, within: int = ALERT_WITHIN) -> DataFrame:
    """``ip, first_fail_ts, last_fail_ts`` for each fail from an address quickly after a fail from it."""
    return fail_pairs(attempts(logins.where(F.col("ip").isNotNull()), "ip"), "ip", within)


def login_fail_bursts(logins: DataFrame, min_fails: int = BURST_MIN_FAILS,
                      horizon: int = BURST_HORIZON) -> DataFrame:
    """Bursts of fails per account: ``user_id, first_fail_ts, last_fail_ts, fails``."""
    return fail_bursts(attempts(logins), "user_id", min_fails, horizon)


def _logins(spark: SparkSession, input_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, input_dir, "login_log")


def login_fail_alert_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return login_fail_alerts(_logins(spark, input_dir))


def login_fail_pattern_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return login_fail_pattern(_logins(spark, input_dir))


def login_fail_by_ip_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return login_fail_by_ip(_logins(spark, input_dir))


def login_fail_bursts_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return login_fail_bursts(_logins(spark, input_dir))


def account_takeover_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Warnings of accounts that may have been taken over by guessing."""
    return account_takeovers(_logins(spark, input_dir))


def login_fail_sequence_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three adjacent fails of one account within less than two seconds."""
    return login_fail_sequence(_logins(spark, input_dir))


def run_login_fail_job(spark: SparkSession, input_path: str, output_dir: str, kind: str = "alert",
                       within: int | None = None) -> dict[str, str]:
    """Write login warnings of a login table to ``<output_dir>/warnings``.

    ``kind`` is ``alert`` (5 s), ``pattern`` (2 s) or ``by_ip`` (5 s).
    """
    prepare(spark)
    logins = read_path(spark, input_path, "login_log")
    ops = {"alert": (login_fail_alerts, ALERT_WITHIN), "pattern": (login_fail_pattern, PATTERN_WITHIN),
           "by_ip": (login_fail_by_ip, ALERT_WITHIN)}
    op, default = ops[kind]
    path = os.path.join(output_dir, "warnings")
    op(logins, within or default).write.mode("overwrite").parquet(path)
    return {"warnings": path}


def _run(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    paths = run_login_fail_job(spark, table_path(input_dir, "login_log"), scratch_path(spark, f"login-{kind}"),
                               kind)
    return spark.read.parquet(paths["warnings"])


def login_fail_alert_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the 5 s repeated-fail alert job on ``input_dir`` and read the warnings back."""
    return _run(spark, input_dir, "alert")


def login_fail_pattern_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the 2 s two-fail pattern job on ``input_dir`` and read the matches back."""
    return _run(spark, input_dir, "pattern")
