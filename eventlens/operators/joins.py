"""Payments joined with provider receipts by transaction id.

Every join is an equi-join on ``tx_id`` (hash-partitioned on both sides, with a
time condition evaluated inside the join), so no pair outside the time range
is ever materialised. A transaction id belongs to one order, so no key is hot;
adaptive execution still splits a skewed partition if one appears.

``pays`` has ``tx_id, order_id, pay_ts`` and ``receipts`` has
``tx_id, pay_channel, receipt_ts``, times in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div

PAIR_COLUMNS = ("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
RECONCILE_COLUMNS = ("status", "tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")


def _in_range(p: DataFrame, r: DataFrame, lower: int, upper: int):
    return (p["tx_id"] == r["tx_id"]) & (r["receipt_ts"] >= p["pay_ts"] + F.lit(lower)) \
        & (r["receipt_ts"] <= p["pay_ts"] + F.lit(upper))


def _pair(p: DataFrame, r: DataFrame) -> list:
    return [p["tx_id"], p["order_id"], p["pay_ts"], r["pay_channel"], r["receipt_ts"]]


def tx_interval_join(pays: DataFrame, receipts: DataFrame, lower: int = -20, upper: int = 15) -> DataFrame:
    """Every pay and receipt of one transaction with ``pay_ts+lower <= receipt_ts <= pay_ts+upper``."""
    p, r = pays.alias("p"), receipts.alias("r")
    return p.join(r, _in_range(p, r, lower, upper), "inner").select(*_pair(p, r))


def tx_window_join(pays: DataFrame, receipts: DataFrame, size: int = 15) -> DataFrame:
    """Pays and receipts of one transaction in the same tumbling window of ``size`` seconds."""
    p = pays.withColumn("_w", floor_div("pay_ts", size)).alias("p")
    r = receipts.withColumn("_w", floor_div("receipt_ts", size)).alias("r")
    cond = (p["tx_id"] == r["tx_id"]) & (p["_w"] == r["_w"])
    return p.join(r, cond, "inner").select(*_pair(p, r), ((p["_w"] + 1) * F.lit(size)).alias("window_end"))


def tx_reconcile(pays: DataFrame, receipts: DataFrame, pay_wait: int = 5, receipt_wait: int = 3) -> DataFrame:
    """Matched pairs and the unmatched pays and receipts, with a ``status`` column.

    A pay and a receipt match when ``receipt_ts - pay_ts`` lies in
    ``[-receipt_wait, pay_wait]``. One full outer join: a pay with two matching
    receipts gives two ``matched`` rows; a row with no partner in range comes
    back once, as ``unmatched_pay`` or ``unmatched_receipt``.
    """
    p, r = pays.alias("p"), receipts.alias("r")
    joined = p.join(r, _in_range(p, r, -receipt_wait, pay_wait), "full_outer")
    status = (F.when(p["tx_id"].isNull(), F.lit(UNMATCHED_RECEIPT))
               .when(r["tx_id"].isNull(), F.lit(UNMATCHED_PAY))
               .otherwise(F.lit(MATCHED)))
    return joined.select(status.alias("status"), F.coalesce(p["tx_id"], r["tx_id"]).alias("tx_id"),
                         p["order_id"], p["pay_ts"], r["pay_channel"], r["receipt_ts"])


def tx_unmatched_pays(pays: DataFrame, receipts: DataFrame, pay_wait: int = 5,
                      receipt_wait: int = 3) -> DataFrame:
    """Pays with no receipt of the transaction in ``[-receipt_wait, pay_wait]``: ``tx_id, order_id, pay_ts``."""
    p, r = pays.alias("p"), receipts.alias("r")
    return p.join(r, _in_range(p, r, -receipt_wait, pay_wait), "left_anti").select("tx_id", "order_id", "pay_ts")


def tx_unmatched_receipts(pays: DataFrame, receipts: DataFrame, pay_wait: int = 5,
                          receipt_wait: int = 3) -> DataFrame:
    """Receipts with no pay of the transaction in range: ``tx_id, pay_channel, receipt_ts``."""
    p, r = pays.alias("p"), receipts.alias("r")
    return r.join(p, _in_range(p, r, -receipt_wait, pay_wait), "left_anti").select(
        "tx_id", "pay_channel", "receipt_ts")
