"""Did the money arrive: order timeouts, payment statuses and receipt reconciliation.

Pays are order events of type exactly ``pay`` with a non-empty transaction id;
receipts are all provider receipts; both keep one row per delivered event.
Outputs that a job routes to several destinations are computed once, stored,
and split from the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import joins as J
from eventlens.operators import orders as O
from eventlens.operators.events import dedupe
from eventlens.session import prepare, scratch_path
from eventlens.sinks.labelled import read_labelled, read_routes, write_labelled, write_routes
from eventlens.sources.tables import read_path, read_table, table_path


def order_events(order_log: DataFrame) -> DataFrame:
    return dedupe(order_log.select("order_id", "event_type", "tx_id", "ts", "seq"))


def pays(order_log: DataFrame) -> DataFrame:
    """``tx_id, order_id, pay_ts`` of every delivered pay with a transaction id."""
    p = order_log.where(O.is_pay() & O.has_tx()).select("tx_id", "order_id", "ts", "seq")
    return dedupe(p).select("tx_id", "order_id", F.col("ts").alias("pay_ts"))


def receipts(receipt_log: DataFrame) -> DataFrame:
    """``tx_id, pay_channel, receipt_ts`` of every delivered receipt."""
    r = dedupe(receipt_log.select("tx_id", "pay_channel", "ts", "seq"))
    return r.select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def payment_reconcile(order_log: DataFrame, receipt_log: DataFrame, within: int = O.PAY_WITHIN,
                      receipt_before: int = 3, receipt_after: int = 5) -> DataFrame:
    """Every created order followed to its payment and receipt.

    ``order_id, create_ts, status, pay_ts, tx_id, receipt_ts``: status and pay
    as :func:`eventlens.operators.orders.order_status`; the receipt is the
    earliest one of the pay's transaction within ``[-receipt_before, receipt_after]``
    seconds of it.
    """
    firsts = O.first_create_and_pay(order_events(order_log)).where(F.col("create_ts").isNotNull())
    tx = F.when(F.col("pay_tx_id") != F.lit(""), F.col("pay_tx_id"))
    base = firsts.select("order_id", "create_ts", O.status_of(F.col("create_ts"), F.col("pay_ts"), within)
                         .alias("status"), "pay_ts", tx.alias("tx_id"))
    # Orders without a transaction have no receipt; they would all meet in one task of the join.
    unpaid = base.where("tx_id is null").withColumn("receipt_ts", F.lit(None).cast("long"))
    r = receipts(receipt_log)
    b, rr = base.where("tx_id is not null").alias("b"), r.alias("r")
    cond = ((b["tx_id"] == rr["tx_id"]) & (rr["receipt_ts"] >= b["pay_ts"] - F.lit(receipt_before))
            & (rr["receipt_ts"] <= b["pay_ts"] + F.lit(receipt_after)))
    joined = b.join(rr, cond, "left")
    return (joined.groupBy(b["order_id"], b["create_ts"], b["status"], b["pay_ts"], b["tx_id"])
                  .agg(F.min(rr["receipt_ts"]).alias("receipt_ts"))
                  .unionByName(unpaid))


def _orders(spark: SparkSession, input_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, input_dir, "order_log")


def _pays_receipts(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return pays(read_table(spark, input_dir, "order_log")), receipts(read_table(spark, input_dir, "receipt_log"))


def order_timeout_table(spark: SparkSession, input_dir: str, within: int = O.PAY_WITHIN) -> DataFrame:
    return O.create_matches(order_events(_orders(spark, input_dir)), within)


def order_timeouts_table(spark: SparkSession, input_dir: str, within: int = O.PAY_WITHIN) -> DataFrame:
    return O.order_timeouts(order_events(_orders(spark, input_dir)), within)


def order_status_table(spark: SparkSession, input_dir: str, within: int = O.PAY_WITHIN) -> DataFrame:
    return O.order_status(order_events(_orders(spark, input_dir)), within)


def payment_reconcile_table(spark: SparkSession, input_dir: str) -> DataFrame:
    prepare(spark)
    return payment_reconcile(read_table(spark, input_dir, "order_log"), read_table(spark, input_dir, "receipt_log"))


def tx_match_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.tx_reconcile(*_pays_receipts(spark, input_dir))


def tx_join_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.tx_interval_join(*_pays_receipts(spark, input_dir))


def tx_window_join_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.tx_window_join(*_pays_receipts(spark, input_dir))


def tx_unmatched_pays_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.tx_unmatched_pays(*_pays_receipts(spark, input_dir))


def tx_unmatched_receipts_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.tx_unmatched_receipts(*_pays_receipts(spark, input_dir))


def run_order_timeout_job(spark: SparkSession, input_path: str, output_dir: str,
                          within: int = O.PAY_WITHIN) -> dict[str, str]:
    """Paid creates to ``paid`` (main output), timed-out creates to ``timed_out`` (side output)."""
    prepare(spark)
    matches = O.create_matches(order_events(read_path(spark, input_path, "order_log")), within)
    return write_routes(spark, matches, "status", [O.PAID, O.TIMED_OUT], output_dir)


def run_order_status_job(spark: SparkSession, input_path: str, output_dir: str,
                         within: int = O.PAY_WITHIN) -> dict[str, str]:
    """Order statuses, one output per status: ``paid`` is the main output, the others side outputs."""
    prepare(spark)
    status = O.order_status(order_events(read_path(spark, input_path, "order_log")), within)
    return write_routes(spark, status, "status", list(O.STATUSES), output_dir)


def run_tx_match_job(spark: SparkSession, order_path: str, receipt_path: str, output_dir: str,
                     pay_wait: int = 5, receipt_wait: int = 3) -> str:
    """Reconciliation rows under ``output_dir``, one folder per status label."""
    prepare(spark)
    p = pays(read_path(spark, order_path, "order_log"))
    r = receipts(read_path(spark, receipt_path, "receipt_log"))
    result = J.tx_reconcile(p, r, pay_wait, receipt_wait)
    write_labelled(result.withColumn("label", F.col("status")), output_dir)
    return output_dir


def run_tx_join_job(spark: SparkSession, order_path: str, receipt_path: str, output_dir: str,
                    lower: int = -20, upper: int = 15) -> dict[str, str]:
    """Interval-joined pay and receipt pairs to ``<output_dir>/pairs``."""
    prepare(spark)
    p = pays(read_path(spark, order_path, "order_log"))
    r = receipts(read_path(spark, receipt_path, "receipt_log"))
    path = os.path.join(output_dir, "pairs")
    J.tx_interval_join(p, r, lower, upper).write.mode("overwrite").parquet(path)
    return {"pairs": path}



def order_timeout_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the order-timeout job on ``input_dir``; paid (main) and timed-out (side) rows read back."""
    paths = run_order_timeout_job(spark, table_path(input_dir, "order_log"), scratch_path(spark, "order-timeout"))
    return read_routes(spark, paths).drop("output")


def order_status_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the order-status job on ``input_dir`` and read all four status outputs back."""
    paths = run_order_status_job(spark, table_path(input_dir, "order_log"), scratch_path(spark, "order-status"))
    return read_routes(spark, paths).drop("output")


def route_order_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """The four order-status outputs read back, tagged with the output each row came from."""
    paths = run_order_status_job(spark, table_path(input_dir, "order_log"), scratch_path(spark, "order-routes"))
    return read_routes(spark, paths)


def tx_match_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the reconciliation job on ``input_dir`` and read all labelled outputs back."""
    root = run_tx_match_job(spark, table_path(input_dir, "order_log"), table_path(input_dir, "receipt_log"),
                            scratch_path(spark, "tx-match"))
    return read_labelled(spark, root).drop("label")


def labelled_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconciliation rows written one folder per label, read back with their label."""
    root = run_tx_match_job(spark, table_path(input_dir, "order_log"), table_path(input_dir, "receipt_log"),
                            scratch_path(spark, "tx-labelled"))
    return read_labelled(spark, root).select("label", *J.RECONCILE_COLUMNS)


def tx_join_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the interval-join job on ``input_dir`` and read the pairs back."""
    paths = run_tx_join_job(spark, table_path(input_dir, "order_log"), table_path(input_dir, "receipt_log"),
                            scratch_path(spark, "tx-join"))
    return spark.read.parquet(paths["pairs"])
