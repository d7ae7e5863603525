"""Order lifecycle: creates matched with their payments.

Events of one order are taken in event order: by ``ts``, a create before a pay
at equal ``ts``, then ``seq``. An order id is never reused, so every window
here runs over one order's handful of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAY_WITHIN = 900  # seconds a create waits for its payment

PAID = "paid"
PAID_LATE = "paid_late"
TIMED_OUT = "timed_out"
PAY_WITHOUT_CREATE = "pay_without_create"
STATUSES = (PAID, PAID_LATE, TIMED_OUT, PAY_WITHOUT_CREATE)


def is_create() -> Column:
    return F.col("event_type") == F.lit("create")


def is_pay() -> Column:
    return F.col("event_type") == F.lit("pay")


def has_tx() -> Column:
    return F.coalesce(F.col("tx_id") != F.lit(""), F.lit(False))


def _event_rank() -> Column:
    return F.when(is_create(), F.lit(0)).otherwise(F.lit(1))


def create_matches(events: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Each create with its first later pay that carries a transaction id.

    Returns ``order_id, create_ts, status, pay_ts``: ``paid`` when that pay comes
    less than ``within`` seconds after the create, else ``timed_out`` with a null
    ``pay_ts``. Creates of one order at the same ``ts`` give one row. The first
    later pay is the smallest pay ``ts`` in the frame after the create, a forward
    as-of lookup with no join.
    """
    rows = events.where(is_create() | is_pay()).select(
        "order_id", "ts", "seq", is_create().alias("_create"),
        F.when(is_pay() & has_tx(), F.col("ts")).alias("_pay_ts"), _event_rank().alias("_r"))
    after = (Window.partitionBy("order_id").orderBy("ts", "_r", "seq")
                   .rowsBetween(1, Window.unboundedFollowing))
    matched = (rows.withColumn("_next_pay", F.min("_pay_ts").over(after))
                   .where(F.col("_create")))
    paid = F.col("_next_pay").isNotNull() & ((F.col("_next_pay") - F.col("ts")) < F.lit(within))
    out = matched.select("order_id", F.col("ts").alias("create_ts"),
                         F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMED_OUT)).alias("status"),
                         F.when(paid, F.col("_next_pay")).alias("pay_ts"))
    return out.dropDuplicates(["order_id", "create_ts"])


def order_timeouts(events: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Creates with no paying event in time: ``order_id, create_ts, deadline``."""
    m = create_matches(events, within)
    return (m.where(F.col("status") == F.lit(TIMED_OUT))
             .select("order_id", "create_ts", (F.col("create_ts") + F.lit(within)).alias("deadline")))


def first_create_and_pay(events: DataFrame) -> DataFrame:
    """Per order: its first create, its first pay after that create, and its first pay.

    Returns ``order_id, create_ts, pay_ts, pay_tx_id, first_pay_ts``. A pay at the
    create's ``ts`` comes after it. One aggregation per order.
    """
    rows = events.where(is_create() | is_pay()).select("order_id", "event_type", "tx_id", "ts", "seq")
    first_create = F.min(F.when(is_create(), F.col("ts"))).over(Window.partitionBy("order_id"))
    with_c = rows.withColumn("_c", first_create)
    later_pay = is_pay() & F.col("_c").isNotNull() & (F.col("ts") >= F.col("_c"))
    p = F.min(F.when(later_pay, F.struct("ts", "seq", "tx_id")))
    return (with_c.groupBy("order_id")
                  .agg(F.min("_c").alias("create_ts"), p.alias("_p"),
                       F.min(F.when(is_pay(), F.col("ts"))).alias("first_pay_ts"))
                  .select("order_id", "create_ts", F.col("_p.ts").alias("pay_ts"),
                          F.col("_p.tx_id").alias("pay_tx_id"), "first_pay_ts"))


def status_of(create_ts: Column, pay_ts: Column, within: int) -> Column:
    return (F.when(pay_ts.isNull(), F.lit(TIMED_OUT))
             .when((pay_ts - create_ts) < F.lit(within), F.lit(PAID))
             .otherwise(F.lit(PAID_LATE)))


def order_status(events: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Each order's outcome: ``order_id, status, create_ts, pay_ts``.

    An order with a create gets ``paid``, ``paid_late`` or ``timed_out`` from its
    first create and the first pay after it. An order whose first pay precedes
    every create, or that has no create, also gets one ``pay_without_create`` row
    carrying that first pay's time.
    """
    firsts = first_create_and_pay(events)
    created = firsts.where(F.col("create_ts").isNotNull()).select(
        "order_id", status_of(F.col("create_ts"), F.col("pay_ts"), within).alias("status"),
        "create_ts", "pay_ts")
    orphan = F.col("first_pay_ts").isNotNull() & (F.col("create_ts").isNull()
                                                  | (F.col("first_pay_ts") < F.col("create_ts")))
    orphans = firsts.where(orphan).select(
        "order_id", F.lit(PAY_WITHOUT_CREATE).alias("status"),
        F.lit(None).cast("long").alias("create_ts"), F.col("first_pay_ts").alias("pay_ts"))
    return created.unionByName(orphans)
