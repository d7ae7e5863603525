"""Order-dependent helpers that stay parallel when one key is hot.

Per-key sequence logic (the previous attempt of an account, the n-th view of an
hour) is usually written as a window over the whole key. When one account or
hour holds a third of the rows, that puts a third of the data in one task. These
helpers cut the ordered rows into slices of even size first and repair the
boundaries with small tables, so no task holds more than a slice of any key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.session import checkpoint_root


SLICE, OWN = "_slice", "_own"


def in_slices(df: DataFrame, order_cols: list[str], context: int = 0) -> DataFrame:
    """Cut the rows, in the order of ``order_cols``, into slices of even size, however few keys hold them.

    Adds ``_slice``, ascending in that order, and ``_own``, true. With ``context``, each slice also gets the last
    ``context`` rows before it, with a false ``_own``, so that a window within a slice sees what lies before each
    of its rows. The slices are checkpointed to the shared folder, as all passes have to see the same ones.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                .withColumn(SLICE, F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    own = placed.drop("_at").withColumn(OWN, F.lit(True))
    if not context:
        return own
    # One row per slice, and a few rows of each, whatever the input's size.
    ends = placed.groupBy(SLICE).agg(F.max("_at").alias("_end"))
    tails = placed.join(F.broadcast(ends), SLICE).where(F.col("_at") > F.col("_end") - context).drop("_end")
    tails = tails.withColumn("_k", F.row_number().over(Window.orderBy("_at")))
    upto = tails.groupBy(SLICE).agg(F.max("_k").alias("_last"))
    before = upto.select(SLICE, F.lag("_last").over(Window.orderBy(SLICE)).alias("_last")).where("_last is not null")
    wanted = before.select(SLICE, F.explode(F.sequence(F.greatest(F.lit(1), F.col("_last") - context + 1), F.col("_last"))).alias("_k"))
    earlier = tails.drop(SLICE, "_at").join(F.broadcast(wanted), "_k").withColumn(OWN, F.lit(False))
    return own.unionByName(earlier.select(*own.columns))


def previous_row(df: DataFrame, keys: list[str], ts_col: str, tie_col: str,
                 value_cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the values of the preceding row of the same key in (ts, tie) order.

    Adds ``prev_<ts_col>`` and ``prev_<c>`` for each value column; null for the
    first row of a key. Also adds the row's ``_slice``, for :func:`latest_mark`.
    """
    cols = [ts_col, tie_col, *[c for c in value_cols if c not in (ts_col, tie_col)]]
    order = Window.partitionBy(*keys, SLICE).orderBy(ts_col, tie_col)
    rows = in_slices(df, [*keys, ts_col, tie_col], context=1)
    return rows.select("*", *[F.lag(c).over(order).alias(f"{prefix}{c}") for c in cols]).where(OWN).drop(OWN)


def latest_mark(rows: DataFrame, key: str, order_cols: list[str], mark: Column, name: str) -> DataFrame:
    """Add the latest value of ``mark`` that is not null, at or before each row of its key.

    Marks must ascend in the order of ``order_cols``, which is that of the rows' slices. Only keys that
    continue from one slice to the next need a value from before, so at most one row per slice is broadcast.
    """
    marked = rows.withColumn("_mark", mark)
    upto = Window.partitionBy(key, SLICE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marked.groupBy(F.col(key).alias("_key"), F.col(SLICE).alias("_in")).agg(F.max("_mark").alias("_m"))
                     .select("_key", "_in", F.max("_m").over(earlier).alias("_carried"))
                     .where("_carried is not null"))
    local = marked.withColumn("_local", F.max("_mark").over(upto))
    both = local.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("_key")) & (F.col(SLICE) == F.col("_in")), "left")
    return both.select(*rows.columns, F.coalesce("_local", "_carried").alias(name))


def latest_before(rows: DataFrame, others: DataFrame, key: str, value: str, name: str,
                  ts_col: str = "ts", tie_col: str = "seq") -> DataFrame:
    """``rows`` with ``name``, the ``value`` of the latest of ``others`` of the same key at or before each row.

    Of others at one time, the one with the largest ``tie_col`` is the latest; rows without any before them get
    null. Both tables are read once, in one order, so a key with very many rows is no task of its own.
    """
    kind = others.schema[value].dataType
    facts = others.select(key, ts_col, F.lit(0).alias("_row"), tie_col, F.col(value).alias("_value"))
    asked = rows.select(key, ts_col, F.lit(1).alias("_row"), tie_col, F.lit(None).cast(kind).alias("_value"), *[c for c in rows.columns if c not in (key, ts_col, tie_col)])
    order = [ts_col, "_row", tie_col]
    both = in_slices(facts.unionByName(asked, allowMissingColumns=True), [key, *order])
    fact = F.when(F.col("_row") == 0, F.struct(ts_col, tie_col, "_value"))
    return latest_mark(both, key, order, fact, "_fact").where("_row = 1").select(*rows.columns, F.col("_fact._value").alias(name))


def ordered_index(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  index_col: str = "idx") -> DataFrame:
    """Number rows 1, 2, 3, ... within each group in ``order_cols`` order.

    ``order_cols`` must be unique within a group. Rows are range-partitioned on
    (group, order) so a hot group is spread over many tasks; each task numbers
    its rows locally, and a table with one row per (group, partition) supplies
    the offsets. The range-partitioned rows are checkpointed to the shared
    checkpoint folder so both passes see the same partitioning, also after a
    lost executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = (df.repartitionByRange(n, *group_cols, *order_cols)
               .sortWithinPartitions(*group_cols, *order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    keyed = keyed.checkpoint(eager=True)
    stats = keyed.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        *[F.col(c).alias(renamed[c]) for c in group_cols], F.col("_pid").alias("_spid"), "_off", "_m0")
    cond = [F.col(c).eqNullSafe(F.col(renamed[c])) for c in group_cols] + [F.col("_pid") == F.col("_spid")]
    out = keyed.join(stats, cond, "inner")
    idx = F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(1)
    return out.select(*df.columns, idx.cast("long").alias(index_col))


def blocked_running_sum(df: DataFrame, group_cols: list[str], index_col: str, value_col: str,
                        out_col: str = "running", block: int = 4096) -> DataFrame:
    """Running sum of ``value_col`` within each group in ``index_col`` order (inclusive).

    ``index_col`` must be unique within a group. Rows are windowed per group and
    block of ``block`` consecutive indexes; block totals, one row per (group,
    block), give each block's offset.
    """
    blk = floor_div(F.col(index_col), block).alias("_blk")
    base = df.select("*", blk)
    within = Window.partitionBy(*group_cols, "_blk").orderBy(index_col).rowsBetween(
        Window.unboundedPreceding, 0)
    local = base.withColumn("_local", F.sum(value_col).over(within))
    totals = base.groupBy(*group_cols, "_blk").agg(F.sum(value_col).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    cond = [local[c].eqNullSafe(offsets[c]) for c in group_cols] + [local["_blk"] == offsets["_blk"]]
    out = local.join(offsets, cond, "inner")
    return out.select(*[local[c] for c in df.columns],
                      (offsets["_off"] + local["_local"]).cast("long").alias(out_col))


def arrival_lateness(df: DataFrame, ts_col: str = "ts", order_col: str = "seq", block: int = 1 << 20) -> DataFrame:
    """How far each row's time trails that of rows that arrived before it: one row per row, ``lateness``.

    A row's lateness is the largest ``ts_col`` among rows of smaller
    ``order_col``, minus its own, and at least 0; rows with equal ``order_col`` are copies and count once. Rows are
    cut into blocks of ``block`` consecutive positions; a running maximum runs within each block,
    and block maxima (one row per block) give each block's carry.
    """
    rows = df.select(F.col(ts_col).alias("_t"), F.col(order_col).alias("_o")).dropDuplicates(["_o"])
    rows = rows.withColumn("_blk", floor_div(F.col("_o"), block))
    within = Window.partitionBy("_blk").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_before", F.max("_t").over(within))
    maxima = rows.groupBy("_blk").agg(F.max("_t").alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_bmax").over(earlier)).select("_blk", "_carry")
    prior = F.greatest(F.col("_before"), F.col("_carry"))
    late = F.greatest(F.coalesce(prior - F.col("_t"), F.lit(0)), F.lit(0))
    return local.join(carry, "_blk", "left").select(late.cast("long").alias("lateness"))


def greatest_lateness(df: DataFrame, ts_col: str = "ts", order_col: str = "seq", block: int = 1 << 20) -> DataFrame:
    """The largest :func:`arrival_lateness`, or 0: one row, ``lateness``. A watermark delayed by it drops no row of the log."""
    return arrival_lateness(df, ts_col, order_col, block).agg(F.coalesce(F.max("lateness"), F.lit(0)).alias("lateness"))
