"""Stream jobs over the shop's logs, each the live form of a batch analysis.

Every job takes the folder its log lands in, an output folder, a checkpoint
folder and the watermark ``delay`` in seconds, runs until the input available
now is consumed (``once``) or forever, and can be restarted on the same
checkpoint. A micro-batch takes all files that have landed, or the oldest
``max_files``, which bounds its size while a job catches up. With ``delay`` at least the input's greatest lateness, the output
after all windows closed equals the batch analysis; rows later than that are
dropped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.operators.caps import MAX_CLICKS
from eventlens.operators.events import filter_page_views, filter_static_assets, filter_uninstalls
from eventlens.operators.ingest import (access_log_columns, decode_behavior_records, encode_behavior,
                                         parse_access_lines)
from eventlens.operators.orders import PAY_WITHIN, has_tx
from eventlens.operators.ranking import top_n, top_n_counts
from eventlens.operators.visitors import HOUR, traffic_summary, unique_visitors, uv_every_n
from eventlens.operators.windows import sliding_count, window_end_of
from eventlens.plans.marketing import (AD_SLIDE, AD_WINDOW, MARKETING_SLIDE_MS, MARKETING_WINDOW_MS,
                                       TOTAL_BEHAVIOR, TOTAL_CHANNEL)
from eventlens.plans.security import ALERT_WITHIN, BURST_HORIZON, BURST_MIN_FAILS, PATTERN_WITHIN
from eventlens.plans.trending import ITEM_SLIDE, ITEM_WINDOW, URL_SLIDE, URL_WINDOW
from eventlens.session import prepare
from eventlens.sinks.keyed import KeyedTable
from eventlens.sources.topics import publish_stream
from eventlens.streaming.clocked import ClockedCounts, ClockedRows, moved_clock
from eventlens.streaming.keyed_state import first_clicks
from eventlens.streaming.sinks import append_table, batch_tables, each_batch, run_to_end
from eventlens.streaming.sources import (EVENT_TIME, distinct_events, read_log_stream,
                                         read_text_stream, seconds_time, with_event_time)
from eventlens.streaming.folds import (click_cap_step, create_pay_step, fail_bursts_step, fail_pairs_step,
                                      order_status_step)
from eventlens.streaming.state import STATE_TASKS, ordered_fold
from eventlens.streaming.windows import stream_tumbling_count

DAY_SECONDS = 86400


def behavior_views(spark: SparkSession, folder: str, delay: int, max_files: int | None, *cols: str) -> DataFrame:
    """Page views of a streaming behavior log, one per delivered event, with event time."""
    stream = with_event_time(read_log_stream(spark, folder, "user_behavior", max_files), seconds_time(), delay)
    return distinct_events(filter_page_views(stream).select(*cols, "seq", EVENT_TIME))


def _write_closed(log: DataFrame, count: Callable[[DataFrame], DataFrame], shape: Callable[[DataFrame], DataFrame], size: int,
                  delay: int, output: str, checkpoint: str, once: bool) -> None:
    """Write the windows of ``size`` seconds that each micro-batch closes to a folder of its own, in the form of ``shape``.

    ``count`` counts the windows of any table with the columns of ``log``; see :class:`ClockedRows`.
    """
    rows = ClockedRows(log.sparkSession, os.path.join(checkpoint, "rows"), log.columns, size, delay)

    def close(batch: DataFrame, batch_id: int) -> None:
        windows = rows.closed(batch, batch_id, count)
        if windows is not None:
            shape(windows).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    run_to_end(each_batch(log, close, checkpoint, once))


def page_view_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                     once: bool = True, max_files: int | None = None) -> None:
    """Page views per closed hour: ``window_end, cnt``."""
    prepare(spark)
    counts = stream_tumbling_count(behavior_views(spark, folder, delay, max_files), [], HOUR)
    run_to_end(append_table(counts.select("window_end", "cnt"), output, checkpoint, once))


def unique_visitor_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                          once: bool = True, max_files: int | None = None) -> None:
    """Exact distinct visitors per closed hour: ``window_end, uv``, a folder per micro-batch."""
    prepare(spark)
    views = filter_page_views(read_log_stream(spark, folder, "user_behavior", max_files)).select("ts", "user_id")
    _write_closed(views, lambda rows: unique_visitors(rows, HOUR), lambda hours: hours.select("window_end", "uv"), HOUR,
                  delay, output, checkpoint, once)


def approx_visitor_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                          once: bool = True, max_files: int | None = None, lg_config_k: int = 12) -> None:
    """Estimated distinct visitors per closed hour from a fixed-size sketch per hour: ``window_end, uv_estimate``."""
    prepare(spark)
    # A sketch counts copies of a view once, so no state is kept to remove them.
    stream = with_event_time(read_log_stream(spark, folder, "user_behavior", max_files), seconds_time(), delay)
    views = filter_page_views(stream).select("user_id", EVENT_TIME)
    sketches = (views.groupBy(F.window(EVENT_TIME, f"{HOUR} seconds").alias("_w"))
                     .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_s")))
    out = sketches.select(F.unix_seconds(F.col("_w.end")).alias("window_end"),
                          F.hll_sketch_estimate("_s").cast("long").alias("uv_estimate"))
    run_to_end(append_table(out, output, checkpoint, once))


def _write_marketing(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int, once: bool, max_files: int | None,
                     keys: list[str], channel: Column, behavior: Column) -> None:
    """Actions except uninstalls per ``keys`` in closed windows; milliseconds are cut off, as windows begin at whole seconds."""
    size, slide = MARKETING_WINDOW_MS // 1000, MARKETING_SLIDE_MS // 1000
    actions = filter_uninstalls(read_log_stream(spark, folder, "app_marketing", max_files))
    _write_closed(actions.select(floor_div(F.col("ts"), 1000).alias("ts"), "seq", *keys),
                  lambda rows: sliding_count(rows, keys, "ts", size, slide),
                  lambda windows: windows.select("window_start", channel.alias("channel"), behavior.alias("behavior"), "cnt"),
                  size, delay, output, checkpoint, once)


def marketing_by_channel_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                                delay: int = 0, once: bool = True, max_files: int | None = None) -> None:
    """Actions per channel and behavior, uninstalls dropped, per closed window: ``window_start, channel, behavior, cnt``."""
    prepare(spark)
    _write_marketing(spark, folder, output, checkpoint, delay, once, max_files, ["channel", "behavior"], F.col("channel"), F.col("behavior"))


def marketing_total_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                           delay: int = 0, once: bool = True, max_files: int | None = None) -> None:
    """All actions except uninstalls per closed window, under the labels of a total."""
    prepare(spark)
    _write_marketing(spark, folder, output, checkpoint, delay, once, max_files, [], F.lit(TOTAL_CHANNEL), F.lit(TOTAL_BEHAVIOR))


def ad_province_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       delay: int = 0, once: bool = True, max_files: int | None = None) -> None:
    """Ad clicks per province per closed window: ``window_end, province, cnt``, a folder per micro-batch."""
    prepare(spark)
    clicks = read_log_stream(spark, folder, "ad_click_log", max_files).select("ts", "seq", "province")
    _write_closed(clicks, lambda rows: sliding_count(rows, ["province"], "ts", AD_WINDOW, AD_SLIDE),
                  lambda windows: windows.select("window_end", "province", "cnt"), AD_WINDOW, delay, output, checkpoint, once)


def hot_items_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                     once: bool = True, max_files: int | None = None, n: int = 3) -> None:
    """Top ``n`` items of every closed window, one ranking per window: ``window_end, rank, item_id, cnt``.

    The rankings of each micro-batch's closed windows are written to a folder of their own.
    """
    prepare(spark)
    views = filter_page_views(read_log_stream(spark, folder, "user_behavior", max_files)).select("ts", "seq", "item_id")
    _write_closed(views, lambda rows: sliding_count(rows, ["item_id"], "ts", ITEM_WINDOW, ITEM_SLIDE),
                  lambda windows: top_n(windows, ["window_end"], "item_id", n).select("window_end", "rank", "item_id", "cnt"),
                  ITEM_WINDOW, delay, output, checkpoint, once)


def stream_log_lines(spark: SparkSession, folder: str, output: str, checkpoint: str, once: bool = True,
                     max_files: int | None = None) -> None:
    """Every line of every text file landing in ``folder``, once: ``line``."""
    lines = read_text_stream(spark, folder, max_files).select(F.col("value").alias("line"))
    run_to_end(append_table(lines, output, checkpoint, once))


def access_log_stream_ingest(spark: SparkSession, folder: str, output: str, checkpoint: str,
                             once: bool = True, max_files: int | None = None) -> dict[str, str]:
    """Typed requests from access-log files landing in ``folder``, bad lines to a quarantine.

    Writes ``<output>/requests`` (client_id, user_id, method, url, ts) and
    ``<output>/quarantine`` (line) per micro-batch; copies are kept.
    """
    prepare(spark)
    paths = {"requests": os.path.join(output, "requests"), "quarantine": os.path.join(output, "quarantine")}
    lines = read_text_stream(spark, folder, max_files).select(F.lit(0).cast("long").alias("seq"), F.col("value").alias("line"))

    def write(batch: DataFrame, sub: str) -> None:
        batch = batch.persist()
        good, bad = parse_access_lines(batch, distinct=False,
                                       keep=("client_id", "user_id", "method", "url", "ts"))
        good.write.mode("overwrite").parquet(os.path.join(paths["requests"], os.path.basename(sub)))
        bad.select("line").write.mode("overwrite").parquet(os.path.join(paths["quarantine"], os.path.basename(sub)))
        batch.unpersist()

    run_to_end(batch_tables(lines, write, output, checkpoint, once))
    return paths


def url_rankings(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(output, "ranked"), ["window_end"])


def hot_urls_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 1, once: bool = True,
                    max_files: int | None = None, lateness: int = 60, n: int = 5) -> None:
    """Top ``n`` non-static urls of every closed window, revised when late lines arrive; read with :func:`read_hot_urls`.

    The clock is the newest request's time less ``delay``. A window is ranked when the clock passes its end, and
    ranked anew when a late line still falls into it, until the clock is ``lateness`` seconds past its end. Requests
    per url and slide are kept under ``<output>/slides`` until then, with the clock beside them, and rankings under
    ``<output>/ranked``. Lines that do not parse go to ``<output>/rejects``.
    """
    prepare(spark)
    counts = ClockedCounts(spark, os.path.join(output, "slides"), "url", URL_WINDOW, URL_SLIDE, delay, lateness)
    ranked = url_rankings(spark, output)
    lines = read_log_stream(spark, folder, "access_lines", max_files)
    parses, _ = access_log_columns(F.col("line"))
    rejects = append_table(lines.where(~parses), os.path.join(output, "rejects"), os.path.join(checkpoint, "rejects"), once)
    parsed, _ = parse_access_lines(lines, on_error="drop", distinct=False, keep=("seq", "url", "ts"))
    # A line of any age counts while one of its windows can still be revised.
    timed = with_event_time(filter_static_assets(parsed), F.col("ts"), delay + lateness + URL_WINDOW)
    requests = distinct_events(timed.select("url", "seq", EVENT_TIME)).select("url", F.unix_seconds(EVENT_TIME).alias("ts"), F.lit(1).alias("weight"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        windows = counts.report(batch, batch_id)
        if windows is not None:
            rows = F.sort_array(F.collect_list(F.struct("rank", "url", "cnt"))).alias("ranking")
            rankings = top_n_counts(windows, "window_end", "url", n).groupBy("window_end").agg(rows)
            ranked.merge(rankings.withColumn("op", F.lit("upsert")), batch_id)
        batch.unpersist()

    run_to_end(each_batch(requests, rank, os.path.join(checkpoint, "ranked"), once))
    run_to_end(rejects)


def read_hot_urls(spark: SparkSession, output: str) -> DataFrame:
    """The latest ranking of each closed window that :func:`hot_urls_stream` keeps: ``window_end, rank, url, cnt``."""
    return url_rankings(spark, output).read().select("window_end", F.inline("ranking"))


def behavior_topic_ingest(records: DataFrame, output: str, checkpoint: str, once: bool = True) -> None:
    """Typed behavior rows from a stream of topic records, such as :func:`eventlens.sources.topics.read_topic` gives.

    Writes ``<output>/rows`` and, for records that do not parse, their raw text to
    ``<output>/quarantine``, one folder per micro-batch; a replayed batch replaces its own.
    """
    def write(batch: DataFrame, sub: str) -> None:
        batch = batch.persist()
        good, bad = decode_behavior_records(batch)
        good.write.mode("overwrite").parquet(os.path.join(output, "rows", os.path.basename(sub)))
        bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine", os.path.basename(sub)))
        batch.unpersist()

    run_to_end(batch_tables(records.select("value"), write, output, checkpoint, once))


def behavior_topic_export(spark: SparkSession, folder: str, servers: str, topic: str, checkpoint: str, delay: int = 0,
                          max_files: int | None = None) -> None:
    """Publish the behavior log that lands in ``folder`` to a topic, one record per delivered event."""
    prepare(spark)
    log = with_event_time(read_log_stream(spark, folder, "user_behavior", max_files), seconds_time(), delay)
    run_to_end(publish_stream(encode_behavior(distinct_events(log)), servers, topic, checkpoint))


def _pays_stream(spark: SparkSession, folder: str, delay: int, max_files: int | None) -> DataFrame:
    orders = with_event_time(read_log_stream(spark, folder, "order_log", max_files), seconds_time(), delay)
    pays = orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
    pays = distinct_events(pays.select("tx_id", "order_id", "ts", "seq", EVENT_TIME))
    return pays.select("tx_id", "order_id", F.col("ts").alias("pay_ts"), F.col(EVENT_TIME).alias("_pt"))


def _receipts_stream(spark: SparkSession, folder: str, delay: int, max_files: int | None) -> DataFrame:
    receipts = with_event_time(read_log_stream(spark, folder, "receipt_log", max_files), seconds_time(), delay)
    receipts = distinct_events(receipts.select("tx_id", "pay_channel", "ts", "seq", EVENT_TIME))
    return receipts.select(F.col("tx_id").alias("r_tx_id"), "pay_channel", F.col("ts").alias("receipt_ts"),
                           F.col(EVENT_TIME).alias("_rt"))


def _tx_condition(lower: int, upper: int):
    # Literal intervals, so the planner can derive from them when a row's wait is over.
    return ((F.col("tx_id") == F.col("r_tx_id"))
            & F.expr(f"_rt >= _pt + INTERVAL '{int(lower)}' SECOND")
            & F.expr(f"_rt <= _pt + INTERVAL '{int(upper)}' SECOND"))


def tx_join_stream(spark: SparkSession, order_folder: str, receipt_folder: str, output: str, checkpoint: str,
                   pay_delay: int = 0, receipt_delay: int = 0, once: bool = True, max_files: int | None = None,
                   lower: int = -20, upper: int = 15) -> None:
    """Every pay and receipt of one transaction with ``pay_ts+lower <= receipt_ts <= pay_ts+upper``.

    A stream-stream interval join: each side's rows are kept only until the
    other side's watermark shows no partner can still arrive.
    """
    prepare(spark)
    pays = _pays_stream(spark, order_folder, pay_delay, max_files)
    receipts = _receipts_stream(spark, receipt_folder, receipt_delay, max_files)
    pairs = pays.join(receipts, _tx_condition(lower, upper), "inner")
    out = pairs.select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")
    run_to_end(append_table(out, output, checkpoint, once))


def tx_match_stream(spark: SparkSession, order_folder: str, receipt_folder: str, output: str, checkpoint: str,
                    pay_delay: int = 0, receipt_delay: int = 0, once: bool = True, max_files: int | None = None,
                    pay_wait: int = 5, receipt_wait: int = 3) -> None:
    """Matched pays and receipts and, once their waits pass, the unmatched ones.

    A stream-stream full outer join on the transaction id within
    ``[-receipt_wait, pay_wait]`` seconds: a row without a partner is emitted,
    null-padded, when the joint watermark (the smaller of the two) passes its
    wait. Each micro-batch is written partitioned by ``status`` (``matched``,
    ``unmatched_pay``, ``unmatched_receipt``), so each kind reads back alone.
    """
    prepare(spark)
    pays = _pays_stream(spark, order_folder, pay_delay, max_files)
    receipts = _receipts_stream(spark, receipt_folder, receipt_delay, max_files)
    joined = pays.join(receipts, _tx_condition(-receipt_wait, pay_wait), "full_outer")
    status = (F.when(F.col("tx_id").isNull(), F.lit("unmatched_receipt"))
               .when(F.col("r_tx_id").isNull(), F.lit("unmatched_pay"))
               .otherwise(F.lit("matched")))
    out = joined.select(status.alias("status"), F.coalesce("tx_id", "r_tx_id").alias("tx_id"), "order_id",
                        "pay_ts", "pay_channel", "receipt_ts")

    def write(batch: DataFrame, folder: str) -> None:
        batch.write.mode("overwrite").partitionBy("status").parquet(folder)

    run_to_end(batch_tables(out, write, output, checkpoint, once))


def ad_geo_report_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                         once: bool = True, max_files: int | None = None, max_count: int = MAX_CLICKS) -> None:
    """Clicks per province per closed window into ``<output>/counts``, warnings into ``<output>/blacklist``.

    A warning ``user_id, ad_id, day, ts`` comes once per user, ad and UTC day, at the first click over ``max_count``.
    """
    prepare(spark)
    capped = capped_clicks_stream(spark, folder, delay, max_files, max_count)
    warnings = append_table(_warnings(capped), os.path.join(output, "blacklist"), os.path.join(checkpoint, "blacklist"), once, tasks=STATE_TASKS)
    ad_province_stream(spark, folder, os.path.join(output, "counts"), os.path.join(checkpoint, "counts"), delay, once,
                       max_files)
    run_to_end(warnings)


def ad_province_capped_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                              once: bool = True, max_files: int | None = None, max_count: int = MAX_CLICKS) -> None:
    """Clicks per province per closed window, each user's first ``max_count`` on an ad and UTC day alone: ``window_end, province, cnt``.

    The cap and the window counts are one query. The cap hands on each click at once and takes it back if
    earlier ones, arriving late, fill the day's allowance. Counts per slide are kept under ``<output>/slides``
    until no open window needs them; closed windows are written to ``<output>/counts``, a folder per micro-batch.
    """
    prepare(spark)
    stream = with_event_time(read_log_stream(spark, folder, "ad_click_log", max_files), seconds_time(), delay)
    clicks = stream.select("user_id", "ad_id", floor_div(F.col("ts"), DAY_SECONDS).alias("day"), "province", "ts", "seq", EVENT_TIME)
    counts = ClockedCounts(spark, os.path.join(output, "slides"), "province", AD_WINDOW, AD_SLIDE, delay)

    def close(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        windows = counts.report(batch, batch_id)
        if windows is not None:
            closed = windows.select("window_end", "province", "cnt")
            closed.write.mode("overwrite").parquet(os.path.join(output, "counts", f"batch={batch_id}"))
        batch.unpersist()

    run_to_end(each_batch(first_clicks(clicks, max_count), close, checkpoint, once, tasks=STATE_TASKS))


def _attempts(spark: SparkSession, folder: str, delay: int, max_files: int | None) -> DataFrame:
    stream = with_event_time(read_log_stream(spark, folder, "login_log", max_files), seconds_time(), delay)
    return stream.select("user_id", "status", "ts", "seq", EVENT_TIME)


_ATTEMPT_COLS = [("status", "string"), ("ts", "bigint"), ("seq", "bigint")]
_PAIR_SCHEMA = "user_id bigint, first_fail_ts bigint, last_fail_ts bigint"


def login_fail_alert_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 3,
                            once: bool = True, max_files: int | None = None, within: int = ALERT_WITHIN) -> None:
    """Each fail whose preceding attempt of the account is a fail less than ``within`` s earlier.

    Appends ``user_id, first_fail_ts, last_fail_ts``; attempts are judged in
    event order once the watermark passes them.
    """
    prepare(spark)
    out = ordered_fold(_attempts(spark, folder, delay, max_files), ["user_id"], _ATTEMPT_COLS, ["ts", "seq"],
                       fail_pairs_step(within), _PAIR_SCHEMA)
    run_to_end(append_table(out, output, checkpoint, once, tasks=STATE_TASKS))


def login_fail_pattern_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 3,
                              once: bool = True, max_files: int | None = None, within: int = PATTERN_WITHIN) -> None:
    """Two adjacent fails of one account less than ``within`` s apart: ``user_id, first_fail_ts, last_fail_ts``."""
    login_fail_alert_stream(spark, folder, output, checkpoint, delay, once, max_files, within)


def login_fail_bursts_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 3,
                             once: bool = True, max_files: int | None = None, min_fails: int = BURST_MIN_FAILS,
                             horizon: int = BURST_HORIZON) -> None:
    """Bursts of fails per account, each appended when its deadline passes.

    Appends ``user_id, first_fail_ts, last_fail_ts, fails``.
    """
    prepare(spark)
    out = ordered_fold(_attempts(spark, folder, delay, max_files), ["user_id"], _ATTEMPT_COLS, ["ts", "seq"],
                       fail_bursts_step(min_fails, horizon),
                       "user_id bigint, first_fail_ts bigint, last_fail_ts bigint, fails bigint")
    run_to_end(append_table(out, output, checkpoint, once, tasks=STATE_TASKS))


def _write_by_status(batch: DataFrame, folder: str) -> None:
    batch.write.mode("overwrite").partitionBy("status").parquet(folder)


def _order_events(spark: SparkSession, folder: str, delay: int, max_files: int | None) -> DataFrame:
    stream = with_event_time(read_log_stream(spark, folder, "order_log", max_files), seconds_time(), delay)
    events = stream.where(F.col("event_type").isin("create", "pay"))
    return events.select("order_id", "event_type", has_tx().alias("has_tx"), "ts", "seq",
                         F.when(F.col("event_type") == "create", 0).otherwise(1).alias("_r"), EVENT_TIME)


_ORDER_COLS = [("event_type", "string"), ("has_tx", "boolean"), ("ts", "bigint"), ("_r", "int"), ("seq", "bigint")]


def order_timeout_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                         once: bool = True, max_files: int | None = None, within: int = PAY_WITHIN) -> None:
    """Each create, ``paid`` by its first later pay within ``within`` s, or ``timed_out`` at its deadline.

    Rows ``order_id, create_ts, status, pay_ts`` are written per micro-batch
    partitioned by ``status``: ``paid`` is the main output and ``timed_out`` the
    side output. An order's state is dropped when no create of it is waiting.
    """
    prepare(spark)
    out = ordered_fold(_order_events(spark, folder, delay, max_files), ["order_id"], _ORDER_COLS,
                       ["ts", "_r", "seq"], create_pay_step(within),
                       "order_id bigint, create_ts bigint, status string, pay_ts bigint")
    run_to_end(batch_tables(out, _write_by_status, output, checkpoint, once, tasks=STATE_TASKS))


def capped_clicks_stream(spark: SparkSession, folder: str, delay: int, max_files: int | None = None,
                         max_count: int = MAX_CLICKS) -> DataFrame:
    """Clicks numbered per (user, ad, UTC day) in event order, with the cap applied.

    Rows ``kind, user_id, ad_id, province, city, ts, seq``: ``click`` for the
    first ``max_count`` of a key and day, ``blacklist`` once, for the next one.
    """
    stream = with_event_time(read_log_stream(spark, folder, "ad_click_log", max_files), seconds_time(), delay)
    clicks = stream.select("user_id", "ad_id", "province", "city", "ts", "seq", EVENT_TIME, floor_div(F.col("ts"), DAY_SECONDS).alias("day"))
    return ordered_fold(clicks, ["user_id", "ad_id", "day"],
                        [("province", "string"), ("city", "string"), ("ts", "bigint"), ("seq", "bigint")],
                        ["ts", "seq"], click_cap_step(max_count),
                        "kind string, user_id bigint, ad_id bigint, province string, city string, "
                        "ts bigint, seq bigint")


def _warnings(capped: DataFrame) -> DataFrame:
    """The first click over the cap of each user, ad and UTC day."""
    day = F.date_from_unix_date(floor_div(F.col("ts"), DAY_SECONDS)).alias("day")
    return capped.where(F.col("kind") == "blacklist").select("user_id", "ad_id", day, "ts")


def ad_click_cap_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                        once: bool = True, max_files: int | None = None, max_count: int = MAX_CLICKS) -> dict[str, str]:
    """Passing clicks into ``<output>/clicks``, one warning per key and day into ``<output>/blacklist``.

    ``clicks`` keeps the log's columns; ``blacklist`` holds ``user_id, ad_id,
    day, ts`` of the first click over the cap.
    """
    prepare(spark)
    paths = {"clicks": os.path.join(output, "clicks"), "blacklist": os.path.join(output, "blacklist")}
    capped = capped_clicks_stream(spark, folder, delay, max_files, max_count)

    def write(batch: DataFrame, sub: str) -> None:
        batch = batch.persist()
        name = os.path.basename(sub)
        (batch.where(F.col("kind") == "click").drop("kind")
              .write.mode("overwrite").parquet(os.path.join(paths["clicks"], name)))
        _warnings(batch).write.mode("overwrite").parquet(os.path.join(paths["blacklist"], name))
        batch.unpersist()

    run_to_end(batch_tables(capped, write, output, checkpoint, once, tasks=STATE_TASKS))
    return paths


def slot_counts(spark: SparkSession, output: str) -> KeyedTable:
    """The keyed table of :func:`unique_visitor_bloom_stream`: ``window_end, views, uv``."""
    return KeyedTable(spark, os.path.join(output, "counts"), ["window_end"], {"views": F.max, "uv": F.max})


def unique_visitor_bloom_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                                once: bool = True, max_files: int | None = None, every: int = 100) -> None:
    """Hourly bitmap-slot visitors, kept current in a keyed table and stored after every ``every`` views of an hour.

    Views are kept under ``<checkpoint>/views``, with the micro-batch that brought them first, until the clock has
    passed their hour. Every micro-batch numbers the views of open hours in order of arrival, stores the count after
    each new view whose number is a multiple of ``every`` under ``<output>/updates`` (window_end, views, uv), and
    the hours' totals in the table that :func:`slot_counts` reads. Totals only grow, so a repeated batch adds nothing.
    """
    prepare(spark)
    table = slot_counts(spark, output)
    seen = KeyedTable(spark, os.path.join(checkpoint, "views"), ["ts", "seq", "user_id"], {"batch": F.min})
    views = filter_page_views(read_log_stream(spark, folder, "user_behavior", max_files)).select("ts", "seq", "user_id")

    def still_open(clock: int | None) -> Column:
        return F.lit(True) if clock is None else window_end_of("ts", HOUR) > clock

    def add(batch: DataFrame, batch_id: int) -> None:
        last = table.version()
        if batch_id <= last.batch:
            return
        if batch_id > seen.version().batch:
            note = moved_clock(seen, batch, delay)
            seen.merge(batch.withColumn("batch", F.lit(batch_id)), batch_id, note, still_open(note["before"]))
        current = seen.read().where(still_open(seen.version().note["before"]))
        updates = uv_every_n(current, HOUR, every, order=("batch", "seq")).withColumnRenamed("rows_seen", "views")
        if last.parts:
            stored = table.read().select("window_end", F.col("views").alias("_stored"))
            updates = updates.join(stored, "window_end", "left").where("_stored is null or views > _stored").drop("_stored")
        updates.write.mode("overwrite").parquet(os.path.join(output, "updates", f"batch={batch_id}"))
        totals = traffic_summary(current, HOUR).select("window_end", F.col("pv").alias("views"), F.col("uv_slots").alias("uv"))
        table.merge(totals, batch_id)

    run_to_end(each_batch(views, add, checkpoint, once))


def order_statuses(spark: SparkSession, output: str) -> KeyedTable:
    """The keyed table of :func:`order_status_stream`: ``order_id, status, create_ts, pay_ts``."""
    return KeyedTable(spark, output, ["order_id", "status"])


def order_status_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, delay: int = 0,
                        once: bool = True, max_files: int | None = None, within: int = PAY_WITHIN, horizon: int = DAY_SECONDS) -> None:
    """Every order's current payment status in the table that :func:`order_statuses` reads.

    ``timed_out`` is stored when the clock reaches the deadline; a pay within
    ``horizon`` s of the create turns it into ``paid_late``, removing the
    ``timed_out`` row. Applying a replayed batch again changes nothing.
    """
    prepare(spark)
    changes = ordered_fold(_order_events(spark, folder, delay, max_files), ["order_id"], _ORDER_COLS,
                           ["ts", "_r", "seq"], order_status_step(within, horizon),
                           "order_id bigint, status string, create_ts bigint, pay_ts bigint, op string")

    table = order_statuses(spark, output)
    run_to_end(each_batch(changes, table.merge, checkpoint, once, tasks=STATE_TASKS))
