"""Parsing raw log lines into typed tables.

Every parser is a set of column expressions over one text column, so parsing
runs inside generated code and scales with the scan. Lines that do not parse
follow an error policy:

* ``"fail"``: the job stops at the first bad line (``raise_error``);
* ``"drop"``: bad lines are skipped;
* ``"keep"``: bad lines go to a quarantine DataFrame with their raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import strip_control
from eventlens.operators.events import dedupe

ON_ERROR = ("fail", "drop", "keep")

# Epoch seconds that a TIMESTAMP can hold: 64-bit microseconds.
_MAX_EPOCH = (2 ** 63 - 1) // 10 ** 6
_MIN_EPOCH = -_MAX_EPOCH
_INT_PATTERN = r"^-?[0-9]+$"
_ACCESS_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

# Text of each field kind that is valid whatever its digits are: too short to leave the kind's range.
_PLAIN_FIELDS = {"long": "-?[0-9]{1,18}", "int_or_null": "(?:-?[0-9]{1,9})?", "text": "[^SEP]*", "text_or_null": "[^SEP]*",
                 "epoch_ts": "-?[0-9]{1,12}"}
_PLAIN_SEPARATORS = (",", ";", ":", "\t")


@dataclass(frozen=True)
class Field:
    """One comma-separated field: its output name and how it is read.

    ``kind`` is ``long`` (64-bit integer, required), ``int_or_null`` (32-bit
    integer, empty gives null), ``text`` (as is, empty stays ''), ``text_or_null``
    (as is, empty gives null) or ``epoch_ts`` (64-bit epoch seconds to TIMESTAMP).
    """

    name: str
    kind: str


BEHAVIOR_FIELDS = (Field("user_id", "long"), Field("item_id", "long"), Field("category_id", "int_or_null"),
                   Field("behavior", "text"), Field("ts", "epoch_ts"))
AD_CLICK_FIELDS = (Field("user_id", "long"), Field("ad_id", "long"), Field("province", "text_or_null"),
                   Field("city", "text_or_null"), Field("ts", "epoch_ts"))
LOGIN_FIELDS = (Field("user_id", "long"), Field("ip", "text_or_null"), Field("status", "text"),
                Field("ts", "epoch_ts"))
ORDER_FIELDS = (Field("order_id", "long"), Field("event_type", "text"), Field("tx_id", "text_or_null"),
                Field("ts", "epoch_ts"))
RECEIPT_FIELDS = (Field("tx_id", "text"), Field("pay_channel", "text_or_null"), Field("ts", "epoch_ts"))


def _is_integer(text: Column, lo: int, hi: int) -> Column:
    value = text.try_cast("long")
    return text.rlike(_INT_PATTERN) & value.isNotNull() & value.between(lo, hi)


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(valid, value) for one field's text."""
    if kind == "long":
        return _is_integer(text, -(2 ** 63), 2 ** 63 - 1), text.try_cast("long")
    if kind == "int_or_null":
        ok = (text == F.lit("")) | _is_integer(text, -(2 ** 31), 2 ** 31 - 1)
        return ok, F.when(text == F.lit(""), F.lit(None).cast("int")).otherwise(text.try_cast("int"))
    if kind == "text":
        return F.lit(True), text
    if kind == "text_or_null":
        return F.lit(True), F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)
    if kind == "epoch_ts":
        ok = _is_integer(text, _MIN_EPOCH, _MAX_EPOCH)
        return ok, F.timestamp_seconds(F.when(ok, text.try_cast("long")))
    raise ValueError(f"unknown field kind {kind!r}")


def _is_plain(line: Column, fields: tuple[Field, ...], sep: str) -> Column:
    """Whether one look at the whole line shows that it parses; other lines may parse too."""
    if sep not in _PLAIN_SEPARATORS:
        return F.lit(False)
    pattern = sep.join(_PLAIN_FIELDS[f.kind].replace("SEP", sep) for f in fields)
    return F.coalesce(line.rlike(rf"^{pattern}\z"), F.lit(False))


def apply_policy(rows: DataFrame, ok_col: str, good_cols: list[Column], bad_cols: list[Column],
                 on_error: str, what: str) -> tuple[DataFrame, DataFrame | None]:
    """Split parsed rows into good rows and a quarantine by the error policy."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "fail":
        guarded = rows.withColumn(
            ok_col, F.when(F.col(ok_col), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(bad_cols[-1], F.lit(""))))))
        return guarded.where(F.col(ok_col)).select(*good_cols), None
    good = rows.where(F.col(ok_col)).select(*good_cols)
    if on_error == "drop":
        return good, None
    return good, rows.where(~F.col(ok_col)).select(*bad_cols)


def parse_delimited(lines: DataFrame, fields: tuple[Field, ...], line_col: str = "value",
                    on_error: str = "fail", sep: str = ",",
                    what: str = "line") -> tuple[DataFrame, DataFrame | None]:
    """Parse separated lines into typed columns.

    A line parses when it has exactly ``len(fields)`` fields and each field is
    valid for its kind. Returns ``(typed rows, quarantine)``; the quarantine has
    the raw ``line`` and is ``None`` unless ``on_error == "keep"``.

    Checking field by field splits the line anew for each check, so only lines
    that are not plainly valid are checked that way.
    """
    parts = F.split(F.col(line_col), sep, -1)
    cols = [F.get(parts, i) for i in range(len(fields))]
    ok = F.size(parts) == F.lit(len(fields))
    values = []
    for f, text in zip(fields, cols):
        valid, value = _typed(text, f.kind)
        ok = ok & F.coalesce(valid, F.lit(False))
        values.append(value.alias(f.name))
    passthrough = [c for c in lines.columns if c != line_col]
    ok = _is_plain(F.col(line_col), fields, sep) | ok
    rows = lines.select(*passthrough, F.col(line_col), ok.alias("_ok"), *values)
    good_cols = [F.col(c) for c in passthrough] + [F.col(f.name) for f in fields]
    bad_cols = [F.col(c) for c in passthrough] + [F.col(line_col).alias("line")]
    return apply_policy(rows, "_ok", good_cols, bad_cols, on_error, what)


def access_log_columns(line: Column, zone: str = "UTC") -> tuple[Column, list[Column]]:
    """(parses, [client_id, user_id, method, url, ts]) for one raw access-log line.

    The line is split at every single space (a doubled space gives an empty
    token). It parses when it has at least 7 tokens and token 3, stripped, is a
    ``dd/MM/yyyy:HH:mm:ss`` time; that time is read in ``zone``. Tokens 0, 1, 5
    and 6 are stripped of leading and trailing characters up to U+0020.
    """
    tokens = F.split(line, " ", -1)
    enough = F.size(tokens) >= F.lit(7)
    raw_time = strip_control(F.get(tokens, 3))
    parsed = F.try_to_timestamp(raw_time, F.lit(ACCESS_TIME_FORMAT))
    if zone != "UTC":
        parsed = F.to_utc_timestamp(parsed, zone)
    ok = enough & F.coalesce(raw_time.rlike(_ACCESS_TIME_PATTERN), F.lit(False)) & parsed.isNotNull()
    ok = F.coalesce(ok, F.lit(False))

    def tok(i: int) -> Column:
        return F.when(ok, strip_control(F.get(tokens, i)))

    return ok, [tok(0).alias("client_id"), tok(1).alias("user_id"), tok(5).alias("method"),
                tok(6).alias("url"), F.when(ok, parsed).alias("ts")]


def parse_access_lines(access_lines: DataFrame, zone: str = "UTC", on_error: str = "keep",
                       line_col: str = "line", distinct: bool = True,
                       keep: tuple[str, ...] = ("seq", "client_id", "user_id", "method", "url", "ts"),
                       ) -> tuple[DataFrame, DataFrame | None]:
    """Typed requests (``keep`` columns) and the quarantine (seq, line).

    With ``distinct``, copies of a delivered line (equal ``seq``) give one
    result. Copies are removed after parsing and projection, so the shuffle
    carries only the kept columns.
    """
    ok, cols = access_log_columns(F.col(line_col), zone)
    rows = access_lines.select("seq", F.col(line_col), ok.alias("_ok"), *cols)
    good_cols = [F.col(c) for c in keep]
    bad = [F.col("seq"), F.col(line_col).alias("line")]
    good, rejects = apply_policy(rows, "_ok", good_cols, bad, on_error, "access-log line")
    if distinct:
        good = dedupe(good)
        rejects = None if rejects is None else dedupe(rejects)
    return good, rejects


def encode_behavior(behavior: DataFrame) -> DataFrame:
    """One comma-separated text record per behavior row: ``value``.

    ``user_id,item_id,category_id,behavior,ts`` with integers in plain decimal,
    a null category as an empty field and behavior exactly as stored.
    """
    def txt(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    value = F.concat_ws(",", txt("user_id"), txt("item_id"), txt("category_id"), txt("behavior"), txt("ts"))
    return behavior.select(value.alias("value"))


def decode_behavior_records(records: DataFrame, on_error: str = "keep") -> tuple[DataFrame, DataFrame | None]:
    """Typed behavior rows from topic records (binary or string ``value``) and a quarantine.

    The quarantine keeps the raw text under ``line``. Works on a batch or a
    streaming DataFrame read from a topic.
    """
    text = records.select(F.col("value").cast("string").alias("value"))
    return parse_delimited(text, BEHAVIOR_FIELDS, "value", on_error, what="behavior record")
