"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bitmap used by the one-hash visitor filter: 2^27 slots and multiplier 59.
SLOT_BITS = 134217728
SLOT_SEED = 59
# Digits of the largest BIGINT, 9223372036854775807.
_MAX_DIGITS = 19


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, d: int) -> Column:
    """Floor division of an integer column by a positive constant, exactly."""
    c = col_of(c)
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d))


def slot_of(user_id: str | Column, bits: int = SLOT_BITS, seed: int = SLOT_SEED) -> Column:
    """Slot of a user with an integer id in the one-hash bitmap; for text ids use :func:`slot_of_fold`.

    ``h`` starts at 0 and becomes ``h * seed + code`` for each character of the
    decimal user id, taken modulo ``bits``. That is a sum over the digits, each
    times a power of ``seed``, plus what the codes of ``0`` and ``-`` add for a text
    of that length. Computed so, it is short enough for the JVM to compile.
    """
    number = col_of(user_id).cast("long")
    power = [pow(seed, k, bits) for k in range(_MAX_DIGITS + 1)]
    digits = F.lit(0).cast("long")
    for k in range(_MAX_DIGITS):
        digits = digits + F.call_function("div", number, F.lit(10 ** k).cast("long")) % 10 * F.lit(power[k]).cast("long")
    zeros = [ord("0") * sum(power[:k]) for k in range(_MAX_DIGITS + 1)]
    minus = [0, *[zeros[k] + ord("-") * power[k] for k in range(_MAX_DIGITS + 1)]]
    length = F.length(number.cast("string"))
    negative = F.get(F.lit(minus).cast("array<long>"), length) - digits
    return F.pmod(F.when(number < 0, negative).otherwise(F.get(F.lit(zeros).cast("array<long>"), length) + digits), F.lit(bits))


def slot_of_fold(user_id: str | Column, bits: int = SLOT_BITS, seed: int = SLOT_SEED) -> Column:
    """The same slot for ids of any length and kind, folded over all characters of their text."""
    chars = F.split(col_of(user_id).cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch).cast("long"), F.lit(bits)),
    )


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, CR, tabs)."""
    return F.regexp_replace(col_of(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def day_of(ts_seconds: str | Column, zone: str = "UTC") -> Column:
    """Calendar day (DATE) of epoch seconds in ``zone``, independent of the session zone."""
    ts = col_of(ts_seconds)
    if zone == "UTC":
        return F.date_from_unix_date(floor_div(ts, 86400).cast("int"))
    local = F.from_utc_timestamp(F.timestamp_seconds(ts), zone)
    return F.to_date(local)
