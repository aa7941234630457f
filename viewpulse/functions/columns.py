"""Column expressions shared by the jobs.

All are built from Spark's own functions, so they compile into whole-stage
code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(salt: str, *keys, n=100) -> Column:
    """Stable bucket 1..n from a salted MD5 of the keys.

    The hashed text is ``salt|key1|key2...`` with keys in decimal; the first
    eight hex digits of the lowercase MD5, read as a number, are taken modulo
    ``n``. The bucket depends only on salt and keys, never on partitioning or
    run, which makes splits and holdouts repeatable. ``n`` may be a column.
    A null key gives a null bucket.
    """
    text = F.concat_ws("|", F.lit(salt), *[_col(k).cast("string") for k in keys])
    keyed = F.when(
        ~F.exists(F.array(*[_col(k).isNull() for k in keys]), lambda x: x), text)
    h = F.conv(F.substring(F.md5(keyed), 1, 8), 16, 10).cast("long")
    modulus = n if isinstance(n, Column) else F.lit(n)
    return (F.pmod(h, modulus) + 1).cast("int")


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First-match CASE: the value of the first rule whose condition holds."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default) if not isinstance(default, Column) else default)


def band(col, upper_bounds: Sequence, labels: Sequence[str]) -> Column:
    """Label a number by inclusive upper bounds.

    ``labels`` has one more entry than ``upper_bounds``: the last label is for
    values above every bound. Null stays null.
    """
    c = _col(col)
    rules = [(c <= b, lab) for b, lab in zip(upper_bounds, labels)]
    rules.append((c.isNotNull(), labels[len(upper_bounds)]))
    return classify(rules)


def label(prefix: str, col, width: int | None = None) -> Column:
    """``prefix`` followed by a number; with ``width``, its last ``width`` digits,
    zero-padded (so 7 gives 007 and 1234 gives 234)."""
    digits = _col(col).cast("string")
    if width:
        digits = F.expr(f"right(concat('{'0' * width}', {_sql_of(col)}), {width})")
    return F.concat(F.lit(prefix), digits)


def _sql_of(col) -> str:
    if isinstance(col, str):
        return f"cast(`{col}` as string)"
    raise TypeError("label() with width takes a column name")


def shift_time(col, unit: str, amount) -> Column:
    """Move a timestamp by a signed per-row amount of ``unit`` (DAY, MINUTE, SECOND...)."""
    amt = _col(amount) if isinstance(amount, (str, Column)) else F.lit(amount)
    return F.timestamp_add(unit, amt, _col(col))


def micros_of(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, with no
    time zone involved (so no daylight-saving gap can move it)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(col))


def truncate_seconds(col) -> Column:
    """Drop fractions of a second."""
    c = _col(col)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_of(c), F.lit(1_000_000)), c)


def to_seconds(col) -> Column:
    """Round a timestamp to the nearest whole second, exactly half a second up."""
    return truncate_seconds(F.timestamp_add("MICROSECOND", F.lit(500_000), _col(col)))


def week_start(col) -> Column:
    """The Monday on or before the calendar date of ``col``."""
    d = F.to_date(_col(col))
    return F.date_sub(d, F.pmod(F.dayofweek(d) - 2, F.lit(7)))


def percent_watched(watch_seconds: str, duration_minutes: str) -> Column:
    """``watch / (duration * 60) * 100`` rounded half up to two decimals, never capped.

    Computed with integer division, so no floating rounding can move a value
    across a rounding boundary. Null when duration is not positive.
    """
    w, d = f"CAST(`{watch_seconds}` AS BIGINT)", f"CAST(`{duration_minutes}` AS BIGINT)"
    cents = f"({w} * 20000 + {d} * 60) div ({d} * 120)"
    return F.expr(
        f"CASE WHEN {d} > 0 THEN CAST(CAST({cents} AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) END")


def watch_seconds(percent: str, duration_minutes: str) -> Column:
    """``percent / 100 * duration * 60`` in exact arithmetic, truncated toward
    zero to an integer. Null when duration is not positive."""
    cents = f"CAST(`{percent}` * 100 AS BIGINT)"
    d = f"CAST(`{duration_minutes}` AS BIGINT)"
    return F.expr(f"CASE WHEN {d} > 0 THEN CAST({cents} * {d} * 60 div 10000 AS INT) END")


def safe_ratio(num, den) -> Column:
    """num / den as double, null on a zero or null denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
