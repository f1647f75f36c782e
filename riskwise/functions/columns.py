"""Column builders shared by the operators.

Each helper returns a ``Column`` made of Spark built-ins so that it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ts", "day", "as_col", "ratio", "pct", "round_half_up", "flag", "int_flag",
    "normal_cdf", "normal_tail", "hours_between", "days_between", "sunday_week", "monday_weekday",
    "code_points", "shannon_entropy", "count_where", "sum_where", "not_true", "is_true",
]


def as_col(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def ts(value) -> Column:
    """A zone-less timestamp literal from a string or datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def day(value) -> Column:
    """A date literal from a string or date."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def pct(num, den) -> Column:
    """100 x num / den, NULL on a zero denominator."""
    return F.lit(100.0) * ratio(num, den)


def round_half_up(col, digits: int) -> Column:
    """Round half away from zero on the shortest decimal form of the value."""
    return F.round(as_col(col).cast("double"), digits)


def is_true(col) -> Column:
    """True only when the column is true (NULL -> false)."""
    return F.coalesce(as_col(col), F.lit(False))


def not_true(col) -> Column:
    return ~is_true(col)


def flag(cond: Column) -> Column:
    """Boolean condition with NULL treated as false."""
    return F.coalesce(cond, F.lit(False))


def int_flag(cond: Column) -> Column:
    """0/1 integer of a condition, NULL treated as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true (bigint)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(cond: Column, value) -> Column:
    return F.sum(F.when(cond, as_col(value)))


def hours_between(start, end) -> Column:
    """Whole hours elapsed from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", as_col(start), as_col(end))


def days_between(start, end) -> Column:
    """Calendar days from date(start) to date(end)."""
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start)))


def sunday_week(col) -> Column:
    """Sunday-based week of the year, 0-53: floor((doy + 7 - dow) / 7), dow 1 = Sunday."""
    c = as_col(col)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def monday_weekday(col) -> Column:
    """Weekday 0 = Monday ... 6 = Sunday."""
    return F.weekday(as_col(col))


def normal_tail(col) -> Column:
    """Upper tail 1 - Phi(x) of the standard normal distribution for x >= 0.

    Below 3 by the power series of Phi around 0, beyond by the continued
    fraction of the tail, so small tails keep their relative precision.
    """
    x = as_col(col).cast("double")
    density = F.exp(-x * x / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
    # loops over short sequences, as nested steps would make an expression of thousands of terms
    series = F.aggregate(F.sequence(F.lit(60), F.lit(1)), F.lit(1.0), lambda s, k: F.lit(1.0) + s * x * x / (2.0 * k + 1.0))
    fraction = F.aggregate(F.sequence(F.lit(80), F.lit(1)), x, lambda f, k: x + k / f)
    return F.when(x < 3, F.lit(0.5) - density * x * series).otherwise(density / fraction)


def normal_cdf(col) -> Column:
    """Standard normal distribution function Phi(x) as a column expression."""
    x = as_col(col).cast("double")
    return F.when(x >= 0, F.lit(1.0) - normal_tail(F.abs(x))).otherwise(normal_tail(F.abs(x)))


def code_points(col) -> Column:
    """Array of the code points (as one-character strings) of a string."""
    return F.regexp_extract_all(as_col(col), F.lit("(?s)."), 0)


def shannon_entropy(col) -> Column:
    """Shannon entropy in bits of the code-point frequencies; 0 for ''.

    The code points are sorted, so equal characters form runs; one pass over
    the sorted array adds ``-p log2 p`` for each run as it ends.
    """
    chars = F.array_sort(code_points(col))
    n = F.size(chars).cast("double")

    def term(k):
        p = k.cast("double") / n
        return -p * F.log2(p)

    def step(state, ch):
        same = ch == state["prev"]
        ended = state["prev"].isNotNull() & ~same
        return F.struct(ch.alias("prev"),
                        F.when(same, state["run"] + 1).otherwise(F.lit(1)).alias("run"),
                        F.when(ended, state["acc"] + term(state["run"])).otherwise(state["acc"]).alias("acc"))

    start = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"), F.lit(0.0).alias("acc"))
    total = F.aggregate(chars, start, step, lambda st: st["acc"] + F.when(st["run"] > 0, term(st["run"]))
                        .otherwise(F.lit(0.0)))
    return F.when(F.size(chars) > 0, total).otherwise(F.lit(0.0))
