"""Exact arithmetic helpers.

Half-up rounding of a ratio is done on integers, so a value such as 0.125 rounds to 0.13 whatever
its binary floating-point neighbours are, and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and durations are stored with at most this many decimals.
VALUE_SCALE = 6


def _int_div(num: Column, den: Column) -> Column:
    """Floor of num / den for exact non-negative numbers, computed without rounding."""
    return (num - F.pmod(num, den)) / den


def round_half_up_ratio(num: Column, den: Column, places: int = 2, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` is an exact number with at most ``num_scale`` decimals (an integer when 0) and ``den``
    a non-negative integer count. The result is NULL when either is NULL or ``den`` is 0.
    """
    n = (num * F.lit(10**num_scale)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)") * F.lit(10**num_scale)
    twice = F.lit(2 * 10**places)
    q = _int_div(F.abs(n) * twice + d, d * F.lit(2))
    rounded = F.signum(n) * q / F.lit(10**places)
    return F.when(d > 0, rounded.cast("double"))


def exact(value: Column, scale: int = VALUE_SCALE) -> Column:
    """A stored double as an exact decimal with ``scale`` places, for sums that must not drift.

    A value that has no such form (NaN, an infinity, or one with more decimals) fails the job with
    an error that names it; it is never dropped or shortened.
    """
    held = value.try_cast(f"decimal(38,{scale})")
    same = held.cast("double") == value.cast("double")
    message = F.concat(F.lit(f"no exact value with {scale} decimals for "), value.cast("string"))
    return F.when(value.isNull() | F.coalesce(same, F.lit(False)), held).otherwise(F.raise_error(message).cast(f"decimal(38,{scale})"))


def round_half_up_mean(total: Column, count: Column, places: int = 2, scale: int = VALUE_SCALE) -> Column:
    """Mean ``total / count`` rounded half up, where ``total`` is a sum of ``exact`` values."""
    return round_half_up_ratio(total, count, places, num_scale=scale)


def percent_half_up(part: Column, whole: Column, places: int = 2, scale: int = 0) -> Column:
    """``part / whole * 100`` rounded half up; NULL when ``whole`` is 0 or either is NULL."""
    n = (part * F.lit(10**scale)).cast("decimal(38,0)") * F.lit(100)
    d = (whole * F.lit(10**scale)).cast("decimal(38,0)")
    twice = F.lit(2 * 10**places)
    q = _int_div(F.abs(n) * twice + F.abs(d), F.abs(d) * F.lit(2))
    rounded = F.signum(n) * F.signum(d) * q / F.lit(10**places)
    return F.when(d != 0, rounded.cast("double"))
