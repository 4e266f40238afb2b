"""Numeric column helpers that handle non-finite values and floating-point edge cases."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are ties, so floating-point error does not affect rankings.
TIE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and both infinities. Spark sorts NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, TIE_DECIMALS)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def percent(part: Column, total: Column | int) -> Column:
    """Compute a percentage, rounded half to even at two decimals.

    Scaling before the division keeps exact halves free of floating-point error.
    """
    return F.rint(F.try_divide(part * 10_000.0, F.lit(total))) / 100
