"""Exact percentages and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.parse import col_of


def percent_2dp(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * n / d`` rounded exactly to two decimals, halves away from zero.

    Computed in integer arithmetic as ``sign(n) * floor((20000|n| + d) / 2d) / 100``
    so no binary rounding error can move a value across a half.  NULL when
    the denominator is NULL or not positive.
    """
    n = col_of(numerator).cast("bigint")
    d = col_of(denominator).cast("bigint")
    twice = F.nullif(F.greatest(d, F.lit(0)) * 2, F.lit(0))
    hundredths = F.call_function("div", F.abs(n) * 20000 + d, twice)
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return F.when(d > 0, signed.cast("double") / F.lit(100.0))


def percent_2dp_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """As :func:`percent_2dp`, but 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(percent_2dp(numerator, denominator), F.lit(0.0))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``n / d`` as DOUBLE, NULL when the denominator is 0 or NULL."""
    d = col_of(denominator)
    return F.when(d != 0, col_of(numerator).cast("double") / d.cast("double"))
