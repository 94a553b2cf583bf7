"""Percent changes with explicit zero-base results, rounding and magnitudes.

Spark's ``/`` raises on a zero divisor under ANSI mode and ``try_divide``
returns NULL, which would hide a route that went from nothing to something.
A zero base therefore gives a signed infinity, or NULL when the numerator is
zero too; no function here ever returns NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.functions._col import as_col

def _over_zero_base(numerator: Column) -> Column:
    return (F.when(numerator > 0, F.lit(float("inf"))).when(numerator < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def percent_deviation(value: Column | str, base: Column | str) -> Column:
    """``(value - base) / base * 100`` unrounded; NULL base gives NULL."""
    value, base = as_col(value), as_col(base)
    diff = value - base
    return (F.when(base.isNull() | value.isNull(), F.lit(None).cast("double"))
            .when(base == 0, _over_zero_base(diff))
            .otherwise(diff / base * 100.0))


def ratio_change_percent(value: Column | str, base: Column | str) -> Column:
    """``(value / base - 1) * 100`` unrounded; a zero base is signed by ``value``."""
    value, base = as_col(value), as_col(base)
    return (F.when(base.isNull() | value.isNull(), F.lit(None).cast("double"))
            .when(base == 0, _over_zero_base(value))
            .otherwise((value / base - 1.0) * 100.0))


def round_percent(c: Column | str) -> Column:
    """Round to two decimals by scaling: ``rint(x * 100) / 100`` (ties to even).

    ``round`` rounds half up and ``bround`` rounds the decimal value, so
    both differ from scaling on values such as 0.125 or 1.015.  Infinities
    and NULL pass through.
    """
    c = as_col(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.rint(c * 100.0) / 100.0)


def abs_or_zero(c: Column | str) -> Column:
    """Magnitude, with NULL counted as 0."""
    return F.coalesce(F.abs(as_col(c)), F.lit(0.0))
