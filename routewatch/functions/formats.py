"""Display texts: thousands, signed percentages, annotations and directions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.functions._col import as_col


def format_thousands(c: Column | str) -> Column:
    """Truncate toward zero and group digits by three with ASCII spaces: ``13 478 650``."""
    whole = as_col(c).cast("long")
    return F.translate(F.format_number(whole, 0), ",", " ")


def signed_one_decimal(c: Column | str) -> Column:
    """``+76.0`` / ``-35.2``, correctly rounded from the double (ties to even).

    NULL prints ``+nan`` and infinities ``+inf`` / ``-inf``, as a
    ``%+.1f`` format would.
    """
    c = as_col(c)
    return (F.when(c.isNull() | F.isnan(c), F.lit("+nan"))
            .when(c == float("inf"), F.lit("+inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .otherwise(F.call_function("format_number", c, F.lit("+0.0;-0.0"))))


def alert_annotation(yoy_pct: Column | str, reason: Column | str) -> Column:
    """``+76.0% | Hausse marquee vs N-1``."""
    return F.concat(signed_one_decimal(yoy_pct), F.lit("% | "), as_col(reason))


def trend_direction(yoy_pct: Column | str) -> Column:
    """``down`` for a negative change (``-inf`` included), ``up`` otherwise (NULL included)."""
    return F.when(as_col(yoy_pct) < 0, F.lit("down")).otherwise(F.lit("up"))
