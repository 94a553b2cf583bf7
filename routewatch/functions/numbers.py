"""Measure texts written with thin-space thousands and a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.functions._col import as_col

# One pass of translate: the decimal comma becomes a point, and the narrow
# no-break space (U+202F) and the ASCII space (the only separators removed) go.
_FROM = ",\u202f "
_TO = "."
# Plain decimal syntax after cleaning: sign, digits with at most one point, exponent.
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_french_number(c: Column | str) -> Column:
    """Parse ``12 345`` or ``13 100,5`` to a double; anything unreadable is NULL.

    Only U+202F and ASCII spaces are dropped and ``,`` becomes ``.``.  The
    result must then be plain decimal syntax, which keeps out forms Spark's
    cast would accept (``1d``, ``0x1p3``, ``nan``, ``inf``) and junk such as
    ``1.234,5`` or a U+00A0 separator.  A number too large for a double is
    NULL too, so every parsed measure is finite.
    """
    cleaned = F.translate(as_col(c), _FROM, _TO)
    value = cleaned.cast("double")
    return F.when(cleaned.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
