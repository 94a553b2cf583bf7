"""Period texts (``YYYYMM``) and month labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.functions._col import as_col

_PERIOD = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"


def parse_period(c: Column | str) -> Column:
    """First day of the month of a ``YYYYMM`` text; anything else fails the query."""
    c = as_col(c)
    first_day = F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"), F.lit(1))
    bad = F.raise_error(F.concat(F.lit("invalid period (expected YYYYMM): "), F.coalesce(c, F.lit("NULL"))))
    return F.when(c.rlike(_PERIOD), first_day).otherwise(bad.cast("date"))


def format_month(c: Column | str) -> Column:
    """A date as ``YYYY-MM`` text."""
    return F.date_format(as_col(c), "yyyy-MM")
