"""Readable labels derived from raw codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.config import ORIGIN_ZONE_LABELS, SEGMENT_LABELS
from routewatch.functions._col import as_col


def _recode(c: Column, mapping: dict[str, str]) -> Column:
    """Whole-value, case-sensitive lookup; values not in the map pass unchanged."""
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label)))
    return c if out is None else out.otherwise(c)


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """``origin -> destination`` from the texts as given."""
    return F.concat(as_col(origin), F.lit(" -> "), as_col(destination))


def segment_label(c: Column | str, mapping: dict[str, str] = SEGMENT_LABELS) -> Column:
    """``INTL`` to International, ``NAT`` to National, other codes unchanged."""
    return _recode(as_col(c), mapping)


def origin_zone(c: Column | str, mapping: dict[str, str] = ORIGIN_ZONE_LABELS) -> Column:
    """``MÉTROPOLE`` to Metropole, ``OUTRE-MER`` to Outre-mer, other texts unchanged."""
    return _recode(as_col(c), mapping)
