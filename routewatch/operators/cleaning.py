"""Cleaning of raw route records into the analytic fact table.

All steps are narrow projections and filters: no shuffle, fully pipelined
with the Parquet scan.  Filling happens before filtering, so a missing
origin or destination survives under the sentinel while a missing segment
drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions import (
    fill_missing, null_if_missing, origin_zone, parse_french_number, parse_period,
    route_label, segment_label, title_case,
)

MASTER_DERIVED = (
    "date", "year", "month", "route_label", "segment_label", "origin_zone", "destination",
    "destination_continent", "passengers", "commercial_units", "direct_flights",
)


def require_columns(df: DataFrame, required: tuple[str, ...] = C.REQUIRED_COLUMNS) -> None:
    """Fail before any row is read when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"route records lack required columns: {', '.join(missing)}")


def fill_dimensions(raw: DataFrame) -> DataFrame:
    """Missing segment, origin, destination and continent become ``NON_RENSEIGNE``."""
    return raw.withColumns({c: fill_missing(c) for c in C.DIMENSION_COLUMNS})


def is_total_or_unlabelled(seg: Column, origin: Column, dest: Column) -> Column:
    """True for rows without a segment and for the source's own total rows.

    ``startswith`` is used because ``_`` is a wildcard in ``LIKE``.
    """
    return (seg == C.NOT_PROVIDED) | origin.startswith("_") | dest.startswith("_")


def drop_total_rows(filled: DataFrame) -> DataFrame:
    """Keep direct route records only (input must already be filled)."""
    return filled.where(~is_total_or_unlabelled(F.col("LSN_SEG"), F.col("LSN_1"), F.col("LSN_2")))


def measure_values(df: DataFrame) -> dict[str, Column]:
    """The three labelled measures, unreadable or missing counted as 0."""
    return {
        "passengers": F.coalesce(parse_french_number("LSN_PAX"), F.lit(0.0)),
        "commercial_units": F.coalesce(parse_french_number("LSN_PEQ"), F.lit(0.0)),
        "direct_flights": F.coalesce(parse_french_number("LSN_DRT"), F.lit(0.0)),
    }


def fill_measures(raw: DataFrame) -> DataFrame:
    """Raw measure texts beside their numeric values, never NULL."""
    return raw.select("ANMOIS", "LSN_PAX", "LSN_PEQ", "LSN_DRT", *[v.alias(k) for k, v in measure_values(raw).items()])


def traffic_master(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean raw records: fill, drop totals, parse measures and periods, add labels.

    One row per kept record (repeats stay).  Columns other than the four
    dimensions and four measures pass through unchanged, in their order,
    followed by the derived columns.  A kept row with a period that is not a
    real ``YYYYMM`` month fails the query.
    """
    require_columns(raw)
    kept = drop_total_rows(fill_dimensions(raw))
    parsed = kept.withColumns({c: parse_french_number(c) for c in C.MEASURE_COLUMNS})
    date = parse_period("ANMOIS")
    derived = {
        "date": date,
        "route_label": route_label("LSN_1", "LSN_2"),
        "segment_label": segment_label("LSN_SEG", cfg.segment_labels),
        "origin_zone": origin_zone("LSN_1", cfg.origin_zone_labels),
        "destination": title_case("LSN_2"),
        "destination_continent": title_case("LSN_2_CONT"),
        "passengers": F.coalesce(F.col("LSN_PAX"), F.lit(0.0)),
        "commercial_units": F.coalesce(F.col("LSN_PEQ"), F.lit(0.0)),
        "direct_flights": F.coalesce(F.col("LSN_DRT"), F.lit(0.0)),
    }
    with_date = parsed.withColumns(derived)
    with_parts = with_date.withColumns({"year": F.year("date"), "month": F.month("date")})
    passthrough = [c for c in raw.columns if c not in MASTER_DERIVED]
    return with_parts.select(*passthrough, *MASTER_DERIVED)


ROUTE_MONTH_DIMENSIONS = ("date", "year", "month", "segment_label", "origin_zone", "destination", "destination_continent")


def route_months(master: DataFrame) -> DataFrame:
    """Measure sums and ``records`` per route and month.

    The monthly table, the monitor and the run figures follow from these rows
    as they do from the master.
    """
    return master.groupBy(*ROUTE_MONTH_DIMENSIONS).agg(
        *[F.sum(m).alias(m) for m in ("passengers", "commercial_units", "direct_flights")], F.count(F.lit(1)).alias("records"))


QUARANTINE_MISSING_SEGMENT = "missing_segment"
QUARANTINE_TOTAL_ROW = "total_row"
QUARANTINE_UNREADABLE = "unreadable_measure"


def record_quarantine(raw: DataFrame) -> DataFrame:
    """Raw records the cleaning drops, or whose measure text is unreadable, with the first reason."""
    missing = fill_missing("LSN_SEG") == C.NOT_PROVIDED
    total = fill_missing("LSN_1").startswith("_") | fill_missing("LSN_2").startswith("_")
    dropped = missing | total
    for c in C.MEASURE_COLUMNS:
        dropped |= null_if_missing(c).isNotNull() & parse_french_number(c).isNull()
    # Only the filter parses numbers: of the rows it keeps, those without another reason are unreadable.
    reason = (F.when(missing, F.lit(QUARANTINE_MISSING_SEGMENT)).when(total, F.lit(QUARANTINE_TOTAL_ROW))
              .otherwise(F.lit(QUARANTINE_UNREADABLE)))
    return raw.where(dropped).withColumn("reason", reason)
