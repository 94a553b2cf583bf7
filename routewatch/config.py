"""Settings of the monitor: thresholds, label maps, list sizes and tokens.

All values are plain defaults; pass another ``MonitorConfig`` to change them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Texts read as a missing value in raw fields (the default NA tokens of
# common CSV readers), compared exactly.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Sentinel written into missing dimension fields.
NOT_PROVIDED = "NON_RENSEIGNE"

# Columns every yearly file must provide (at least one member must carry each).
REQUIRED_COLUMNS: tuple[str, ...] = (
    "ANMOIS", "LSN_SEG", "LSN_1", "LSN_2", "LSN_2_CONT",
    "LSN_PAX", "LSN_PEQ", "LSN_DRT", "LSN_FRP",
)

# Raw text columns of the landing table, in table order.
RAW_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS + ("APT_ORIG", "APT_DEST", "source_file")

DIMENSION_COLUMNS: tuple[str, ...] = ("LSN_SEG", "LSN_1", "LSN_2", "LSN_2_CONT")
MEASURE_COLUMNS: tuple[str, ...] = ("LSN_PAX", "LSN_PEQ", "LSN_DRT", "LSN_FRP")

# Segment codes and origin zone codes and their readable labels.
SEGMENT_LABELS: dict[str, str] = {"INTL": "International", "NAT": "National"}
ORIGIN_ZONE_LABELS: dict[str, str] = {"MÉTROPOLE": "Metropole", "OUTRE-MER": "Outre-mer"}

# Alert reasons, in the order they are tested, and the reason of a quiet row.
REASON_FALL = "Baisse marquee vs N-1"
REASON_RISE = "Hausse marquee vs N-1"
REASON_BELOW = "Sous le rythme recent"
REASON_ABOVE = "Au-dessus du rythme recent"
REASON_NONE = "RAS"

LEVEL_WATCH = "watch"
LEVEL_NORMAL = "normal"

# Dashboard choice that stands for every segment.
ALL_SEGMENTS = "Tous"

# Monitor series key and the grouping key of the monitor (series + month + continent).
SERIES_KEYS: tuple[str, ...] = ("origin_zone", "destination", "segment_label")
ROUTE_MONTH_KEYS: tuple[str, ...] = (
    "date", "year", "month", "segment_label", "origin_zone", "destination", "destination_continent",
)
# Grain of a monitor row, used to break ties in every ordering.
ROUTE_GRAIN: tuple[str, ...] = ("segment_label", "origin_zone", "destination", "destination_continent")


@dataclass(frozen=True)
class MonitorConfig:
    """Parameters of the indicators and of the alert rule."""

    start_year: int = 2019            # first year of the route monitor
    lag_rows: int = 12                # rows back for "last year"
    rolling_rows: int = 3             # rows in the moving average, current row included
    min_passengers: float = 20000.0   # volume needed for a watch
    yoy_threshold: float = 25.0       # |year-over-year %| that triggers a watch
    gap_threshold: float = 20.0       # |gap to moving average %| that triggers a watch
    top_destinations: int = 15        # rows of the dashboard's busiest-route list
    top_alerts: int = 10              # rows of the static report's alert chart
    segment_labels: dict[str, str] = field(default_factory=lambda: dict(SEGMENT_LABELS))
    origin_zone_labels: dict[str, str] = field(default_factory=lambda: dict(ORIGIN_ZONE_LABELS))
    trend_segments: tuple[str, ...] = ("International", "National")


DEFAULT_CONFIG = MonitorConfig()
