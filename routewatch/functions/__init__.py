"""Column expressions: parsing, labels, percentages, alert rules and formats.

Every function takes and returns ``pyspark.sql.Column`` values built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from routewatch.functions.text import null_if_missing, fill_missing, title_case
from routewatch.functions.numbers import parse_french_number
from routewatch.functions.periods import parse_period, format_month
from routewatch.functions.labels import route_label, segment_label, origin_zone
from routewatch.functions.percent import (
    percent_deviation, ratio_change_percent, round_percent, abs_or_zero,
)
from routewatch.functions.alerts import alert_level, alert_reason
from routewatch.functions.formats import format_thousands, signed_one_decimal, alert_annotation, trend_direction

__all__ = [
    "null_if_missing", "fill_missing",
    "format_month", "percent_deviation",
    "ratio_change_percent", "round_percent", "abs_or_zero", "alert_level", "alert_reason",
    "format_thousands", "signed_one_decimal", "alert_annotation", "trend_direction",
]
