"""Declared schemas of the published tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _F, _L = T.StringType(), T.DateType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRAFFIC_MASTER = _struct(
    ("ANMOIS", _S), ("LSN_SEG", _S), ("LSN_1", _S), ("LSN_2", _S), ("LSN_2_CONT", _S),
    ("LSN_PAX", _F), ("LSN_PEQ", _F), ("LSN_DRT", _F), ("LSN_FRP", _F), ("APT_ORIG", _S), ("APT_DEST", _S),
    ("source_file", _S), ("date", _D), ("year", _I), ("month", _I), ("route_label", _S), ("segment_label", _S),
    ("origin_zone", _S), ("destination", _S), ("destination_continent", _S), ("passengers", _F),
    ("commercial_units", _F), ("direct_flights", _F),
)

MONTHLY_INDICATORS = _struct(
    ("date", _D), ("year", _I), ("month", _I), ("segment_label", _S), ("passengers", _F),
    ("commercial_units", _F), ("direct_flights", _F), ("destinations", _L),
    ("passengers_yoy_pct", _F), ("direct_flights_yoy_pct", _F),
)

DESTINATION_MONITOR = _struct(
    ("date", _D), ("year", _I), ("month", _I), ("segment_label", _S), ("origin_zone", _S), ("destination", _S),
    ("destination_continent", _S), ("passengers", _F), ("direct_flights", _F), ("passengers_last_year", _F),
    ("direct_flights_last_year", _F), ("passengers_yoy_pct", _F), ("direct_flights_yoy_pct", _F),
    ("rolling_3m_passengers", _F), ("rolling_gap_pct", _F), ("alert_level", _S), ("alert_reason", _S),
)

LATEST_ALERTS = DESTINATION_MONITOR

EXECUTIVE_SUMMARY = T.StructType(MONTHLY_INDICATORS.fields + _struct(
    ("source_label", _S), ("source_updated_at", _S), ("source_url", _S), ("latest_data_month", _S),
    ("covered_years", _S)).fields)

PUBLISHED = {
    "traffic_master": TRAFFIC_MASTER,
    "monthly_indicators": MONTHLY_INDICATORS,
    "destination_monitor": DESTINATION_MONITOR,
    "latest_alerts": LATEST_ALERTS,
    "executive_summary": EXECUTIVE_SUMMARY,
}
