"""The alert rule: a volume-gated level and an independent reason."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions._col import as_col
from routewatch.functions.percent import abs_or_zero


def alert_level(passengers: Column | str, yoy_pct: Column | str, gap_pct: Column | str,
                cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """``watch`` when volume reaches the floor and either change reaches its bound."""
    moved = (abs_or_zero(yoy_pct) >= cfg.yoy_threshold) | (abs_or_zero(gap_pct) >= cfg.gap_threshold)
    return (F.when((as_col(passengers) >= cfg.min_passengers) & moved, F.lit(C.LEVEL_WATCH))
            .otherwise(F.lit(C.LEVEL_NORMAL)))


def alert_reason(yoy_pct: Column | str, gap_pct: Column | str,
                 cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """First matching reason, volume ignored; NULL changes count as 0."""
    y = F.coalesce(as_col(yoy_pct), F.lit(0.0))
    g = F.coalesce(as_col(gap_pct), F.lit(0.0))
    return (F.when(y <= -cfg.yoy_threshold, F.lit(C.REASON_FALL))
            .when(y >= cfg.yoy_threshold, F.lit(C.REASON_RISE))
            .when(g <= -cfg.gap_threshold, F.lit(C.REASON_BELOW))
            .when(g >= cfg.gap_threshold, F.lit(C.REASON_ABOVE))
            .otherwise(F.lit(C.REASON_NONE)))
