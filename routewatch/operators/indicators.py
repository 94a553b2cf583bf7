"""Monthly indicators per segment: totals, distinct destinations and YoY change.

Records are first reduced to one row per (month, segment, destination) with
map-side partial aggregation, so the shuffle carries route-month partial
sums rather than records, and hot destinations collapse before the
exchange.  The year-over-year window then runs on one row per month and
segment, which is tiny whatever the record volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions import ratio_change_percent, round_percent

MONTH_KEYS = ("date", "year", "month", "segment_label")
MEASURES = ("passengers", "commercial_units", "direct_flights")


def monthly_sums(master: DataFrame) -> DataFrame:
    """Sum the three measures by month and segment."""
    return master.groupBy(*MONTH_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def monthly_distinct_destinations(master: DataFrame) -> DataFrame:
    """Exact distinct title-cased destinations per month and segment."""
    per_dest = master.select("date", "segment_label", "destination").distinct()
    return per_dest.groupBy("date", "segment_label").agg(F.count(F.lit(1)).alias("destinations"))


def approx_monthly_destinations(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destinations per month and segment (never below 1)."""
    est = F.approx_count_distinct("destination", rsd=rsd)
    return master.groupBy("date", "segment_label").agg(F.greatest(est, F.lit(1)).cast("long").alias("destinations"))


def _segment_window(cfg: MonitorConfig):
    return Window.partitionBy("segment_label").orderBy("date")


def with_segment_yoy(monthly: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add rounded YoY percentages against the row ``lag_rows`` earlier in the segment."""
    w = _segment_window(cfg)
    return monthly.withColumns({
        f"{m}_yoy_pct": round_percent(ratio_change_percent(F.col(m), F.lag(m, cfg.lag_rows).over(w)))
        for m in ("passengers", "direct_flights")
    })


def segment_yoy(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-over-year change per segment from the monthly sums."""
    return with_segment_yoy(sums, cfg).select("date", "segment_label", "passengers_yoy_pct", "direct_flights_yoy_pct")


def round_percent_table(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly passenger YoY before and after two-decimal rounding."""
    w = _segment_window(cfg)
    raw = ratio_change_percent(F.col("passengers"), F.lag("passengers", cfg.lag_rows).over(w))
    return (sums.select("date", "segment_label", raw.alias("raw_pct"))
            .withColumn("passengers_yoy_pct", round_percent("raw_pct")))


def monthly_indicators(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly totals, distinct destinations and YoY per segment over all history."""
    per_dest = master.groupBy(*MONTH_KEYS, "destination").agg(*[F.sum(m).alias(m) for m in MEASURES])
    monthly = per_dest.groupBy(*MONTH_KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("destinations"))
    return with_segment_yoy(monthly, cfg).select(
        *MONTH_KEYS, *MEASURES, "destinations", "passengers_yoy_pct", "direct_flights_yoy_pct")


def segment_share(monthly: DataFrame) -> DataFrame:
    """Each segment's share of the month's passengers (NULL when the month carried none)."""
    total = F.sum("passengers").over(Window.partitionBy("date"))
    return (monthly.select("date", "segment_label", "passengers", total.alias("month_passengers"))
            .withColumn("share_pct", F.when(F.col("month_passengers") != 0,
                                            F.col("passengers") / F.col("month_passengers") * 100.0)))
