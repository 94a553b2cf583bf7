"""Alerts by each route's own usual swings instead of thresholds that hold for all routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators.history import series_months

EARLIER_CHANGES = 24          # changes a route must have seen before it is judged
LOW_PERCENT, HIGH_PERCENT = 5, 95


def yearly_changes(master: DataFrame) -> DataFrame:
    """Passengers per series and month with their change in percent from the same month a year earlier.

    The change is infinite where that month was 0, and NULL where either month
    has no records or both are 0.
    """
    place = F.year("date") * 12 + F.month("date")
    year_ago = Window.partitionBy(*C.SERIES_KEYS).orderBy(place).rangeBetween(-12, -12)
    now, last = F.col("passengers"), F.col("last_year")
    from_zero = F.when(now > 0, float("inf")).when(now < 0, float("-inf"))
    return (series_months(master).withColumn("last_year", F.max("passengers").over(year_ago))
            .withColumn("change_pct", F.when(last == 0, from_zero).otherwise((now - last) / last * 100)).drop("last_year"))


def usual_range_alerts(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route-months whose yearly change lies outside the range of the route's earlier changes.

    The range runs from the smallest earlier change with at least 5 % of them
    at or below it to the one with at least 95 %.  Only months before a row's own
    count, so later records do not alter it.  A series has one row per month,
    which bounds what a row's earlier changes can hold.
    """
    before = Window.partitionBy(*C.SERIES_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = yearly_changes(master).withColumn("earlier", F.collect_list("change_pct").over(before))

    def earlier_at(percent: int) -> Column:
        return F.element_at("ranked", F.ceil(F.size("ranked") * percent / F.lit(100)).cast("int"))

    return (changes.where((F.col("passengers") >= cfg.min_passengers) & F.col("change_pct").isNotNull()
                          & (F.size("earlier") >= EARLIER_CHANGES))
            .withColumn("ranked", F.sort_array("earlier"))
            .withColumns({"low_pct": earlier_at(LOW_PERCENT), "high_pct": earlier_at(HIGH_PERCENT)})
            .where((F.col("change_pct") < F.col("low_pct")) | (F.col("change_pct") > F.col("high_pct")))
            .select("date", "segment_label", "origin_zone", "destination", "passengers", "change_pct", "low_pct", "high_pct"))
