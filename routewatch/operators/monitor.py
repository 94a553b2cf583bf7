"""Per-route monitor from the start year: lags, moving mean, gap and alerts.

Plan shape: records are partially aggregated map-side to route-month sums
(first exchange, on the seven route-month keys), then one window pass per
series (second exchange, on the three series keys).  After aggregation a
series holds at most a few rows per month, so the window partitions are
small and evenly sized even when one destination carries a large share of
the records.  The start-year filter runs before the lag, so the first
``lag_rows`` rows of each series have no base even when older data exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions import abs_or_zero, alert_level, alert_reason, percent_deviation

RECENT_COLUMNS = (
    "date", "year", "month", "segment_label", "origin_zone", "destination", "destination_continent",
    "passengers", "direct_flights",
)

MONITOR_COLUMNS = (
    "date", "year", "month", "segment_label", "origin_zone", "destination", "destination_continent",
    "passengers", "direct_flights", "passengers_last_year", "direct_flights_last_year",
    "passengers_yoy_pct", "direct_flights_yoy_pct", "rolling_3m_passengers", "rolling_gap_pct",
    "alert_level", "alert_reason",
)


def series_window() -> Window:
    """Rows of one route series, by month and then continent (code point order)."""
    return Window.partitionBy(*C.SERIES_KEYS).orderBy("date", "destination_continent")


def recent_years(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Master rows of the monitoring window (year >= start year), repeats kept."""
    return master.where(F.col("year") >= cfg.start_year).select(*RECENT_COLUMNS)


def recent_records(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw records from the start year on, by their period text, so that the scan can skip the rest."""
    return raw.where(F.col("ANMOIS") >= f"{cfg.start_year}01")


def route_sums(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Passenger and flight totals per route-month (continent kept as a key)."""
    return (recent_years(master, cfg).groupBy(*C.ROUTE_MONTH_KEYS)
            .agg(F.sum("passengers").alias("passengers"), F.sum("direct_flights").alias("direct_flights")))


def with_route_lags(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the measures of the row ``lag_rows`` earlier in the series."""
    w = series_window()
    return sums.withColumns({
        "passengers_last_year": F.lag("passengers", cfg.lag_rows).over(w),
        "direct_flights_last_year": F.lag("direct_flights", cfg.lag_rows).over(w),
    })


def rolling_mean(cfg: MonitorConfig = DEFAULT_CONFIG):
    """Mean passengers of this row and the ``rolling_rows - 1`` before it; NULL until the frame is full."""
    frame = series_window().rowsBetween(-(cfg.rolling_rows - 1), Window.currentRow)
    return F.when(F.count(F.lit(1)).over(frame) == cfg.rolling_rows, F.avg("passengers").over(frame))


def route_lag12(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route-month rows with last year's (``lag_rows`` back) passengers and flights."""
    return with_route_lags(sums, cfg).select(
        "date", *C.ROUTE_GRAIN, "passengers_last_year", "direct_flights_last_year")


def rolling_mean3(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route-month rows with their three-row moving mean of passengers."""
    return sums.select("date", *C.ROUTE_GRAIN, rolling_mean(cfg).alias("rolling_3m_passengers"))


def destination_monitor(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route-month totals with YoY change, gap to the moving mean, alert level and reason."""
    return score_route_sums(route_sums(master, cfg), cfg)


def score_route_sums(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monitor columns from route-month sums: lags, moving mean, changes, level and reason."""
    lagged = with_route_lags(sums, cfg).withColumn("rolling_3m_passengers", rolling_mean(cfg))
    scored = lagged.withColumns({
        "passengers_yoy_pct": percent_deviation("passengers", "passengers_last_year"),
        "direct_flights_yoy_pct": percent_deviation("direct_flights", "direct_flights_last_year"),
        "rolling_gap_pct": percent_deviation("passengers", "rolling_3m_passengers"),
    })
    alerted = scored.withColumns({
        "alert_level": alert_level("passengers", "passengers_yoy_pct", "rolling_gap_pct", cfg),
        "alert_reason": alert_reason("passengers_yoy_pct", "rolling_gap_pct", cfg),
    })
    return alerted.select(*MONITOR_COLUMNS)


def latest_date(df: DataFrame):
    """Scalar subquery: the greatest ``date`` of ``df``, over all segments."""
    return df.select(F.max("date")).scalar()


def latest_period(monitor: DataFrame) -> DataFrame:
    """Monitor rows of the single greatest month present."""
    return monitor.where(F.col("date") == latest_date(monitor))


def latest_alerts(monitor: DataFrame) -> DataFrame:
    """Watched rows of the monitor's last month; empty when that month is quiet."""
    return latest_period(monitor).where(F.col("alert_level") == C.LEVEL_WATCH)


def watch_history(monitor: DataFrame) -> DataFrame:
    """Every watched route-month since the start year."""
    return monitor.where(F.col("alert_level") == C.LEVEL_WATCH).select(
        "date", *C.ROUTE_GRAIN, "passengers", "passengers_yoy_pct", "rolling_gap_pct", "alert_reason")


def alert_history_counts(monitor: DataFrame) -> DataFrame:
    """Routes per month, segment, level and reason."""
    return (monitor.groupBy("date", "segment_label", "alert_level", "alert_reason")
            .agg(F.count(F.lit(1)).alias("routes")))


def lag_gap_audit(sums: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose base (``lag_rows`` back) is not the same month one year earlier."""
    base_date = F.lag("date", cfg.lag_rows).over(series_window())
    with_base = sums.withColumn("base_date", base_date).where(F.col("base_date").isNotNull())
    months_back = ((F.year("date") - F.year("base_date")) * 12 + (F.month("date") - F.month("base_date")))
    return (with_base.withColumn("months_back", months_back.cast("int"))
            .where(F.col("months_back") != 12)
            .select("date", *C.ROUTE_GRAIN, "base_date", "months_back"))


def calendar_yoy_monitor(master: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route change against exactly the same calendar month one year earlier.

    Continents are merged, so a series has one row per month; a range frame
    over a month index picks the row exactly twelve months back, or none.
    """
    keys = ("segment_label", "origin_zone", "destination")
    sums = (recent_years(master, cfg).groupBy("date", *keys)
            .agg(F.sum("passengers").alias("passengers")))
    month_index = F.year("date") * 12 + F.month("date")
    w = (Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-12, -12))
    last = F.max("passengers").over(w)
    return (sums.withColumn("passengers_last_year", last)
            .withColumn("passengers_yoy_pct", percent_deviation("passengers", "passengers_last_year"))
            .select("date", *keys, "passengers", "passengers_last_year", "passengers_yoy_pct"))


def alert_inputs(monitor: DataFrame) -> DataFrame:
    """Magnitudes of the change and gap for each monitor row (NULL as 0)."""
    return monitor.select("date", *C.ROUTE_GRAIN,
                          abs_or_zero("passengers_yoy_pct").alias("abs_yoy"),
                          abs_or_zero("rolling_gap_pct").alias("abs_gap"))


def route_lifecycle(master: DataFrame) -> DataFrame:
    """Per route series over all history: first and last month, months active, missing and empty.

    Gaps are why "twelve rows back" is not always a year back; zero months
    are months with records but no passengers.  Records are first reduced
    to one row per series and month (map-side partial aggregation).
    """
    keys = ("segment_label", "origin_zone", "destination")
    per_month = master.groupBy(*keys, "date").agg(F.sum("passengers").alias("passengers"))
    span = (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    return (per_month.groupBy(*keys)
            .agg(F.min("date").alias("first_month"), F.max("date").alias("last_month"),
                 F.count(F.lit(1)).alias("months_active"),
                 F.count(F.when(F.col("passengers") == 0, 1)).alias("zero_months"),
                 F.sum("passengers").alias("passengers"))
            .withColumn("months_missing", (span - F.col("months_active")).cast("long"))
            .select(*keys, "first_month", "last_month", "months_active", "months_missing", "zero_months", "passengers"))


def watch_streaks(monitor: DataFrame) -> DataFrame:
    """Latest alerts with the number of consecutive series rows under watch ending at them.

    Rows are numbered along each series (month, then continent); the streak
    of a watched row is its number minus that of the series' last row not
    under watch.  One window pass per series, like the monitor itself.
    """
    w = series_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    numbered = monitor.withColumn("_rn", rn)
    last_quiet = F.max(F.when(F.col("alert_level") != C.LEVEL_WATCH, F.col("_rn"))).over(upto)
    streaks = numbered.withColumn("watch_streak", (F.col("_rn") - F.coalesce(last_quiet, F.lit(0))).cast("long"))
    return latest_alerts(streaks).select("date", *C.ROUTE_GRAIN, "passengers", "alert_reason", "watch_streak")
