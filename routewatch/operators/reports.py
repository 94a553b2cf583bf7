"""Report tables behind the dashboard and the static report.

They work on the monthly indicators (one row per month and segment) and on
one month of the monitor, so their inputs are bounded by the route
catalogue rather than by the record volume.  The ``position`` columns
number rows of such bounded tables in a total order that ends with the
row's grain, so ties never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions import abs_or_zero, alert_annotation, format_month, format_thousands, route_label, trend_direction
from routewatch.operators.monitor import latest_date

GRAIN = C.ROUTE_GRAIN
ALERT_PROJECTION = (
    "date", "origin_zone", "destination", "destination_continent", "segment_label", "passengers",
    "direct_flights", "passengers_yoy_pct", "rolling_gap_pct", "alert_reason",
)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in the given total order (bounded report tables only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def grain_order() -> list[Column]:
    return [F.col(c).asc() for c in GRAIN]


def segment_filter(monthly: DataFrame, segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """Rows of one segment (exact match), or all rows for ``Tous``."""
    return monthly if segment == C.ALL_SEGMENTS else monthly.where(F.col("segment_label") == F.lit(segment))


def segment_options(monthly: DataFrame) -> DataFrame:
    """``Tous`` first, then every segment in code point order."""
    segs = monthly.select(F.col("segment_label").alias("segment")).where(F.col("segment").isNotNull()).distinct()
    ranked = segs.withColumn("position", (F.row_number().over(Window.orderBy("segment")) + 1).cast("int"))
    first = monthly.sparkSession.createDataFrame([(1, C.ALL_SEGMENTS)], "position int, segment string")
    return first.unionByName(ranked.select("position", "segment"))


def _latest_by_date(per_date: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row: the greatest date and the given per-date values at that date."""
    return per_date.agg(F.max("date").alias("latest_month"),
                        *[F.max_by(v, F.col("date")).alias(k) for k, v in values.items()])


def latest_totals(monthly: DataFrame, segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """Passengers and flights of the filtered table's last month, truncated to integers."""
    per_date = (segment_filter(monthly, segment).groupBy("date")
                .agg(F.sum("passengers").alias("p"), F.sum("direct_flights").alias("f")))
    one = _latest_by_date(per_date, {"p": F.col("p"), "f": F.col("f")})
    return one.select("latest_month",
                      F.coalesce(F.col("p").cast("long"), F.lit(0)).alias("passengers"),
                      F.coalesce(F.col("f").cast("long"), F.lit(0)).alias("direct_flights"))


def segment_latest_month(monthly: DataFrame, segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """One row: the last month of the segment-filtered monthly table (NULL if none)."""
    return segment_filter(monthly, segment).agg(F.max("date").alias("latest_month"))


def _monitor_rows_at(monitor: DataFrame, month: DataFrame, segment: str) -> DataFrame:
    """Monitor rows of the segment at the one-row ``month`` frame's month."""
    return segment_filter(monitor, segment).where(F.col("date") == month.select("latest_month").scalar())


def latest_distinct_destinations(monthly: DataFrame, monitor: DataFrame, segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """Distinct monitored destinations of the segment's last month, each counted once."""
    month = segment_latest_month(monthly, segment)
    n = _monitor_rows_at(monitor, month, segment).agg(F.count_distinct("destination"))
    return month.withColumn("destinations", n.scalar())


def latest_summed_destinations(monthly: DataFrame) -> DataFrame:
    """Per-segment destination counts of the last month added together."""
    per_date = monthly.groupBy("date").agg(F.sum("destinations").alias("d"))
    one = _latest_by_date(per_date, {"d": F.col("d")})
    return one.select("latest_month", F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("destinations"))


def dashboard_kpis(monthly: DataFrame, monitor: DataFrame, alerts: DataFrame,
                   segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """Latest month, passengers, flights, destinations and watched routes of one segment."""
    dests = latest_distinct_destinations(monthly, monitor, segment).select("destinations")
    n_alerts = segment_filter(alerts, segment).agg(F.count(F.lit(1)))
    return latest_totals(monthly, segment).withColumns({"destinations": dests.scalar(), "alerts": n_alerts.scalar()})


def segment_kpis(monthly: DataFrame, monitor: DataFrame) -> DataFrame:
    """The dashboard's figures for every segment and for all of them together (``Tous``).

    Grouping sets count each month per segment and over all segments at once,
    instead of one pass per choice of the user.
    """
    segment = F.coalesce("segment_label", F.lit(C.ALL_SEGMENTS)).alias("segment")  # NULL stands for all in a grouping set

    def per_month(df: DataFrame, *figures: Column) -> DataFrame:
        sets = [[F.col("date"), F.col("segment_label")], [F.col("date")]]
        return df.groupingSets(sets, "date", "segment_label").agg(*figures).select("*", segment).drop("segment_label")

    totals = per_month(monthly, F.sum("passengers").alias("passengers"), F.sum("direct_flights").alias("direct_flights"))
    latest = totals.groupBy("segment").agg(F.max(F.struct("date", "passengers", "direct_flights")).alias("last"))
    places = per_month(monitor, F.count_distinct("destination").alias("destinations"),
                       F.count(F.when(F.col("alert_level") == C.LEVEL_WATCH, 1)).alias("alerts"))
    # Destinations are those of the segment's own last month, alerts those of the last month of all.
    of_all = F.max(F.when(F.col("date") == latest_date(monitor), F.col("alerts")))
    seen = places.join(latest, "segment").groupBy("segment").agg(
        F.max(F.when(F.col("date") == F.col("last.date"), F.col("destinations"))).alias("destinations"), of_all.alias("alerts"))
    return latest.join(seen, "segment", "left").select(
        "segment", F.col("last.date").alias("latest_month"), F.col("last.passengers").cast("long").alias("passengers"),
        F.col("last.direct_flights").cast("long").alias("direct_flights"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("destinations", "alerts")))


def passenger_trend(monthly: DataFrame, segments: Sequence[str] = DEFAULT_CONFIG.trend_segments) -> DataFrame:
    """Monthly passengers of the chosen segments (``Tous`` stands for all)."""
    rows = monthly if C.ALL_SEGMENTS in segments else monthly.where(F.col("segment_label").isin(*segments))
    return rows.select("date", "segment_label", "passengers")


def top_destinations(monthly: DataFrame, monitor: DataFrame, segment: str = C.ALL_SEGMENTS,
                     cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest monitor rows of the segment's last month."""
    rows = _monitor_rows_at(monitor, segment_latest_month(monthly, segment), segment)
    order = [F.col("passengers").desc(), *grain_order()]
    top = rows.orderBy(*order).limit(cfg.top_destinations)
    return numbered(top, order).select(
        "position", "date", *GRAIN, "passengers", "passengers_yoy_pct")


def monthly_top_destinations(monitor: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest monitor rows of every month, all segments together.

    Spark drops rows beyond the list's length in each task, before it gathers a month.
    """
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.col("passengers").desc(), *grain_order()))
    return monitor.withColumn("position", place).where(F.col("position") <= cfg.top_destinations).select(
        "date", "position", *GRAIN, "passengers", "passengers_yoy_pct")


def top_k_passengers(latest_rows: DataFrame, k: int = DEFAULT_CONFIG.top_destinations) -> DataFrame:
    """The k busiest rows of the monitor's last month, all segments together."""
    order = [F.col("passengers").desc(), *grain_order()]
    return numbered(latest_rows.orderBy(*order).limit(k), order).select(
        "position", *GRAIN, "passengers", "passengers_yoy_pct")


def alert_projection(alerts: DataFrame) -> DataFrame:
    """The ten columns of the watch table."""
    return alerts.select(*ALERT_PROJECTION)


def volume_order() -> list[Column]:
    return [F.col("passengers").desc(), F.col("passengers_yoy_pct").desc_nulls_last(), *grain_order()]


def alert_table(alerts: DataFrame, segment: str = C.ALL_SEGMENTS) -> DataFrame:
    """Alerts of one segment, busiest first."""
    rows = alert_projection(segment_filter(alerts, segment))
    return numbered(rows, volume_order()).select("position", *ALERT_PROJECTION)


def alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Largest absolute YoY first (NULL as 0, infinity first), then most passengers."""
    order = [abs_or_zero("passengers_yoy_pct").desc(), F.col("passengers").desc(), *grain_order()]
    return numbered(alerts, order).select(
        "position", *GRAIN, "passengers", "passengers_yoy_pct", "alert_reason")


def alerts_by_volume(alerts: DataFrame) -> DataFrame:
    """Busiest first, then signed YoY descending with NULL last."""
    return numbered(alerts, volume_order()).select("position", *GRAIN, "passengers", "passengers_yoy_pct")


def _top_reordered(alerts: DataFrame, k: int) -> DataFrame:
    top = alerts.orderBy(*volume_order()).limit(k)
    return numbered(top, [F.col("passengers").asc(), *grain_order()])


def top_k_reordered(alerts: DataFrame, k: int = DEFAULT_CONFIG.top_alerts) -> DataFrame:
    """The k busiest alerts, listed from the smallest to the largest volume."""
    return _top_reordered(alerts, k).select("position", *GRAIN, "passengers")


def top_alerts(alerts: DataFrame, k: int = DEFAULT_CONFIG.top_alerts) -> DataFrame:
    """The static report's alert chart: route label, direction and annotation."""
    return _top_reordered(alerts, k).select(
        "position",
        route_label("origin_zone", "destination").alias("route"),
        "passengers", "passengers_yoy_pct",
        trend_direction("passengers_yoy_pct").alias("direction"),
        alert_annotation("passengers_yoy_pct", "alert_reason").alias("annotation"),
    )


def alert_annotations(alerts: DataFrame) -> DataFrame:
    return alerts.select(*GRAIN, alert_annotation("passengers_yoy_pct", "alert_reason").alias("annotation"))


def alert_directions(alerts: DataFrame) -> DataFrame:
    return alerts.select(*GRAIN, trend_direction("passengers_yoy_pct").alias("direction"))


def overview_kpis(summary: DataFrame, monthly: DataFrame, alerts: DataFrame) -> DataFrame:
    """Data month, passengers, flights, summed destinations and alerts of the static overview."""
    head = summary.agg(
        F.max("latest_data_month").alias("latest_data_month"),
        F.coalesce(F.sum("passengers").cast("long"), F.lit(0)).alias("passengers"),
        F.coalesce(F.sum("direct_flights").cast("long"), F.lit(0)).alias("direct_flights"))
    dests = latest_summed_destinations(monthly).select("destinations")
    n_alerts = alerts.agg(F.count(F.lit(1)))
    return head.withColumns({"destinations": dests.scalar(), "alerts": n_alerts.scalar()})


def monthly_texts(monthly: DataFrame) -> DataFrame:
    """Monthly totals as grouped whole-number texts."""
    return monthly.select("date", "segment_label",
                          format_thousands("passengers").alias("passengers_text"),
                          format_thousands("direct_flights").alias("direct_flights_text"))


def month_labels(monthly: DataFrame) -> DataFrame:
    return monthly.select("date").distinct().select("date", format_month("date").alias("month_label"))


def table_order(monthly: DataFrame) -> DataFrame:
    """Place of each monthly row when sorted by date, then segment."""
    return numbered(monthly, [F.col("date").asc(), F.col("segment_label").asc()]).select(
        "position", "date", "segment_label")
