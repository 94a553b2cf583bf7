"""Ready-to-run queries over a folder of landing tables.

Each function takes a session and the folder holding ``route_records``,
``route_archives`` and ``archive_releases`` as Parquet, and returns a lazy
DataFrame.  They are thin compositions of the operators, so a data team can
run any table of the monitor on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routewatch.config import DEFAULT_CONFIG, REQUIRED_COLUMNS
from routewatch.operators import cleaning, indicators, monitor as mon, reports, summary
from routewatch.sources import tables


# Building blocks --------------------------------------------------------------------------------

def _raw(spark: SparkSession, d: str) -> DataFrame:
    return tables.route_records(spark, d)


def _master(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.traffic_master(_raw(spark, d))


def _route_months(spark: SparkSession, d: str) -> DataFrame:
    """Sums per route and month, stored once for queries that build several tables.

    The records are read and parsed in one pass; what is stored has a row per
    route and month, not per record.
    """
    from routewatch.session import run_dir
    from routewatch.sources.published import write_table
    path = run_dir(spark, "route_months")
    write_table(cleaning.route_months(_master(spark, d)), path)
    return spark.read.parquet(path)


def _monthly(spark: SparkSession, d: str) -> DataFrame:
    return indicators.monthly_indicators(_master(spark, d))


def _monitor(spark: SparkSession, d: str) -> DataFrame:
    return mon.destination_monitor(cleaning.traffic_master(mon.recent_records(_raw(spark, d))))


def _route_sums(spark: SparkSession, d: str) -> DataFrame:
    return mon.route_sums(cleaning.traffic_master(mon.recent_records(_raw(spark, d))))


def _alerts(spark: SparkSession, d: str) -> DataFrame:
    return mon.latest_alerts(_monitor(spark, d))


def _release(spark: SparkSession, d: str, release_id: int | None = None) -> DataFrame:
    return summary.select_release(tables.archive_releases(spark, d), release_id)


def _summary(spark: SparkSession, d: str, release_id: int | None = None) -> DataFrame:
    return summary.executive_summary(_monthly(spark, d), _release(spark, d, release_id))


# Core tables ------------------------------------------------------------------------------------

def traffic_master(spark: SparkSession, d: str) -> DataFrame:
    return _master(spark, d)


def monthly_indicators(spark: SparkSession, d: str) -> DataFrame:
    return _monthly(spark, d)


def destination_monitor(spark: SparkSession, d: str) -> DataFrame:
    return _monitor(spark, d)


def latest_alerts(spark: SparkSession, d: str) -> DataFrame:
    return _alerts(spark, d)


def executive_summary(spark: SparkSession, d: str, release_id: int | None = None) -> DataFrame:
    return _summary(spark, d, release_id)


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    master = _route_months(spark, d)
    return summary.run_summary(master, mon.latest_alerts(mon.destination_monitor(master)))


# Cleaning steps and code tables ------------------------------------------------------------------


def fill_measures(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.fill_measures(_raw(spark, d))


# Monthly indicators ------------------------------------------------------------------------------

def monthly_sums(spark: SparkSession, d: str) -> DataFrame:
    return indicators.monthly_sums(_master(spark, d))


def monthly_distinct_destinations(spark: SparkSession, d: str) -> DataFrame:
    return indicators.monthly_distinct_destinations(_master(spark, d))


def approx_monthly_destinations(spark: SparkSession, d: str) -> DataFrame:
    return indicators.approx_monthly_destinations(_master(spark, d))


def segment_yoy(spark: SparkSession, d: str) -> DataFrame:
    return indicators.segment_yoy(indicators.monthly_sums(_master(spark, d)))


def round_percent(spark: SparkSession, d: str) -> DataFrame:
    return indicators.round_percent_table(indicators.monthly_sums(_master(spark, d)))


def coverage_range(spark: SparkSession, d: str) -> DataFrame:
    return summary.coverage_range(_master(spark, d))


def provenance_columns(spark: SparkSession, d: str, release_id: int | None = None) -> DataFrame:
    stamped = summary.provenance_columns(_monthly(spark, d), _release(spark, d, release_id))
    return stamped.select("date", "segment_label", *summary.PROVENANCE)


def table_order(spark: SparkSession, d: str) -> DataFrame:
    return reports.table_order(_monthly(spark, d))


def format_thousands(spark: SparkSession, d: str) -> DataFrame:
    return reports.monthly_texts(_monthly(spark, d))


def format_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.month_labels(_monthly(spark, d))


def segment_options(spark: SparkSession, d: str) -> DataFrame:
    return reports.segment_options(_monthly(spark, d))


def segment_filter(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    return reports.segment_filter(_monthly(spark, d), segment).select(
        "date", "segment_label", "passengers", "direct_flights", "destinations")


def latest_totals(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    return reports.latest_totals(_monthly(spark, d), segment)


def latest_summed_destinations(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_summed_destinations(_monthly(spark, d))


def passenger_trend(spark: SparkSession, d: str, segments: Sequence[str] = DEFAULT_CONFIG.trend_segments) -> DataFrame:
    return reports.passenger_trend(_monthly(spark, d), segments)


def latest_month_label(spark: SparkSession, d: str) -> DataFrame:
    return summary.latest_month_label(_summary(spark, d))


# Route monitor -----------------------------------------------------------------------------------

def recent_years(spark: SparkSession, d: str) -> DataFrame:
    return mon.recent_years(_master(spark, d))


def route_sums(spark: SparkSession, d: str) -> DataFrame:
    return _route_sums(spark, d)


def route_lag12(spark: SparkSession, d: str) -> DataFrame:
    return mon.route_lag12(_route_sums(spark, d))


def rolling_mean3(spark: SparkSession, d: str) -> DataFrame:
    return mon.rolling_mean3(_route_sums(spark, d))


def lag_gap_audit(spark: SparkSession, d: str) -> DataFrame:
    return mon.lag_gap_audit(_route_sums(spark, d))


def calendar_yoy_monitor(spark: SparkSession, d: str) -> DataFrame:
    return mon.calendar_yoy_monitor(_master(spark, d))


def percent_deviation(spark: SparkSession, d: str) -> DataFrame:
    from routewatch.functions import percent_deviation as deviation
    m = _monitor(spark, d)
    return m.select("date", *reports.GRAIN, m["passengers"].alias("value"),
                    m["passengers_last_year"].alias("base"),
                    deviation("passengers", "passengers_last_year").alias("deviation"))


def abs_or_zero(spark: SparkSession, d: str) -> DataFrame:
    return mon.alert_inputs(_monitor(spark, d))


def alert_level(spark: SparkSession, d: str) -> DataFrame:
    return _monitor(spark, d).select("date", *reports.GRAIN, "passengers", "passengers_yoy_pct",
                                      "rolling_gap_pct", "alert_level")


def alert_reason(spark: SparkSession, d: str) -> DataFrame:
    return _monitor(spark, d).select("date", *reports.GRAIN, "passengers_yoy_pct", "rolling_gap_pct",
                                      "alert_reason")


def latest_period(spark: SparkSession, d: str) -> DataFrame:
    return mon.latest_period(_monitor(spark, d)).select(
        "date", *reports.GRAIN, "passengers", "direct_flights", "alert_level", "alert_reason")


def watch_history(spark: SparkSession, d: str) -> DataFrame:
    return mon.watch_history(_monitor(spark, d))


def alert_history_counts(spark: SparkSession, d: str) -> DataFrame:
    return mon.alert_history_counts(_monitor(spark, d))


def row_counts(spark: SparkSession, d: str) -> DataFrame:
    master = _route_months(spark, d)
    return summary.row_counts(master, mon.latest_alerts(mon.destination_monitor(master)))


# Dashboard and static report -----------------------------------------------------------------------

def latest_distinct_destinations(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    master = _route_months(spark, d)
    return reports.latest_distinct_destinations(
        indicators.monthly_indicators(master), mon.destination_monitor(master), segment)


def dashboard_kpis(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    master = _route_months(spark, d)
    monitor = mon.destination_monitor(master)
    return reports.dashboard_kpis(indicators.monthly_indicators(master), monitor, mon.latest_alerts(monitor), segment)


def top_destinations(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    master = _master(spark, d)
    return reports.top_destinations(indicators.monthly_indicators(master), mon.destination_monitor(master), segment)


def top_k_passengers(spark: SparkSession, d: str, k: int = 15) -> DataFrame:
    return reports.top_k_passengers(mon.latest_period(_monitor(spark, d)), k)


def alert_projection(spark: SparkSession, d: str) -> DataFrame:
    return reports.alert_projection(_alerts(spark, d))


def alert_table(spark: SparkSession, d: str, segment: str = "Tous") -> DataFrame:
    return reports.alert_table(_alerts(spark, d), segment)


def alerts_by_severity(spark: SparkSession, d: str) -> DataFrame:
    return reports.alerts_by_severity(_alerts(spark, d))


def alerts_by_volume(spark: SparkSession, d: str) -> DataFrame:
    return reports.alerts_by_volume(_alerts(spark, d))


def top_k_reordered(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return reports.top_k_reordered(_alerts(spark, d), k)


def top_alerts(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_alerts(_alerts(spark, d))


def alert_annotation(spark: SparkSession, d: str) -> DataFrame:
    return reports.alert_annotations(_alerts(spark, d))


def trend_direction(spark: SparkSession, d: str) -> DataFrame:
    return reports.alert_directions(_alerts(spark, d))


def overview_kpis(spark: SparkSession, d: str) -> DataFrame:
    master = _route_months(spark, d)
    monthly = indicators.monthly_indicators(master)
    alerts = mon.latest_alerts(mon.destination_monitor(master))
    return reports.overview_kpis(summary.executive_summary(monthly, _release(spark, d)), monthly, alerts)



# Sources, sinks and jobs ---------------------------------------------------------------------------
# Jobs that write take their output folder under the session's shared checkpoint folder.

def _releases(spark: SparkSession, d: str) -> DataFrame:
    return tables.archive_releases(spark, d)


def archive_csv_scan(spark: SparkSession, d: str) -> DataFrame:
    from routewatch.sources import archives
    return archives.scan_archives(tables.route_archives(spark, d))


def archive_header_schema(spark: SparkSession, d: str) -> DataFrame:
    from routewatch.sources import archives
    return archives.header_schema(tables.route_archives(spark, d))


def dashboard_refresh(spark: SparkSession, d: str) -> DataFrame:
    from routewatch.plans import dashboard
    from routewatch.session import job_dir
    return dashboard.dashboard_refresh(spark, job_dir(spark, "monitor_tables", d),
                                       tables.route_archives(spark, d), _releases(spark, d))


def static_report(spark: SparkSession, d: str) -> DataFrame:
    from routewatch.plans import static_report as report
    from routewatch.session import job_dir
    master = _route_months(spark, d)
    monthly = indicators.monthly_indicators(master)
    alerts = mon.latest_alerts(mon.destination_monitor(master))
    summ = summary.executive_summary(monthly, _release(spark, d))
    return report.write_static_report(spark, summ, monthly, alerts, job_dir(spark, "static_report"))


def release_revisions(spark: SparkSession, d: str) -> DataFrame:
    """What the latest release changed per year and segment against the previous release."""
    from routewatch.operators import releases
    return releases.release_revisions(tables.route_archives(spark, d), _releases(spark, d))


def route_lifecycle(spark: SparkSession, d: str) -> DataFrame:
    """When each route series opens and closes, with its gaps and empty months."""
    return mon.route_lifecycle(_master(spark, d))


def segment_share(spark: SparkSession, d: str) -> DataFrame:
    """Each segment's share of monthly passengers."""
    return indicators.segment_share(_monthly(spark, d))


def watch_streaks(spark: SparkSession, d: str) -> DataFrame:
    """Latest alerts with how many consecutive rows each route has been under watch."""
    return mon.watch_streaks(_monitor(spark, d))


def traffic_recovery(spark: SparkSession, d: str) -> DataFrame:
    """Each route's deepest fall of yearly traffic, and when it regained its peak."""
    from routewatch.operators import history
    return history.traffic_recovery(_route_months(spark, d))


def expected_traffic(spark: SparkSession, d: str) -> DataFrame:
    """Each route's last twelve months against what earlier history lets expect."""
    from routewatch.operators import history
    return history.expected_traffic(_route_months(spark, d))


def bi_star_schema(spark: SparkSession, d: str) -> DataFrame:
    """Publish facts with month and route dimensions, and return them joined."""
    from routewatch.plans import star_schema
    from routewatch.session import job_dir
    return star_schema.publish_star_schema(spark, _route_months(spark, d), job_dir(spark, "star_schema", d))


def release_backfill(spark: SparkSession, d: str, keep: int = 1) -> DataFrame:
    """Publish every delivered release in turn; the last ``keep`` runs stay."""
    from routewatch.plans import releases
    from routewatch.session import job_dir
    return releases.release_backfill(spark, tables.release_deliveries(spark, d), _releases(spark, d),
                                     job_dir(spark, "release_backfill", d), keep)


def release_upgrade(spark: SparkSession, d: str, release_id: int | None = None) -> DataFrame:
    """Bring the previous release's published tables to a new one; what changed per year."""
    from routewatch.plans import releases
    from routewatch.session import job_dir
    return releases.release_upgrade(spark, tables.release_deliveries(spark, d), _releases(spark, d),
                                    job_dir(spark, "release_upgrade", d), release_id)


def period_destinations(spark: SparkSession, d: str) -> DataFrame:
    """Distinct destinations of every span of whole years, answered from stored monthly summaries."""
    from routewatch.operators import period_destinations as periods
    from routewatch.session import run_dir
    return periods.period_destinations(spark, _master(spark, d), run_dir(spark, "period_destinations"))


def usual_range_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Busy route-months that changed more than the route usually does."""
    from routewatch.operators import usual_range
    return usual_range.usual_range_alerts(_route_months(spark, d))


def level_shifts(spark: SparkSession, d: str) -> DataFrame:
    """Months in which a route's traffic moved to a lasting new level."""
    from routewatch.operators import level_shifts as levels
    return levels.level_shifts(_route_months(spark, d))


def similar_destinations(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of destination names that differ by accents, spaces or one character."""
    from routewatch.operators import similar_destinations as names
    return names.similar_destinations(_master(spark, d))


def traffic_vintages(spark: SparkSession, d: str) -> DataFrame:
    """Every published version of each route's monthly traffic."""
    from routewatch.plans import vintages
    from routewatch.session import run_dir
    return vintages.traffic_vintages(spark, tables.release_deliveries(spark, d), _releases(spark, d), run_dir(spark, "traffic_vintages"))


def segment_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The dashboard's tiles for every segment and all together, in one pass."""
    master = _route_months(spark, d)
    return reports.segment_kpis(indicators.monthly_indicators(master), mon.destination_monitor(master))


def monthly_top_destinations(spark: SparkSession, d: str) -> DataFrame:
    """The fifteen busiest routes of every month."""
    return reports.monthly_top_destinations(_monitor(spark, d))
