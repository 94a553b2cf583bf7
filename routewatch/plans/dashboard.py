"""Dashboard entry: reuse the published report tables, or rebuild them all.

When every one of the four report tables has a committed copy they are read
back as they are (no freshness check); otherwise a full refresh from the
archives runs first.  The dashboard's tiles and lists are then the report
operators over those tables, for a chosen segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.config import ALL_SEGMENTS
from routewatch.operators import reports
from routewatch.plans.refresh import REPORT_TABLES, archive_full_refresh, published
from routewatch.sources.published import has_tables


def load_or_build(spark: SparkSession, out_root: str, archives: DataFrame, releases: DataFrame,
                  release_id: int | None = None) -> tuple[dict[str, DataFrame], bool]:
    """The four report tables and whether they were rebuilt."""
    rebuilt = not has_tables(spark, out_root, list(REPORT_TABLES))
    if rebuilt:
        archive_full_refresh(spark, archives, releases, out_root, release_id)
    return {t: published(spark, out_root, t) for t in REPORT_TABLES}, rebuilt


def dashboard_view(tables: dict[str, DataFrame], segment: str = ALL_SEGMENTS) -> dict[str, DataFrame]:
    """Everything the dashboard shows for one segment."""
    monthly, monitor, alerts = (tables["monthly_indicators"], tables["destination_monitor"], tables["latest_alerts"])
    return {
        "segment_options": reports.segment_options(monthly),
        "kpis": reports.dashboard_kpis(monthly, monitor, alerts, segment),
        "passenger_trend": reports.passenger_trend(reports.segment_filter(monthly, segment), [ALL_SEGMENTS]),
        "top_destinations": reports.top_destinations(monthly, monitor, segment),
        "alert_table": reports.alert_table(alerts, segment),
    }


def dashboard_refresh(spark: SparkSession, out_root: str, archives: DataFrame, releases: DataFrame,
                      segment: str = ALL_SEGMENTS) -> DataFrame:
    """Load or rebuild, then return the dashboard's tiles with where the tables came from."""
    tables, rebuilt = load_or_build(spark, out_root, archives, releases)
    kpis = dashboard_view(tables, segment)["kpis"]
    return kpis.withColumn("tables_source", F.lit("rebuilt" if rebuilt else "published"))
