"""Datasets behind the static report images: overview, passenger trend, top alerts.

They are computed from the published summary, monthly and alert tables and
written together as CSV (one commit), ready for any plotting tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators import reports
from routewatch.sources.published import publish, table_run_path

DATASETS = ("overview", "passenger_trend", "top_alerts")


def report_datasets(summary: DataFrame, monthly: DataFrame, alerts: DataFrame,
                    cfg: MonitorConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    return {
        "overview": reports.overview_kpis(summary, monthly, alerts),
        "passenger_trend": reports.passenger_trend(monthly, cfg.trend_segments),
        "top_alerts": reports.top_alerts(alerts, cfg.top_alerts),
    }


def write_static_report(spark: SparkSession, summary: DataFrame, monthly: DataFrame, alerts: DataFrame,
                        out_root: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three datasets as CSV; returns each dataset's name and written rows."""
    datasets = report_datasets(summary, monthly, alerts, cfg)
    run_id = publish(datasets, out_root, fmt="csv")
    counts = [spark.read.option("multiLine", "true").option("header", "true")
              .csv(table_run_path(out_root, name, run_id))
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name in datasets]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
