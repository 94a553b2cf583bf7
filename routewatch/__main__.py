"""Command line: run the monitor's batch jobs with ``spark-submit`` or ``python -m routewatch``.

    python -m routewatch refresh   --tables DIR --out DIR [--release ID] [--format parquet|csv]
    python -m routewatch export    --tables DIR --out DIR          (five tables as CSV, from raw records)
    python -m routewatch report    --tables DIR --out DIR          (static report datasets as CSV)
    python -m routewatch alerts    --tables DIR [--segment NAME]   (print the watch table)

``--tables`` is a folder with ``route_records.parquet``, ``route_archives.parquet`` and
``archive_releases.parquet``.  The session comes from ``spark-submit`` (or a local one).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from routewatch.config import ALL_SEGMENTS
from routewatch.operators import cleaning, indicators, monitor, reports, summary
from routewatch.plans.refresh import archive_full_refresh
from routewatch.plans.static_report import write_static_report
from routewatch.sources import exports, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="routewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "export", "report", "alerts"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        if name != "alerts":
            p.add_argument("--out", required=True)
        if name == "refresh":
            p.add_argument("--release", type=int, default=None)
            p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        if name == "alerts":
            p.add_argument("--segment", default=ALL_SEGMENTS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"routewatch-{args.command}").getOrCreate()
    d = args.tables
    releases = tables.archive_releases(spark, d)
    if args.command == "refresh":
        archive_full_refresh(spark, tables.route_archives(spark, d), releases, args.out,
                             args.release, args.format).show(truncate=False)
        return
    master = cleaning.traffic_master(tables.route_records(spark, d))
    if args.command == "export":
        exports.csv_export(spark, tables.route_records(spark, d), summary.select_release(releases),
                           args.out).show(truncate=False)
        return
    monthly = indicators.monthly_indicators(master)
    alerts = monitor.latest_alerts(monitor.destination_monitor(master))
    if args.command == "report":
        summ = summary.executive_summary(monthly, summary.select_release(releases))
        write_static_report(spark, summ, monthly, alerts, args.out).show(truncate=False)
        return
    print_rows(reports.alert_table(alerts, args.segment).orderBy("position"))


def print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under the column names."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


if __name__ == "__main__":
    main()
