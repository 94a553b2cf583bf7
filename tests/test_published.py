"""Published outputs: CSV round trip, replacement by commit, year split, full refresh."""

from pyspark.sql import functions as F

from routewatch.operators import cleaning, monitor, summary
from routewatch.sources import published, tables
from tests.conftest import data_dir, rows_of


def test_rerun_replaces_published_tables(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    published.publish({"t": first}, scratch)
    assert [r.x for r in published.read_table(spark, scratch, "t").collect()] == [1]
    published.publish({"t": second}, scratch)
    assert sorted(r.x for r in published.read_table(spark, scratch, "t").collect()) == [2, 3]


def test_uncommitted_run_is_invisible(spark, scratch):
    published.publish({"t": spark.createDataFrame([(1,)], "x int")}, scratch)
    published.write_table(spark.createDataFrame([(9,)], "x int"), published.table_run_path(scratch, "t", "stopped"))
    assert [r.x for r in published.read_table(spark, scratch, "t").collect()] == [1]


def test_static_report_writes_the_report_tables(spark, scratch):
    from routewatch.operators import indicators, reports
    from routewatch.plans import static_report
    master = cleaning.traffic_master(tables.route_records(spark, data_dir("sf0.001")))
    monthly = indicators.monthly_indicators(master)
    alerts = monitor.latest_alerts(monitor.destination_monitor(master))
    releases = tables.archive_releases(spark, data_dir("sf0.001"))
    summ = summary.executive_summary(monthly, summary.select_release(releases))
    counts = {r.dataset: r.rows for r in static_report.write_static_report(spark, summ, monthly, alerts, scratch).collect()}
    assert counts == {"overview": 1, "passenger_trend": reports.passenger_trend(monthly).count(),
                      "top_alerts": reports.top_alerts(alerts).count()}
    schema = reports.top_alerts(alerts).schema
    back = published.read_table(spark, scratch, "top_alerts", schema)
    assert rows_of(back.collect()) == rows_of(reports.top_alerts(alerts).collect())


def test_large_csv_tables_are_split_into_files_that_separate_tasks_read(spark, scratch):
    published.write_table(spark.range(600_000).coalesce(1), f"{scratch}/numbers", "csv")
    stored = spark.read.schema("id long").options(**published.CSV_READ_OPTIONS).csv(f"{scratch}/numbers")
    files = stored.groupBy(F.col("_metadata.file_path")).agg(F.count("id").alias("rows"), F.sum("id").alias("total")).collect()
    assert sum(f.rows for f in files) == 600_000 and sum(f.total for f in files) == 600_000 * 599_999 // 2
    assert max(f.rows for f in files) <= 250_000
