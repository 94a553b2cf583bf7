"""Laws that hold whatever the data: partitioning, totals, subsets."""

from pyspark.sql import functions as F

from routewatch.operators import cleaning, indicators, monitor, reports
from routewatch.sources import tables
from tests.conftest import data_dir, rows_of


def test_results_ignore_partitioning(spark):
    raw = tables.route_records(spark, data_dir("odd"))
    a = monitor.destination_monitor(cleaning.traffic_master(raw))
    b = monitor.destination_monitor(cleaning.traffic_master(raw.repartition(13).sortWithinPartitions(F.rand(7))))
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_monthly_totals_add_up_to_the_master(spark):
    master = cleaning.traffic_master(tables.route_records(spark, data_dir("odd")))
    monthly = indicators.monthly_indicators(master)
    m = master.agg(*[F.sum(c).alias(c) for c in ("passengers", "commercial_units", "direct_flights")]).first()
    t = monthly.agg(*[F.sum(c).alias(c) for c in ("passengers", "commercial_units", "direct_flights")]).first()
    for c in ("passengers", "commercial_units", "direct_flights"):
        assert abs(m[c] - t[c]) <= 1e-9 * max(1.0, abs(m[c]))


def test_alerts_are_watched_monitor_rows_of_the_last_month(spark):
    master = cleaning.traffic_master(tables.route_records(spark, data_dir("odd")))
    mon = monitor.destination_monitor(master)
    alerts = monitor.latest_alerts(mon)
    last = mon.agg(F.max("date")).first()[0]
    hist = monitor.watch_history(mon).where(F.col("date") == last)
    assert rows_of(alerts.select(*hist.columns).collect()) == rows_of(hist.collect())
    assert alerts.exceptAll(mon).count() == 0


def test_top_destinations_respects_k_and_order(spark):
    master = cleaning.traffic_master(tables.route_records(spark, data_dir("odd")))
    mon = monitor.destination_monitor(master)
    top = reports.top_destinations(indicators.monthly_indicators(master), mon).orderBy("position").collect()
    assert len(top) <= 15
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    assert all(a.passengers >= b.passengers for a, b in zip(top, top[1:]))
