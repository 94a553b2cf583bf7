"""Report figures on hand-built records: latest months, destination counts, orderings."""

from pyspark.sql import functions as F

from routewatch.operators import cleaning, indicators, monitor, reports
from tests.helpers import raw_table, series


def tables(spark, rows):
    master = cleaning.traffic_master(raw_table(spark, rows))
    monthly = indicators.monthly_indicators(master)
    mon = monitor.destination_monitor(master)
    return monthly, mon, monitor.latest_alerts(mon)


def test_segment_ending_early_uses_its_own_month(spark):
    rows = series([10000] * 12 + [50000, 60000]) + series([30000] * 13, seg="NAT", dest="OUTRE-MER", cont="FRANCE")
    monthly, mon, alerts = tables(spark, rows)
    nat = reports.dashboard_kpis(monthly, mon, alerts, "National").first()
    assert str(nat.latest_month) == "2020-01-01" and nat.passengers == 30000 and nat.alerts == 0
    everyone = reports.dashboard_kpis(monthly, mon, alerts).first()
    assert str(everyone.latest_month) == "2020-02-01" and everyone.passengers == 60000


def test_two_destination_counts(spark):
    rows = series([100] * 3) + series([100] * 3, seg="NAT")
    monthly, mon, alerts = tables(spark, rows)
    assert reports.latest_distinct_destinations(monthly, mon).first().destinations == 1
    assert reports.latest_summed_destinations(monthly).first().destinations == 2


def test_unknown_segment(spark):
    monthly, mon, alerts = tables(spark, series([100] * 3))
    r = reports.dashboard_kpis(monthly, mon, alerts, "Nope").first()
    assert (r.latest_month, r.passengers, r.direct_flights, r.destinations, r.alerts) == (None, 0, 0, 0, 0)


def test_segment_options(spark):
    rows = series([1] * 2) + series([1] * 2, seg="NAT") + series([1] * 2, seg="CHARTER")
    monthly, _, _ = tables(spark, rows)
    got = [tuple(r) for r in reports.segment_options(monthly).orderBy("position").collect()]
    assert got == [(1, "Tous"), (2, "CHARTER"), (3, "International"), (4, "National")]


def test_orderings_break_ties_by_grain(spark):
    # Three routes with equal passengers in the last month, all watched.
    rows = []
    for dest in ("ZED", "ALPHA", "MID"):
        rows += series([10000] * 12 + [40000], dest=dest)
    monthly, mon, alerts = tables(spark, rows)
    sev = [r.destination for r in reports.alerts_by_severity(alerts).orderBy("position").collect()]
    assert sev == ["Alpha", "Mid", "Zed"]
    top = [(r.position, r.destination) for r in reports.top_k_reordered(alerts, 2).orderBy("position").collect()]
    assert top == [(1, "Alpha"), (2, "Mid")]
    ta = reports.top_alerts(alerts).orderBy("position").first()
    assert ta.route == "Metropole -> Alpha" and ta.annotation == "+300.0% | Hausse marquee vs N-1" and ta.direction == "up"


def test_empty_input(spark):
    from routewatch.operators import summary
    empty = raw_table(spark, [])
    master = cleaning.traffic_master(empty)
    monthly = indicators.monthly_indicators(master)
    mon = monitor.destination_monitor(master)
    alerts = monitor.latest_alerts(mon)
    releases = spark.createDataFrame([(1, "label", "url", None)], "release_id long, source_label string, source_url string, updated_at date")
    summ = summary.executive_summary(monthly, summary.select_release(releases))
    assert summ.count() == 0
    assert tuple(summary.run_summary(master, alerts).first()) == (0, None, None, 0)
    assert tuple(summary.coverage_range(master).first()) == (None, None, None)
    assert tuple(summary.latest_month_label(summ).first()) == (None,)
    assert tuple(reports.dashboard_kpis(monthly, mon, alerts).first()) == (None, 0, 0, 0, 0)
    assert tuple(reports.overview_kpis(summ, monthly, alerts).first()) == (None, 0, 0, 0, 0)


def test_summary_and_overview_figures(spark):
    from routewatch.operators import summary
    rows = (series([40_000] * 12 + [60_000, 70_000], start="201901") + series([500] * 13, start="201902", dest="SALOA", flights="3")
            + series([9_000] * 13 + [1_000], start="201901", seg="NAT", dest="OUTRE-MER", cont="FRANCE"))
    monthly, mon, alerts = tables(spark, rows)
    releases = spark.createDataFrame([(1, "old", "u1", "2020-01-05"), (2, "new", "u2", "2021-03-09")],
                                     "release_id long, source_label string, source_url string, updated_at string")
    summ = summary.executive_summary(monthly, summary.select_release(releases.withColumn("updated_at", F.to_date("updated_at"))))
    found = {r.segment_label: r for r in summ.collect()}
    assert set(found) == {"International", "National"}
    one, two = found["International"], found["National"]
    assert (str(one.date), one.passengers, one.direct_flights, one.destinations, one.passengers_yoy_pct) == ("2020-02-01", 70_500, 4, 2, 74.07)
    assert (two.passengers, two.direct_flights, two.destinations, two.passengers_yoy_pct) == (1_000, 1, 1, -88.89)
    for row in found.values():
        assert (row.latest_data_month, row.covered_years, row.source_label, row.source_updated_at, row.source_url) == (
            "2020-02", "2019-2020", "new", "2021-03-09", "u2")
    # 70,500 + 1,000 passengers; two and one destinations; only the first route is both busy and moving.
    assert [str(v) for v in reports.overview_kpis(summ, monthly, alerts).first()] == ["2020-02", "71500", "5", "3", "1"]


def test_all_segments_at_once_equal_the_single_ones(spark):
    rows = (series([10000] * 12 + [50000, 60000]) + series([30000] * 12 + [90000], seg="NAT", dest="OUTRE-MER", cont="FRANCE")
            + series([7], start="201001", seg="CHARTER") + series([20000] * 12 + [1, 90000], dest="SALOA", seg="NAT2"))
    monthly, mon, alerts = tables(spark, rows)
    found = {r.segment: tuple(r)[1:] for r in reports.segment_kpis(monthly, mon).collect()}
    assert set(found) == {"Tous", "International", "National", "CHARTER", "NAT2"}
    for segment, figures in found.items():
        assert figures == tuple(reports.dashboard_kpis(monthly, mon, alerts, segment).first()), segment


def test_monthly_lists_are_cut_before_the_shuffle(spark):
    rows = [r for n in range(20) for r in series([100 * (n // 2)] * 2, dest=f"PLACE {n:02}")]
    _, mon, _ = tables(spark, rows)
    top = reports.monthly_top_destinations(mon)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # once per task, once per month
    found = [(str(r.date), r.position, r.destination) for r in top.orderBy("date", "position").collect()]
    order = sorted(range(20), key=lambda n: (-(n // 2), n))[:15]
    assert found == [(f"2019-0{m}-01", p, f"Place {n:02}") for m in (1, 2) for p, n in enumerate(order, 1)]
