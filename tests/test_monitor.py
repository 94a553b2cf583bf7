"""Route monitor on hand-computed single-route series."""

import math

import pytest

from routewatch.operators import cleaning, indicators, monitor
from tests.helpers import raw_table, series


def last_row(spark, rows):
    mon = monitor.destination_monitor(cleaning.traffic_master(raw_table(spark, rows)))
    return mon.orderBy("date").collect()[-1]


CASES = [
    ("inclusive volume and rise", [16000] * 12 + [20000], 25.0, 15.384615, "watch", "Hausse marquee vs N-1"),
    ("just under the volume", [10000] * 12 + [19999], 99.99, 6666 / 13333 * 100, "normal", "Hausse marquee vs N-1"),
    ("inclusive fall", [40000] * 12 + [30000], -25.0, -18.181818, "watch", "Baisse marquee vs N-1"),
    ("zero base", [0] + [30000] * 12, math.inf, 0.0, "watch", "Hausse marquee vs N-1"),
    ("zero over zero", [0] * 13, None, None, "normal", "RAS"),
    ("inclusive gap above", [22500, 22500, 30000], None, 20.0, "watch", "Au-dessus du rythme recent"),
    ("inclusive gap below", [27500, 27500, 20000], None, -20.0, "watch", "Sous le rythme recent"),
    ("too short", [20000, 90000], None, None, "normal", "RAS"),
]


@pytest.mark.parametrize("name,values,yoy,gap,level,reason", CASES, ids=[c[0] for c in CASES])
def test_series_cases(spark, name, values, yoy, gap, level, reason):
    r = last_row(spark, series(values))
    if yoy is None:
        assert r.passengers_yoy_pct is None
    else:
        assert r.passengers_yoy_pct == pytest.approx(yoy)
    if gap is None:
        assert r.rolling_gap_pct is None
    else:
        assert r.rolling_gap_pct == pytest.approx(gap, abs=1e-6)
    assert (r.alert_level, r.alert_reason) == (level, reason)


def test_missing_month_compares_twelve_rows_back(spark):
    values = [20000 + 1000 * i for i in range(14) if i != 5]
    r = last_row(spark, series(values, skip=("201906",)))
    assert str(r.date) == "2020-02-01" and r.passengers == 33000
    assert r.passengers_last_year == 20000 and r.passengers_yoy_pct == pytest.approx(65.0)
    assert r.rolling_gap_pct == pytest.approx(3.125)
    assert (r.alert_level, r.alert_reason) == ("watch", "Hausse marquee vs N-1")


def test_cut_off_comes_before_the_lag(spark):
    rows = series([10000] * 12 + [50000], start="201801")
    master = cleaning.traffic_master(raw_table(spark, rows))
    mon = monitor.destination_monitor(master).collect()
    assert len(mon) == 1 and mon[0].passengers_yoy_pct is None and mon[0].alert_reason == "RAS"
    monthly = indicators.monthly_indicators(master).orderBy("date").collect()
    assert monthly[-1].passengers_yoy_pct == 400.0


def test_continent_rows_share_one_series(spark):
    # One destination filed under two continents in 2019-03: two rows, ordered by continent.
    rows = series([1000, 1000, 1000]) + [series([7], start="201903", cont="AFRIQUE")[0]]
    mon = monitor.destination_monitor(cleaning.traffic_master(raw_table(spark, rows)))
    got = [(str(r.date), r.destination_continent, r.rolling_3m_passengers) for r in mon.orderBy("date", "destination_continent").collect()]
    assert got == [("2019-01-01", "Asie", None), ("2019-02-01", "Asie", None),
                   ("2019-03-01", "Afrique", pytest.approx(669.0)), ("2019-03-01", "Asie", pytest.approx(669.0))]


def test_latest_alerts_do_not_fall_back(spark):
    # Watched in 2020-01, quiet in the last month 2020-02: no alerts.
    rows = series([10000] * 12 + [50000, 10000])
    mon = monitor.destination_monitor(cleaning.traffic_master(raw_table(spark, rows)))
    assert monitor.latest_alerts(mon).count() == 0
    assert monitor.watch_history(mon).count() >= 1


def test_calendar_yoy_uses_the_same_month(spark):
    values = [20000 + 1000 * i for i in range(14) if i != 5]
    master = cleaning.traffic_master(raw_table(spark, series(values, skip=("201906",))))
    got = {str(r.date): r for r in monitor.calendar_yoy_monitor(master).collect()}
    assert got["2020-02-01"].passengers_last_year == 21000
    assert got["2020-01-01"].passengers_last_year == 20000
    assert got["2019-12-01"].passengers_last_year is None


def test_lag_gap_audit_flags_gapped_bases(spark):
    values = [20000 + 1000 * i for i in range(14) if i != 5]
    master = cleaning.traffic_master(raw_table(spark, series(values, skip=("201906",))))
    audit = monitor.lag_gap_audit(monitor.route_sums(master)).collect()
    assert [(str(r.date), str(r.base_date), r.months_back) for r in audit] == [("2020-02-01", "2019-01-01", 13)]


def test_route_lifecycle_counts_gaps_and_empty_months(spark):
    values = [20000 + 1000 * i for i in range(14) if i != 5]
    values[2] = 0
    master = cleaning.traffic_master(raw_table(spark, series(values, skip=("201906",))))
    r = monitor.route_lifecycle(master).first()
    assert (str(r.first_month), str(r.last_month), r.months_active, r.months_missing, r.zero_months) == (
        "2019-01-01", "2020-02-01", 13, 1, 1)


def test_segment_share(spark):
    rows = series([300] * 2) + series([100] * 2, seg="NAT", dest="OUTRE-MER")
    monthly = indicators.monthly_indicators(cleaning.traffic_master(raw_table(spark, rows)))
    got = {(str(r.date), r.segment_label): r.share_pct for r in indicators.segment_share(monthly).collect()}
    assert got[("2019-01-01", "International")] == 75.0 and got[("2019-02-01", "National")] == 25.0


def test_watch_streaks(spark):
    # Quiet for a year, then three rising months that stay on watch.
    rows = series([10000] * 12 + [50000, 60000, 70000])
    mon = monitor.destination_monitor(cleaning.traffic_master(raw_table(spark, rows)))
    got = monitor.watch_streaks(mon).collect()
    assert [(str(r.date), r.watch_streak) for r in got] == [("2020-03-01", 3)]
