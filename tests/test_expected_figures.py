"""Tables and exports against figures worked out by hand (all records made up)."""

import csv
import datetime
from glob import glob

from routewatch.operators import cleaning, indicators, reports, summary
from tests.helpers import raw_table, record

ALERTS = ("date string, origin_zone string, destination string, destination_continent string, segment_label string, "
          "passengers double, direct_flights double, passengers_yoy_pct double, rolling_gap_pct double, alert_reason string")
RELEASES = "release_id long, source_label string, source_url string, updated_at date"


def alerts(spark):
    rows = [("B", "National", 30000.0, 5.0), ("A", "National", 30000.0, None), ("C", "International", 40000.0, -50.0),
            ("D", "National", 30000.0, float("inf"))]
    return spark.createDataFrame(
        [("2024-12-01", "Metropole", d, "Asie", s, p, 1.0, y, None, "reason") for d, s, p, y in rows], ALERTS)


def releases(spark):
    return spark.createDataFrame([(1, "old", "u1", datetime.date(2024, 1, 5)), (2, "new", "u2", datetime.date(2025, 1, 7))], RELEASES)


def listed(df, *columns):
    return [tuple(r[c] for c in columns) for r in sorted(df.collect(), key=lambda r: r.position)]


def test_alerts_by_volume_put_a_missing_change_last(spark):
    assert listed(reports.alerts_by_volume(alerts(spark)), "position", "destination") == [(1, "C"), (2, "D"), (3, "B"), (4, "A")]
    table = reports.alert_table(alerts(spark), "National")
    assert listed(table, "position", "destination") == [(1, "D"), (2, "B"), (3, "A")]
    assert table.columns == ["position", *reports.ALERT_PROJECTION]


def test_busiest_routes_break_ties_by_name(spark):
    assert listed(reports.top_k_passengers(alerts(spark).where("segment_label = 'National'"), 2), "destination") == [("A",), ("B",)]


def test_repeats_count_in_row_counts_but_not_in_destinations(spark):
    rows = [record("202401", 10), record("202401", 10), record("202401", 5, dest="uranie"), record("202401", 1, dest="ALPHA")]
    master = cleaning.traffic_master(raw_table(spark, rows))
    assert tuple(summary.row_counts(master, alerts(spark)).first()) == (4, 4)
    assert tuple(summary.row_counts(cleaning.route_months(master), alerts(spark)).first()) == (4, 4)
    found = indicators.monthly_distinct_destinations(master).collect()
    assert [(str(r.date), r.destinations) for r in found] == [("2024-01-01", 2)]


def test_release_is_stamped_on_every_month(spark):
    monthly = spark.createDataFrame([(1,), (2,)], "passengers int")
    stamped = lambda release_id: {tuple(r)[1:] for r in summary.provenance_columns(
        monthly, summary.select_release(releases(spark), release_id)).collect()}
    assert stamped(None) == {("new", "2025-01-07", "u2")} and stamped(1) == {("old", "2024-01-05", "u1")}


def test_last_month_label(spark):
    rows = spark.createDataFrame([("2024-11",), ("2024-12",)], "latest_data_month string")
    assert tuple(summary.latest_month_label(rows).first()) == ("2024-12",)


def test_quarantine_gives_the_first_reason(spark):
    rows = [record("202401", "n/d", seg=None), record("202401", "n/d", dest="_TOTAL"), record("202401", "n/d"),
            record("202401", "12"), record("202401", None)]
    found = cleaning.record_quarantine(raw_table(spark, rows))
    assert sorted(r.reason for r in found.collect()) == ["missing_segment", "total_row", "unreadable_measure"]
