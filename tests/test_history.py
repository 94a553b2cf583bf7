"""Falls, recoveries and expected traffic of routes, and the star schema, on hand-built records."""

import datetime

from pyspark.sql import functions as F

from routewatch.operators import cleaning, history
from routewatch.plans import star_schema
from routewatch.sources import published
from tests.helpers import raw_table, series

DATE = datetime.date


def master(spark, rows):
    return cleaning.traffic_master(raw_table(spark, rows))


def test_fall_and_recovery(spark):
    # A year of 10, a year of 4, then 20: the level falls from 120 to 48 and passes 120 again in the eighth month of 20.
    rows = series([10] * 12 + [4] * 12 + [20] * 12) + series([5] * 36, dest="STEADY")
    found = history.traffic_recovery(master(spark, rows)).collect()
    assert [tuple(r) for r in found] == [
        ("Metropole", "Uranie", "International", DATE(2019, 12, 1), 120.0, DATE(2020, 12, 1), 48.0, 60.0, DATE(2021, 5, 1))]


def test_closed_route_falls_to_zero_and_short_series_have_no_row(spark):
    rows = series([10] * 12) + series([1] * 30, dest="OTHER") + series([9, 1, 1], start="202104", dest="NEW")
    found = history.traffic_recovery(master(spark, rows)).collect()
    assert [(r.destination, r.trough_date, r.trough_passengers, r.drop_pct, r.recovery_date) for r in found] == [
        ("Uranie", DATE(2020, 12, 1), 0.0, 100.0, None)]


def test_expected_traffic_of_a_seasonal_route_is_last_year(spark):
    year = [100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1100, 1200]
    rows = series(year * 4, start="201901") + series([7] * 12, start="201901", dest="CLOSED")
    found = history.expected_traffic(master(spark, rows)).orderBy("date").collect()
    assert [(r.date, r.passengers, r.expected_passengers, r.deviation_pct) for r in found] == [
        (DATE(2022, m, 1), float(p), float(p), 0.0) for m, p in enumerate(year, 1)]


def test_expectation_ignores_the_compared_months(spark):
    before = [50 + 7 * (i % 5) for i in range(36)]
    one, other = (history.expected_traffic(master(spark, series(before + last))).select("date", "expected_passengers")
                  for last in ([60] * 12, [0] * 11 + [900]))
    assert sorted(one.collect()) == sorted(other.collect())


def test_expected_traffic_without_history(spark):
    assert history.expected_traffic(master(spark, series([5] * 12))).count() == 0
    found = history.expected_traffic(master(spark, series([5] * 13))).collect()
    assert len(found) == 12 and {r.expected_passengers for r in found} == {0.0, 5.0}
    assert {r.deviation_pct for r in found} == {None, 0.0}


def test_star_schema_keeps_route_keys(spark, scratch):
    first = series([1, 2, 3], skip=("201902",)) + series([5], dest="OTHER")
    star_schema.publish_star_schema(spark, master(spark, first), scratch)
    keys = {r.destination: r.route_key for r in published.read_table(spark, scratch, "routes").collect()}
    more = first + series([7], start="202001", dest="NEW") + series([1], dest="OTHER")
    facts = star_schema.publish_star_schema(spark, master(spark, more), scratch)
    again = {r.destination: r.route_key for r in published.read_table(spark, scratch, "routes").collect()}
    assert {d: again[d] for d in keys} == keys and set(again) == {"Uranie", "Other", "New"}
    assert len(set(again.values())) == 3
    assert published.read_table(spark, scratch, "months").count() == 13
    assert set(published.read_table(spark, scratch, "facts").columns) == {
        "month_key", "route_key", "passengers", "commercial_units", "direct_flights"}
    assert facts.where(F.col("destination") == "Other").first().passengers == 6
    assert facts.agg(F.sum("passengers")).first()[0] == 19
