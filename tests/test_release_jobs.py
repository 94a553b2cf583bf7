"""Jobs over successive releases, on made-up archives of three releases."""

import os

import pytest
from pyspark.sql import functions as F

from routewatch.operators import cleaning, monitor, releases as rel
from routewatch.plans import releases as jobs
from tests.helpers import raw_table, series
from tests.test_archives import HEAD, make_zip


def lines(year, values):
    return "".join(f"{year}{m:02d};INTL;MÉTROPOLE;URANIE;ASIE;{v};1;1;1\n" for m, v in enumerate(values, 1))


@pytest.fixture
def delivered(spark):
    members = [
        {"2019.csv": lines(2019, [100]), "2020.csv": lines(2020, [10, 20]), "2021.csv": lines(2021, [5])},
        # 2019 returns with its lines, 2020 is revised, 2021 withdrawn, 2022 new.
        {"2019.csv": lines(2019, [100]), "2020.csv": lines(2020, [10, 25]), "2022.csv": lines(2022, [7, 8, 9])},
    ]
    blobs = [make_zip({name: f"{HEAD}\n{body}" for name, body in m.items()}) for m in members]
    archives = spark.createDataFrame([(f"r{i}/lot.zip", i, len(b), bytearray(b)) for i, b in enumerate(blobs, 1)],
                                     "path string, release_id long, length long, content binary")
    releases = spark.createDataFrame([(i, f"r{i}", f"u{i}", f"202{i}-01-01") for i in (1, 2)] + [(9, "r9", "u9", "2019-01-01")],
                                     "release_id long, source_label string, source_url string, updated_at string")
    return archives, releases.withColumn("updated_at", F.to_date("updated_at"))


def test_upgrade_from_nothing_adds_every_year(spark, delivered, scratch):
    found = jobs.release_upgrade(spark, *delivered, scratch, release_id=1).collect()
    assert {(r.year, r.status, r.rows_before) for r in found} == {(y, "added", 0) for y in (2019, 2020, 2021)}


def test_backfill_keeps_the_last_runs(spark, delivered, scratch):
    rows = jobs.release_backfill(spark, *delivered, f"{scratch}/one").collect()
    assert {(r.release_id, r.table_name): r.rows for r in rows} == {
        (2, "traffic_master"): 6, (2, "monthly_indicators"): 6, (2, "destination_monitor"): 6,
        (2, "latest_alerts"): 0, (2, "executive_summary"): 1}
    assert len(os.listdir(f"{scratch}/one/traffic_master")) == 1
    both = jobs.release_backfill(spark, *delivered, f"{scratch}/two", keep=2).collect()
    assert {r.release_id for r in both} == {1, 2} and len(both) == 10
    with pytest.raises(ValueError):
        jobs.release_backfill(spark, *delivered, f"{scratch}/none", keep=0)


def test_alert_revisions(spark):
    def watch(values):
        return monitor.destination_monitor(cleaning.traffic_master(raw_table(spark, values)))
    old = watch(series([30000] * 12 + [60000]) + series([30000] * 13, dest="CALM"))
    new = watch(series([30000] * 13) + series([30000] * 12 + [60000, 90000], dest="CALM"))
    got = {r.destination: tuple(r)[5:] for r in rel.alert_revisions(old, new).collect()}
    assert got == {
        "Uranie": ("watch", "normal", "Hausse marquee vs N-1", "RAS", 60000.0, 30000.0),
        "Calm": ("normal", "watch", "RAS", "Hausse marquee vs N-1", 30000.0, 60000.0)}
    assert rel.alert_revisions(old, new.limit(0)).count() == 0
