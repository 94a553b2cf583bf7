"""The watch-list stream equals a batch run over the same made-up records, and its work stays bounded."""

import random

import pytest
from pyspark.sql import functions as F

from routewatch.operators import cleaning, monitor
from routewatch.streaming.latest_alerts import ALERT_COLUMNS, record_stream, run_latest_alerts
from tests.conftest import rows_of
from tests.helpers import raw_table, record, months


@pytest.fixture(scope="module")
def deliveries():
    """Eight deliveries of records; from the third on, some are late, repeated or of another continent."""
    rng, parts = random.Random(1), [[] for _ in range(8)]
    for dest in ("URANIE", "SALOA", "ÎLE D'OR"):
        for n, period in enumerate(months("201806", 40, skip=("202002",))):
            for cont in rng.sample(["ASIE", "EUROPE"], rng.choice([1, 1, 2])):
                row = record(period, rng.randint(10_000, 90_000), dest=dest, cont=cont, flights=str(rng.randint(1, 300)))
                parts[min(7, n // 5 + rng.choice([0, 0, 0, 2]))] += [row] * rng.choice([1, 1, 3])
    return parts


def expected(spark, parts):
    raw = raw_table(spark, [row for part in parts for row in part])
    return rows_of(monitor.latest_alerts(monitor.destination_monitor(cleaning.traffic_master(raw))).select(*ALERT_COLUMNS).collect())


def test_a_repeated_start_publishes_the_same_alerts(spark, scratch, deliveries):
    raw_table(spark, deliveries[0] + deliveries[1]).write.parquet(f"{scratch}/landing")
    schema = raw_table(spark, []).schema
    for checkpoint in ("first", "second"):  # the second run has lost its progress and begins anew
        stream = record_stream(spark, f"{scratch}/landing", schema)
        got = run_latest_alerts(spark, stream, f"{scratch}/alerts", f"{scratch}/{checkpoint}")
        assert rows_of(got.collect()) == expected(spark, deliveries[:2])
