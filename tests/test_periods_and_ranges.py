"""Stored destination summaries and per-route alert ranges on made-up records."""

import datetime as dt
import math
import random

from routewatch.operators import cleaning, period_destinations as periods, usual_range
from tests.conftest import rows_of
from tests.helpers import months, raw_table, record


def master(spark, rows):
    return cleaning.traffic_master(raw_table(spark, rows))


def test_summaries_grow_by_loads_and_answer_any_period(spark, scratch):
    rng = random.Random(2)
    rows = [record(rng.choice(months("201711", 30)), 5, seg=rng.choice(["INTL", "NAT", "CHARTER"]), dest=f"PLACE {rng.randrange(40)}")
            for _ in range(300)]
    loads = [rows[:120], rows[120:], rows[:50]]  # the last load repeats records of the first
    for load in loads:
        stored = periods.add_records(master(spark, load), scratch)
    facts = [(r.date, r.segment_label, r.destination) for r in master(spark, rows).collect()]
    assert sorted((r.date, r.segment_label) for r in stored.collect()) == sorted({f[:2] for f in facts})
    for first, last, segments in ((dt.date(2018, 2, 1), dt.date(2019, 1, 1), None), (dt.date(2017, 11, 1), dt.date(2018, 1, 1), ["National", "CHARTER"])):
        want = {f[2] for f in facts if first <= f[0] <= last and (segments is None or f[1] in segments)}
        assert periods.destinations_between(stored, first, last, segments).first()[0] == len(want)
    assert periods.destinations_between(stored, dt.date(1999, 1, 1), dt.date(1999, 12, 1)).count() == 0


def test_large_sets_stay_within_the_error_bound(spark):
    facts = spark.range(60_000).selectExpr("date'2020-01-01' + interval 1 month * (id % 24) as date", "'International' as segment_label",
                                           "cast(id % 30000 as string) as destination").withColumn("date", periods.F.to_date("date"))
    found = periods.year_spans(periods.month_summaries(facts)).collect()
    exact = {(2020, 2020): 15_000, (2021, 2021): 15_000, (2020, 2021): 30_000}
    assert len(found) == 6
    assert all(abs(r.destinations / exact[r.first_year, r.last_year] - 1) < 0.1 for r in found)


def test_usual_range_against_a_plain_version(spark):
    rng, rows, want = random.Random(3), [], []
    for dest, swing in (("CALM", 0.03), ("RESTLESS", 0.9)):
        values = {p: 0 if rng.random() < 0.04 else int(40_000 * (1 + rng.uniform(-swing, swing))) for p in months("201001", 90)}
        for gap in rng.sample(sorted(values), 5):
            del values[gap]
        rows += [record(p, v, dest=dest) for p, v in values.items()]
        earlier = []
        for p, v in values.items():
            last = values.get(f"{int(p[:4]) - 1}{p[4:]}")
            if last is None or last == v == 0:
                continue
            change = math.inf if last == 0 else (v - last) / last * 100
            ranked = sorted(earlier)
            if len(ranked) >= 24 and v >= 20_000:
                low, high = (next(c for c in ranked if 100 * sum(x <= c for x in ranked) >= share * len(ranked)) for share in (5, 95))
                if change < low or change > high:
                    want.append((dt.date(int(p[:4]), int(p[4:]), 1), "International", "Metropole", dest.title(), float(v), change, low, high))
            earlier.append(change)
    assert len(want) >= 3
    assert rows_of(usual_range.usual_range_alerts(master(spark, rows)).collect()) == rows_of(want)
