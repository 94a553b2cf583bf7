"""Level changes, similar names and published versions, each against a plain version on made-up rows."""

import datetime as dt
import random
import unicodedata
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewatch.operators import cleaning, level_shifts as levels, similar_destinations as names
from routewatch.plans import vintages
from tests.conftest import rows_of
from tests.helpers import months, raw_table, record


def plain_split(values, least):
    """The cheapest of all splits, one by one."""
    n = len(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for count in range(n // least):
        for cuts in combinations(range(least, n), count):
            ends = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + price * count
                found.append((round(cost, 7), count, list(cuts)))
    return min(found)[2]


def test_split_is_the_cheapest_of_all():
    rng, several = np.random.default_rng(1), 0
    for _ in range(150):
        size = rng.integers(6, 15)
        values = np.cumsum(rng.normal(size=size) * (rng.random(size) < 0.3)) * 6 + rng.normal(size=size) * rng.choice([0.0, 0.5])
        want = plain_split(values, 3)
        assert levels.split_levels(values, 3) == want
        several += len(want) > 1
    assert several > 10
    assert levels.split_levels(np.ones(30)) == [] and levels.split_levels(np.arange(23.0)) == []


def test_level_shifts_of_routes(spark):
    rng, rows = random.Random(4), []
    for n, period in enumerate(months("201501", 72)):
        season = 1.5 if period.endswith("07") else 1.0
        rows.append(record(period, int(season * (10_000 if n < 30 else 30_000) * rng.uniform(0.95, 1.05)), dest="MOVED"))
        rows.append(record(period, int(season * (20_000 if n != 40 else 2_000) * rng.uniform(0.95, 1.05)), dest="BLIP"))
        if n < 36:
            rows += [record(period, 5_000, dest="CLOSED", cont=c) for c in ("ASIE", "EUROPE")]
        if n >= 50:
            rows.append(record(period, 100 * n, dest="YOUNG"))
    found = {r.destination: r for r in levels.level_shifts(cleaning.traffic_master(raw_table(spark, rows))).collect()}
    assert {d: r.date for d, r in found.items()} == {"Moved": dt.date(2017, 7, 1), "Closed": dt.date(2018, 1, 1)}
    assert (found["Closed"].passengers_before, found["Closed"].passengers_after) == (10_000, 0)
    assert 2.5 < found["Moved"].passengers_after / found["Moved"].passengers_before < 3.5


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
    return a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:]


def test_similar_names_match_comparing_all(spark):
    rng = random.Random(5)
    texts = {"", " ", "e", "É", "É", "a  b", "a b", "ab", " ab", "x" * 300, "x" * 299 + "y"}
    texts |= {"".join(rng.choices("aeéE ", k=rng.randint(1, 5))) for _ in range(150)}
    counted = {t: rng.randint(1, 3) for t in texts}
    rows = spark.createDataFrame([(t, "clash") for t, n in counted.items() for _ in range(n)], "destination string, plain string")

    def bare(text):
        kept = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
        return " ".join(kept.lower().split())
    want = []
    for a, b in combinations(sorted(texts), 2):
        if bare(a) == bare(b) or one_edit(bare(a), bare(b)):
            want.append((a, b, int(bare(a) != bare(b)), counted[a], counted[b]))
    assert rows_of(names.similar_destinations(rows).collect()) == rows_of(want)


def plain_versions(releases):
    """Runs of equal sums per route and month over the releases, in order."""
    found, ids = [], [i for i, _, _ in releases]
    for key in sorted({k for _, _, sums in releases for k in sums}):
        runs = []
        for at, (_, _, sums) in enumerate(releases):
            if key in sums and runs and runs[-1][1] == at - 1 and releases[at - 1][2].get(key) == sums[key]:
                runs[-1][1] = at
            elif key in sums:
                runs.append([at, at])
        for first, last in runs:
            found.append((*key, ids[first], ids[last], releases[first][1],
                          releases[last + 1][1] if last + 1 < len(releases) else None, *releases[first][2][key]))
    return found


@pytest.fixture(scope="module")
def releases():
    rng, found, sums = random.Random(6), [], {}
    for at in range(4):
        for month in range(1, 13):
            for dest in ("Salo", "Urani"):
                key = (dt.date(2020, month, 1), "International", "Metropole", dest)
                act = rng.random()
                if act < 0.2:
                    sums.pop(key, None)
                elif act < 0.6 or at == 0:
                    sums[key] = (float(rng.randint(1, 3)), float(rng.randint(1, 2)))
        found.append(([3, 7, 5, 9][at], dt.date(2024, [1, 2, 2, 5][at], 1), dict(sums)))
    return sorted(found, key=lambda r: (r[1], r[0]))


def test_versions_match_a_plain_comparison(spark, scratch, releases):
    columns = "date date, segment_label string, origin_zone string, destination string, passengers double, direct_flights double"
    for release_id, day, sums in releases:
        rows = [(*k, v / 2, f) for k, (v, f) in sums.items()] + [(*k, v / 2, 0.0) for k, (v, _) in sums.items()]
        master = spark.createDataFrame(rows, columns)
        if release_id == 5:  # a load that stops before its commit leaves rows that nobody reads
            master.limit(3).select(*vintages.KEYS, *vintages.SUMS).write.parquet(f"{scratch}/{vintages.STARTS}/run=stopped")
        for _ in range(2):  # the second time changes nothing
            vintages.load_release(spark, master, release_id, day, scratch)
    versions = vintages.Log(spark, scratch).versions()
    assert rows_of(versions.collect()) == rows_of(plain_versions(releases))
    for day in (dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 20), dt.date(2025, 1, 1)):
        known = [sums for _, published, sums in releases if published <= day]
        want = [(*k, *v) for k, v in known[-1].items()] if known else []
        assert rows_of(vintages.known_on(versions, day).collect()) == rows_of(want)
    with pytest.raises(ValueError):
        vintages.load_release(spark, master, 1, dt.date(2020, 1, 1), scratch)
