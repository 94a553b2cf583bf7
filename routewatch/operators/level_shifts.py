"""Months in which a route's traffic moved to a lasting new level.

Traffic is compared on a logarithmic scale without each calendar month's usual
height, so seasons and the size of a route don't count.  The months are then
split into levels at least total cost: squared distances from the levels' means,
and a price per further level that follows from the series' own noise.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from routewatch import config as C
from routewatch.operators.history import every_month, series_months
from routewatch.operators.monitor import latest_date

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_MONTHS = 12             # length of the shortest level
PRICE = 3.0                   # price of a further level, in units of ln(months) times the noise
TIE = 1e-9                    # costs this close count as equal


def split_levels(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """First positions of all levels after the first in the cheapest split.

    The search is exact: from the end backwards, it finds the cheapest split of
    every remainder.  Of equally cheap splits the one with fewer levels wins,
    then the one whose first differing change is earlier.
    """
    n = len(values)
    if n < 2 * least:
        return []
    price = PRICE * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values * values))
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        size = ends - start
        costs = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / size + price + cost[ends]
        equal = ends[costs <= costs.min() + TIE]
        best = equal[np.argmin(levels[equal])]
        cost[start], levels[start], following[start] = costs[ends == best][0], levels[best] + 1, best
    changes, at = [], following[0]
    while at < n:
        changes.append(int(at))
        at = following[at]
    return changes


@F.pandas_udf(ArrayType(IntegerType()))
def _level_starts(values: pd.Series) -> pd.Series:
    return values.map(lambda v: [0, *split_levels(np.asarray(v, float)), len(v)])


def level_shifts(master: DataFrame) -> DataFrame:
    """One row per lasting change of a route's level, with the mean monthly passengers before and after.

    Months run from the route's first record to the latest month of all routes;
    those without records count 0.  Routes of fewer than 24 months have no rows.
    A series is gathered into one row, which holds a value per calendar month.
    """
    month = Window.partitionBy(*C.SERIES_KEYS, F.month("date"))
    height = F.log1p(F.greatest("passengers", F.lit(0.0)))
    months = (every_month(series_months(master), latest_date(master))
              .withColumn("height", height).withColumn("value", F.col("height") - F.avg("height").over(month)))
    series = (months.groupBy(*C.SERIES_KEYS).agg(F.sort_array(F.collect_list(F.struct("date", "value", "passengers"))).alias("months"))
              .where(F.size("months") >= 2 * LEAST_MONTHS))
    levels = series.withColumn("starts", _level_starts("months.value")).where(F.size("starts") > 2)

    def mean(first, end):
        passengers = F.slice("months.passengers", first + 1, end - first)
        return F.aggregate(passengers, F.lit(0.0), lambda a, b: a + b) / (end - first)

    places = F.explode(F.sequence(F.lit(1), F.size("starts") - 2)).alias("place")
    before, start, end = (F.get("starts", F.col("place") + k) for k in (-1, 0, 1))
    return levels.select("*", places).select(
        F.get("months.date", start).alias("date"), "segment_label", "origin_zone", "destination",
        mean(before, start).alias("passengers_before"), mean(start, end).alias("passengers_after"))
