"""Long-run views of each route series: falls and recoveries, and expected traffic.

A series is a route of one segment with its continents merged.  Records are
first summed per series and month, so what is then grouped by series has at
most one row per calendar month, however busy the route is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window, functions as F

from routewatch import config as C
from routewatch.operators.monitor import latest_date

YEAR = 12                     # months of a yearly level, and of the period compared with expectations
TREND_MONTHS = 3              # months compared with the same ones a year earlier for a route's trend
TREND_LIMITS = (0.5, 2.0)     # bounds of that trend
WEIGHT_STEPS = 4              # the forecast's weights are multiples of one quarter


def series_months(master: DataFrame) -> DataFrame:
    """Passengers per series and month."""
    return master.groupBy(*C.SERIES_KEYS, "date").agg(F.sum("passengers").alias("passengers"))


def every_month(months: DataFrame, end: Column) -> DataFrame:
    """The series with all months from their first one to ``end``; those without a row count 0."""
    following = F.lead("date").over(Window.partitionBy(*C.SERIES_KEYS).orderBy("date"))
    last = F.add_months(F.coalesce(following, F.add_months(end, 1)), -1)
    spread = months.withColumn("last", last).select(
        *C.SERIES_KEYS, "passengers", F.posexplode(F.expr("sequence(date, last, interval 1 month)")).alias("gap", "date"))
    return spread.select(*C.SERIES_KEYS, "date", F.when(F.col("gap") == 0, F.col("passengers")).otherwise(0.0).alias("passengers"))


def traffic_recovery(master: DataFrame) -> DataFrame:
    """Per series, the deepest fall of twelve-month traffic from its peak, and when it regained the peak.

    Series shorter than twelve months, and those that never fell, have no row.
    """
    series = Window.partitionBy(*C.SERIES_KEYS)
    by_date = series.orderBy("date")
    year = by_date.rowsBetween(1 - YEAR, Window.currentRow)
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (every_month(series_months(master), latest_date(master))
              .select(*C.SERIES_KEYS, "date", F.count(F.lit(1)).over(year).alias("months"), F.sum("passengers").over(year).alias("level"))
              .where(F.col("months") == YEAR))
    # Of equal levels the earliest month is the peak, of equal falls the earliest month is the trough.
    peaks = levels.withColumn("peak", F.max(F.struct("level", (-F.unix_date("date")).alias("earliness"), "date")).over(upto))
    fall = F.col("peak.level") - F.col("level")
    troughs = peaks.withColumn("trough", F.min(F.struct((-fall).alias("change"), "date", "level", "peak")).over(series))
    regained = (F.col("date") > F.col("trough.date")) & (F.col("level") >= F.col("trough.peak.level"))
    found = (troughs.where(F.col("trough.change") < 0).groupBy(*C.SERIES_KEYS)
             .agg(F.first("trough").alias("trough"), F.min(F.when(regained, F.col("date"))).alias("recovery_date")))
    peak = F.col("trough.peak.level")
    return found.select(
        *C.SERIES_KEYS, F.col("trough.peak.date").alias("peak_date"), peak.alias("peak_passengers"),
        F.col("trough.date").alias("trough_date"), F.col("trough.level").alias("trough_passengers"),
        F.when(peak > 0, -F.col("trough.change") / peak * 100).alias("drop_pct"), "recovery_date")


def _forecast_inputs(master: DataFrame) -> DataFrame:
    """Per series and month of the last two years: its passengers, and three forecasts made before that year.

    ``start`` is 0 for the twelve months up to the latest one and 12 for those
    before.  The forecasts are last year's month, that month with the route's
    recent trend, and the mean month of last year.
    """
    ago = F.months_between(latest_date(master), "date").cast("int")
    history = (series_months(master).withColumn("ago", ago).where(F.col("ago") < 3 * YEAR + TREND_MONTHS)
               .groupBy(*C.SERIES_KEYS).agg(F.map_from_entries(F.collect_list(F.struct("ago", "passengers"))).alias("past")))

    def months(first: Column, count: int) -> Column:
        return F.transform(F.sequence(first, first + count - 1), lambda n: F.coalesce(F.try_element_at("past", n), F.lit(0.0)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    low, high = TREND_LIMITS
    recent, earlier = total(F.slice("last_year", 1, TREND_MONTHS)), total(months(F.col("start") + 2 * YEAR, TREND_MONTHS))
    trend = F.when(earlier > 0, F.least(F.lit(high), F.greatest(F.lit(low), recent / earlier))).otherwise(1.0)
    return (history.withColumn("start", F.explode(F.array(F.lit(0), F.lit(YEAR))))
            .withColumn("last_year", months(F.col("start") + YEAR, YEAR))
            .where(F.exists("last_year", lambda p: p != 0))
            .withColumns({"this_year": months(F.col("start"), YEAR), "trend": trend, "mean": total(F.col("last_year")) / YEAR})
            .select(*C.SERIES_KEYS, "start", "trend", "mean", F.posexplode(F.arrays_zip("this_year", "last_year")).alias("ago", "month"))
            .select(*C.SERIES_KEYS, "start", "ago", F.col("month.this_year").alias("passengers"),
                    F.array("month.last_year", F.col("month.last_year") * F.col("trend"), "mean").alias("forecasts")))


def _blend(weights: list[Column]) -> Column:
    return F.greatest(F.lit(0.0), sum((w * F.col("forecasts")[i] for i, w in enumerate(weights)), F.lit(0.0)))


def expected_traffic(master: DataFrame) -> DataFrame:
    """Each route's last twelve months beside the passengers that earlier history lets expect.

    The expectation blends three forecasts.  Its weights are those with the
    least total error over the twelve months before, which were forecast the
    same way from the history before them; last year's month alone is one of
    the choices, and the one taken when there is no such history.  Routes
    without passengers in those twelve months have no rows.
    """
    inputs = _forecast_inputs(master)
    grid = sorted((w for w in product(range(WEIGHT_STEPS + 1), repeat=3) if sum(w) == WEIGHT_STEPS), reverse=True)
    choices = [[F.lit(part / WEIGHT_STEPS) for part in parts] for parts in grid]
    errors = [F.coalesce(F.sum(F.abs(F.col("passengers") - _blend(w))), F.lit(0.0)) for w in choices]
    best = (inputs.where(F.col("start") == YEAR)
            .agg(F.array_min(F.array(*(F.struct(e.alias("error"), F.lit(i).alias("place"), F.array(*w).alias("weights"))
                                       for i, (e, w) in enumerate(zip(errors, choices))))).alias("best")))
    expected = (inputs.where(F.col("start") == 0)
                .withColumn("weights", best.select("best.weights").scalar())
                .withColumn("expected_passengers", _blend([F.col("weights")[i] for i in range(3)])))
    deviation = (F.col("passengers") - F.col("expected_passengers")) / F.col("expected_passengers") * 100
    return expected.select(F.add_months(latest_date(master), -F.col("ago")).alias("date"), *C.SERIES_KEYS, "passengers",
                           "expected_passengers", F.when(F.col("expected_passengers") != 0, deviation).alias("deviation_pct"))
