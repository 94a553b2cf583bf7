"""Distinct destinations of any period, told from stored summaries.

One theta sketch per month and segment stands for the set of its destinations.
Sketches merge, so any span of months and any set of segments is answered
without its records, and a destination counts once however many of them it is
in.  Sets of up to ``2 ** LOG_ENTRIES`` destinations are counted exactly; larger
ones are estimated with a standard error of about 1.6 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from routewatch import config as C
from routewatch.sources.published import latest_run, publish, read_table

SUMMARIES = "destination_summaries"
LOG_ENTRIES = 12


def month_summaries(master: DataFrame) -> DataFrame:
    """One sketch of the destination texts per month and segment; repeated records change nothing."""
    return master.groupBy("date", "segment_label").agg(F.theta_sketch_agg("destination", LOG_ENTRIES).alias("summary"))


def add_records(master: DataFrame, root: str) -> DataFrame:
    """Add new master rows to the summaries stored under ``root`` and return all summaries.

    Records for months already stored, late ones too, merge into their summary,
    and no earlier record is read.  Adding the same rows again changes nothing,
    so a load that stopped can be repeated.
    """
    spark, fresh = master.sparkSession, month_summaries(master)
    if latest_run(spark, root, SUMMARIES):
        fresh = _merged(read_table(spark, root, SUMMARIES).unionByName(fresh), "date", "segment_label")
    publish({SUMMARIES: fresh}, root)
    return read_table(spark, root, SUMMARIES)


def _merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.theta_union_agg("summary", LOG_ENTRIES).alias("summary"))


def _count() -> Column:
    return F.greatest(F.round(F.theta_sketch_estimate("summary")).cast("long"), F.lit(1)).alias("destinations")


def destinations_between(summaries: DataFrame, first: dt.date, last: dt.date, segments: list[str] | None = None) -> DataFrame:
    """The number of destinations with a record from month ``first`` to month ``last``, in any of ``segments`` (all if None).

    A period without records gives no row.
    """
    chosen = summaries.where(F.col("date").between(first, last))
    if segments is not None:
        chosen = chosen.where(F.col("segment_label").isin(segments))
    return _merged(chosen, F.lit(0).alias("all")).select(_count())


def year_spans(summaries: DataFrame) -> DataFrame:
    """Destinations of every span of whole years, per segment and for all together.

    Months merge into years first, so a span merges one summary per year.
    """
    segments = F.explode(F.array("segment_label", F.lit(C.ALL_SEGMENTS))).alias("segment")
    years = _merged(summaries.select(F.year("date").alias("year"), segments, "summary"), "year", "segment")
    low, high = (summaries.select(f(F.year("date"))).scalar() for f in (F.min, F.max))
    spans = (years.withColumn("first_year", F.explode(F.sequence(low, "year")))
             .withColumn("last_year", F.explode(F.sequence(F.col("year"), high))))
    return _merged(spans, "first_year", "last_year", "segment").select("first_year", "last_year", "segment", _count())


def period_destinations(spark: SparkSession, master: DataFrame, root: str) -> DataFrame:
    """Store the summaries of all records, then answer every span of whole years from them alone."""
    return year_spans(add_records(master, root))
