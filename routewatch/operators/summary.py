"""Executive summary, provenance, coverage and run figures.

Every figure here is a one-row aggregate.  Values of one row (a release's
provenance, a latest month, a count) are attached to other rows as
uncorrelated scalar subqueries, evaluated once, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from routewatch.functions import format_month
from routewatch.operators.monitor import latest_date

PROVENANCE = ("source_label", "source_updated_at", "source_url")


def coverage_range(master: DataFrame) -> DataFrame:
    """First and last year, and the ``first-last`` label; NULLs on empty input."""
    agg = master.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    label = F.when(F.col("first_year").isNotNull(),
                   F.concat_ws("-", F.col("first_year").cast("string"), F.col("last_year").cast("string")))
    return agg.select(F.col("first_year").cast("int"), F.col("last_year").cast("int"), label.alias("covered_years"))


def select_release(releases: DataFrame, release_id: int | None = None) -> DataFrame:
    """One release row: the given id, or the latest publication by ``updated_at``."""
    if release_id is not None:
        chosen = releases.where(F.col("release_id") == F.lit(release_id))
    else:
        chosen = releases.orderBy(F.col("updated_at").desc(), F.col("release_id").desc())
    return chosen.limit(1)


def release_stamp(release: DataFrame) -> DataFrame:
    """The three provenance values of one release row."""
    return release.select(
        "source_label",
        F.date_format("updated_at", "yyyy-MM-dd").alias("source_updated_at"),
        "source_url",
    )


def with_stamp(df: DataFrame, release: DataFrame) -> DataFrame:
    """Add the release's three provenance values (scalar subqueries) to every row."""
    stamp = release_stamp(release)
    return df.withColumns({c: stamp.select(c).scalar() for c in PROVENANCE})


def provenance_columns(monthly: DataFrame, release: DataFrame) -> DataFrame:
    """Stamp every monthly row with the release's label, update date and address."""
    return with_stamp(monthly, release)


def executive_summary(monthly: DataFrame, release: DataFrame) -> DataFrame:
    """Monthly rows of the last month with provenance, data month and years covered.

    The years covered come from the monthly table, which holds a row for
    every month and segment present in the master, so the master is not
    scanned again.
    """
    span = monthly.agg(F.concat_ws("-", F.min("year").cast("string"), F.max("year").cast("string")))
    last = monthly.where(F.col("date") == latest_date(monthly))
    return (with_stamp(last, release)
            .withColumns({"latest_data_month": format_month("date"), "covered_years": span.scalar()}))


def _records(master: DataFrame) -> Column:
    """Number of master rows, also where they were summed to route-months."""
    return F.coalesce(F.sum("records"), F.lit(0)) if "records" in master.columns else F.count(F.lit(1))


def run_summary(master: DataFrame, alerts: DataFrame) -> DataFrame:
    """Master rows, first and last year, and alert count of a batch run."""
    figures = master.agg(_records(master).alias("master_rows"),
                         F.min("year").cast("int").alias("first_year"),
                         F.max("year").cast("int").alias("last_year"))
    return figures.withColumn("alerts", alerts.agg(F.count(F.lit(1))).scalar())


def row_counts(master: DataFrame, alerts: DataFrame) -> DataFrame:
    """Master rows (repeats counted) and latest alert rows."""
    return (master.agg(_records(master).alias("master_rows"))
            .withColumn("alert_rows", alerts.agg(F.count(F.lit(1))).scalar()))


def latest_month_label(summary: DataFrame) -> DataFrame:
    """The data month text of the summary; NULL when it is empty."""
    return summary.agg(F.max("latest_data_month").alias("latest_data_month"))
