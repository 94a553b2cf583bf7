"""Revisions between releases: what a new publication changed in the history.

Each release re-delivers the yearly files, and later releases revise
earlier years.  Both releases' archives are scanned and cleaned the same
way, reduced to one row per year and segment with map-side partial
aggregation, and the two small aggregates are joined on year and segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.functions import percent_deviation
from routewatch.operators.cleaning import traffic_master
from routewatch.operators.monitor import latest_date
from routewatch.operators.summary import select_release
from routewatch.sources.archives import scan_archives, union_columns


def previous_release(releases: DataFrame, release: DataFrame) -> DataFrame:
    """The release published last before ``release`` (at most one row)."""
    earlier = releases.where(F.col("updated_at") < release.select("updated_at").scalar())
    return earlier.orderBy(F.col("updated_at").desc(), F.col("release_id").desc()).limit(1)


def _of(archives: DataFrame, release: DataFrame) -> DataFrame:
    return archives.join(F.broadcast(release.select("release_id")), "release_id", "left_semi")


def _yearly(archives: DataFrame, columns: list[str], cfg: MonitorConfig) -> DataFrame:
    master = traffic_master(scan_archives(archives, columns), cfg)
    return master.groupBy("year", "segment_label").agg(F.sum("passengers").alias("passengers"),
                                                      F.count(F.lit(1)).alias("records"))


def release_revisions(archives: DataFrame, releases: DataFrame, release_id: int | None = None,
                      cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per year and segment: passengers and records of the release and of the previous one.

    A year or segment present in only one release has NULLs on the other
    side; a first release has no previous one.
    """
    release = select_release(releases, release_id)
    before = previous_release(releases, release)
    both = archives.join(F.broadcast(release.unionByName(before).select("release_id")), "release_id", "left_semi")
    columns = union_columns(both)
    cur = _yearly(_of(archives, release), columns, cfg)
    prev = _yearly(_of(archives, before), columns, cfg).select(
        "year", "segment_label", F.col("passengers").alias("previous_passengers"),
        F.col("records").alias("previous_records"))
    return (cur.join(prev, ["year", "segment_label"], "full")
            .withColumns({"release_id": release.select("release_id").scalar(),
                          "previous_release_id": before.agg(F.max("release_id")).scalar()})
            .withColumn("passenger_change_pct", percent_deviation("passengers", "previous_passengers"))
            .select("release_id", "previous_release_id", "year", "segment_label", "passengers",
                    "previous_passengers", "passenger_change_pct", "records", "previous_records"))


def alert_revisions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Alerts that differ between the monitors of two releases: raised, withdrawn or explained differently.

    Months after the earlier of the two monitors' last months are left out, so
    months new in a release raise nothing.  An empty monitor gives no rows.
    """
    keys = ["date", *C.ROUTE_GRAIN]
    values = ("alert_level", "alert_reason", "passengers")
    old = previous.select(*keys, F.struct(*values).alias("old"))
    new = current.select(*keys, F.struct(*values).alias("new"))
    shared = (F.col("date") <= latest_date(previous)) & (F.col("date") <= latest_date(current))
    watched = (F.coalesce(F.col("old.alert_level") == C.LEVEL_WATCH, F.lit(False))
               | F.coalesce(F.col("new.alert_level") == C.LEVEL_WATCH, F.lit(False)))
    same = (F.col("old.alert_level").eqNullSafe(F.col("new.alert_level"))
            & F.col("old.alert_reason").eqNullSafe(F.col("new.alert_reason")))
    return old.join(new, keys, "full").where(shared & watched & ~same).select(
        *keys, F.col("old.alert_level").alias("previous_level"), "new.alert_level",
        F.col("old.alert_reason").alias("previous_reason"), "new.alert_reason",
        F.col("old.passengers").alias("previous_passengers"), "new.passengers")
