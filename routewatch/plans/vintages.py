"""Every published version of each route's monthly traffic, kept as a log of changes.

A release delivers the whole history, most of it unchanged.  Loading one writes
two tables: the versions that it starts and the ends of those that it replaces
or leaves out.  A version without an end holds up to the last loaded release, so
unchanged figures are never written again, and what is stored is never altered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators.cleaning import traffic_master
from routewatch.operators.summary import select_release
from routewatch.plans.refresh import release_archives
from routewatch.sources.archives import scan_archives
from routewatch.sources.published import COMMITS, commit, latest_run, new_run_id, table_run_path, write_table

KEYS = ["date", "segment_label", "origin_zone", "destination"]
SUMS = ["passengers", "direct_flights"]
STARTS, ENDS, LOADS = "version_starts", "version_ends", "version_loads"
ENDS_SCHEMA = "date date, segment_label string, origin_zone string, destination string, first_release_id long, last_release_id long, valid_to date"
STARTS_SCHEMA = ("date date, segment_label string, origin_zone string, destination string, passengers double, "
                 "direct_flights double, first_release_id long, valid_from date")
ROUNDING = 1e-9               # relative difference of sums that only the order of adding explains


class Log:
    """The completed loads of a history; a load that stopped half way is not seen."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.runs = spark, root.rstrip("/"), None
        if latest_run(spark, root, LOADS):
            commits = spark.read.schema("run_id string").json(f"{self.root}/{COMMITS}").distinct()
            self.runs = [r.run_id for r in commits.collect()]  # one per release
        self.loads = self.rows(LOADS, "release_id long, updated_at date").orderBy("updated_at", "release_id").collect()

    def rows(self, table: str, schema: str) -> DataFrame:
        if not self.runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(table_run_path(self.root, table, run) for run in self.runs))

    def versions(self) -> DataFrame:
        """All versions, with the releases and days that they held for."""
        last = self.loads[-1].release_id if self.loads else None
        return self.rows(STARTS, STARTS_SCHEMA).join(self.rows(ENDS, ENDS_SCHEMA), [*KEYS, "first_release_id"], "left").select(
            *KEYS, "first_release_id", F.coalesce("last_release_id", F.lit(last).cast("long")).alias("last_release_id"),
            "valid_from", "valid_to", *SUMS)


def known_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The figures as last published on ``day``."""
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*KEYS, *SUMS)


def load_release(spark: SparkSession, master: DataFrame, release_id: int, updated_at: dt.date, root: str) -> None:
    """Add the traffic of one release to the stored history; a release that is already in changes nothing.

    Releases must come in the order of their publication.
    """
    log = Log(spark, root)
    loads = log.loads
    if release_id in {r.release_id for r in loads}:
        return
    if loads and (updated_at, release_id) < (loads[-1].updated_at, loads[-1].release_id):
        raise ValueError(f"release {release_id} is older than the last one loaded")
    run_id = f"{release_id}-{new_run_id()}"
    current = log.versions().where("valid_to is null").select(*KEYS, "first_release_id", F.struct(*SUMS).alias("old"))
    sums = master.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in SUMS)).select(*KEYS, F.struct(*SUMS).alias("new"))

    def same(name: str):
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.abs(old - new) <= ROUNDING * F.greatest(F.abs(old), F.abs(new))

    unchanged = F.coalesce(same("passengers") & same("direct_flights"), F.lit(False))
    path = table_run_path(root, "version_changes", run_id)
    write_table(current.join(sums, KEYS, "full").where(~unchanged), path)
    changes = spark.read.parquet(path)
    day = F.lit(updated_at).cast("date")
    last = F.lit(loads[-1].release_id if loads else None).cast("long")
    write_table(changes.where("new is not null").select(
        *KEYS, "new.*", F.lit(release_id).cast("long").alias("first_release_id"), day.alias("valid_from")), table_run_path(root, STARTS, run_id))
    write_table(changes.where("old is not null").select(
        *KEYS, "first_release_id", last.alias("last_release_id"), day.alias("valid_to")), table_run_path(root, ENDS, run_id))
    write_table(spark.createDataFrame([(release_id, updated_at)], "release_id long, updated_at date"), table_run_path(root, LOADS, run_id))
    commit(spark, root, run_id, [STARTS, ENDS, LOADS], "parquet")


def traffic_vintages(spark: SparkSession, archives: DataFrame, releases: DataFrame, root: str,
                     cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load every delivered release that is not yet in the history, oldest first, and return all versions."""
    delivered = releases.join(archives.select("release_id").distinct(), "release_id", "left_semi")
    for release in delivered.orderBy("updated_at", "release_id").collect():  # one row per publication
        raw = scan_archives(release_archives(archives, select_release(releases, release.release_id)), C.REQUIRED_COLUMNS)
        load_release(spark, traffic_master(raw, cfg), release.release_id, release.updated_at, root)
    return Log(spark, root).versions()
