"""Jobs over successive releases: publish each in turn, or bring published tables to a new one.

Every release delivers the whole history again, and most years return
unchanged.  An upgrade therefore compares the two releases year by year and
writes only the years that differ; the new run refers to the stored folders of
the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators.cleaning import traffic_master
from routewatch.operators.releases import previous_release
from routewatch.operators.summary import select_release
from routewatch.plans.refresh import TABLES, publish_monitor_tables, release_archives, write_report_tables
from routewatch.schemas import PUBLISHED
from routewatch.sources.archives import scan_archives, union_columns
from routewatch.sources.published import (
    WITH_PARTS, commit, new_run_id, read_table, remove_run, table_run_path, write_parts, write_table,
)


def release_backfill(spark: SparkSession, archives: DataFrame, releases: DataFrame, root: str, keep: int = 1,
                     cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the five tables of every delivered release, oldest first; the last ``keep`` runs stay.

    A run is removed once ``keep`` later ones are committed, so storage holds
    one run more than that at most.  Only runs that this call published are
    ever removed.  Returns the stored rows of each table of the runs that stay.
    """
    if keep < 1:
        raise ValueError("at least one run must stay")
    delivered = releases.join(archives.select("release_id").distinct(), "release_id", "left_semi")
    ids = [r.release_id for r in delivered.orderBy("updated_at", "release_id").select("release_id").collect()]
    runs: list[tuple[int, str]] = []
    for release_id in ids:
        release = select_release(releases, release_id)
        raw = scan_archives(release_archives(archives, release))
        runs.append((release_id, publish_monitor_tables(spark, raw, release, root, cfg=cfg)))
        for _, superseded in runs[:-keep]:
            remove_run(spark, root, superseded, TABLES)
        runs = runs[-keep:]
    counts = [read_table(spark, root, table, PUBLISHED[table], (run_id, "parquet")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(release_id).cast("long").alias("release_id"), F.lit(table).alias("table_name"), "rows")
              for release_id, run_id in runs for table in TABLES]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame(
        [], "release_id long, table_name string, rows long")


def year_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Per year, the rows of both masters and whether they are the same rows equally often."""
    sides = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    years = rows.groupBy("year").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
                                     F.bool_and(F.col("old") == F.col("new")).alias("same"))
    status = (F.when(F.col("same"), "unchanged").when(F.col("rows_before") == 0, "added")
              .when(F.col("rows_after") == 0, "removed").otherwise("revised"))
    return years.select("year", status.alias("status"), "rows_before", "rows_after")


def release_upgrade(spark: SparkSession, archives: DataFrame, releases: DataFrame, root: str,
                    release_id: int | None = None, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the previous release, then bring its tables to the chosen one; returns what changed per year.

    Only added and revised years are written anew.  The upgraded tables become
    visible in one commit, so a stopped run leaves the earlier ones in place and
    a rerun ends in the same tables.  Without a previous release, or archives of
    it, every year is added.
    """
    release = select_release(releases, release_id)
    before = previous_release(releases, release)
    old_archives, new_archives = release_archives(archives, before), release_archives(archives, release)
    columns = union_columns(old_archives.unionByName(new_archives))
    old_run = publish_monitor_tables(spark, scan_archives(old_archives, columns), before, root, cfg=cfg)
    master = traffic_master(scan_archives(new_archives, columns), cfg)
    old = read_table(spark, root, "traffic_master", master.schema, (old_run, "parquet"))
    compared = [c for c in PUBLISHED["traffic_master"].names if c in master.columns]

    run_id = new_run_id()
    report = table_run_path(root, "year_changes", run_id)
    write_table(year_changes(old, master, compared), report, single_file=True)
    changes = spark.read.parquet(report)
    years = {r.year: r.status for r in changes.collect()}  # one row per calendar year
    anew = [y for y, status in years.items() if status in ("added", "revised")]
    write_table(master.where(F.col("year").isin(anew)), table_run_path(root, "traffic_master", run_id), partition_by=("year",))
    write_parts(spark, root, run_id, {"traffic_master": [
        f"run={run_id if y in anew else old_run}/year={y}" for y, status in sorted(years.items()) if status != "removed"]})
    stored = read_table(spark, root, "traffic_master", master.schema, (run_id, WITH_PARTS))
    write_report_tables(spark, stored, release, root, run_id, "parquet", cfg)
    commit(spark, root, run_id, [*TABLES, "year_changes"], WITH_PARTS)
    return changes
