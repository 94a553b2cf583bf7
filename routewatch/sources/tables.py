"""Readers of the landing tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROUTE_RECORDS = "route_records"
ROUTE_ARCHIVES = "route_archives"
ARCHIVE_RELEASES = "archive_releases"
RELEASE_DELIVERIES = "release_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the yearly files, every field as text."""
    return read_table(spark, data_dir, ROUTE_RECORDS)


def route_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered ZIP archive (path, release, time, size, bytes)."""
    return read_table(spark, data_dir, ROUTE_ARCHIVES)


def archive_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications of the route files with their provenance."""
    return read_table(spark, data_dir, ARCHIVE_RELEASES)


def release_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP archives of successive releases, each of which delivers the whole history."""
    return read_table(spark, data_dir, RELEASE_DELIVERIES)
