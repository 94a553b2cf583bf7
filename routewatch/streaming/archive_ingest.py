"""Ingest ZIP archives as they land, appending cleaned rows to the fact table.

The landing folder is read with the ``binaryFile`` stream source, oldest
files first; the source's log in the checkpoint records which archives were
taken, and the Parquet file sink commits each micro-batch exactly once, so a
restart neither loses nor repeats an archive.  Each archive is parsed on
the executors exactly as the batch scan does, and cleaned by the same
expressions as the batch master; a kept row with a bad period fails the
stream.  A stream cannot discover headers ahead of time, so its columns are
declared: the required ones plus known extras (unknown extra columns are
left out).
"""

from __future__ import annotations

from collections.abc import Sequence

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators.cleaning import traffic_master
from routewatch.sources.archives import scan_archives

STREAM_COLUMNS: tuple[str, ...] = C.REQUIRED_COLUMNS + ("LSN_COMMENTAIRE",)
# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FACT_COLUMNS = (
    "archive_path", "source_file", "date", "segment_label", "origin_zone", "destination",
    "destination_continent", "passengers", "commercial_units", "direct_flights",
)


def archive_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered ``.zip`` files (path, modificationTime, length, content)."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.load(landing_dir)
    # Report each archive by its path inside the landing folder, as delivered.
    root = urlparse(landing_dir).path.rstrip("/")
    relative = F.regexp_replace("path", r"^.*?\Q" + root + r"\E/", "")
    return landed.withColumn("path", relative)


def cleaned_archive_rows(archives: DataFrame, columns: Sequence[str] = STREAM_COLUMNS,
                         cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned fact rows of archives (batch or stream), with the archive path kept."""
    return traffic_master(scan_archives(archives, columns), cfg).select(*FACT_COLUMNS)


def start_archive_ingest(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         cfg: MonitorConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every landed archive is in."""
    rows = cleaned_archive_rows(archive_stream(spark, landing_dir, max_files_per_trigger), STREAM_COLUMNS, cfg)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", fact_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_archives(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the ingest over everything landed so far and return the fact table."""
    query = start_archive_ingest(spark, landing_dir, fact_dir, checkpoint_dir, max_files_per_trigger, True, cfg)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(fact_dir).select(*FACT_COLUMNS)
