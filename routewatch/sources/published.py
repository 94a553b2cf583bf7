"""Published tables: CSV and Parquet outputs that replace earlier ones atomically.

A publication writes every table of a run into a fresh run folder
(``<root>/<table>/run=<id>``) and then appends one commit record to
``<root>/_commits``.  Readers resolve each table to the latest committed
run, so the published set changes in one step: a run that stops half way
is never seen, and a rerun replaces the earlier outputs without deleting
them.  A run may take over partition folders of an earlier one: its commit then
has the format ``WITH_PARTS``, and ``<root>/_parts/run=<id>`` lists the folders.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

COMMITS = "_commits"
PARTS = "_parts"
WITH_PARTS = "parquet with parts"
_COMMIT_SCHEMA = "run_id string, committed_at timestamp, tables string, format string"

# Options shared by the CSV writer and reader: quotes doubled, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# A CSV file whose fields may hold line breaks is read by one task, so no file gets more rows than this.
CSV_FILE_ROWS = 250_000
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "positiveInf": "inf", "negativeInf": "-inf", "mode": "FAILFAST"}


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def table_run_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as shortest round-trip text, infinities as ``inf`` / ``-inf``."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = (F.when(c == float("inf"), F.lit("inf")).when(c == float("-inf"), F.lit("-inf"))
                    .otherwise(c.cast("string")))
            out.append(text.alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                single_file: bool = False) -> None:
    """Write one table into a new folder (fails if it exists).

    ``single_file`` writes one part file; use it only for tables of bounded
    size (one row per month and segment, one month of routes).
    """
    if single_file:
        df = df.repartition(1)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)  # few files per folder, whatever the number of tasks
    if fmt == "csv":
        writer = csv_ready(df).write.mode("errorifexists").options(**CSV_OPTIONS)
        if not single_file:
            writer = writer.option("maxRecordsPerFile", CSV_FILE_ROWS)
        (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
    elif fmt == "parquet":
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str], fmt: str) -> None:
    """Append the commit record that makes a run's tables the published ones."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(run_id, now, ",".join(tables), fmt)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{COMMITS}")


def publish(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet",
            partition_by: Mapping[str, tuple[str, ...]] | None = None, run_id: str | None = None) -> str:
    """Write every table of one run, then commit them together; returns the run id."""
    if not tables:
        raise ValueError("nothing to publish")
    run_id = run_id or new_run_id()
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        write_table(df, table_run_path(root, name, run_id), fmt, (partition_by or {}).get(name, ()))
    commit(spark, root, run_id, list(tables), fmt)
    return run_id


def write_parts(spark: SparkSession, root: str, run_id: str, folders: Mapping[str, list[str]]) -> None:
    """Record which folders make up a run's tables, relative to each table's folder."""
    rows = [(table, folder) for table, found in folders.items() for folder in found]
    listed = spark.createDataFrame(rows, "table string, folder string")
    listed.coalesce(1).write.json(table_run_path(root, PARTS, run_id))


def remove_run(spark: SparkSession, root: str, run_id: str, tables: Iterable[str]) -> None:
    """Remove the stored tables of a run; for jobs that replace a run they published themselves."""
    for table in tables:
        folder = spark._jvm.org.apache.hadoop.fs.Path(table_run_path(root, table, run_id))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def latest_run(spark: SparkSession, root: str, table: str) -> tuple[str, str] | None:
    """(run id, format) of the latest commit holding ``table``, or None."""
    path = f"{root.rstrip('/')}/{COMMITS}"
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    holding = commits.where(F.array_contains(F.split("tables", ","), table))
    row = holding.agg(F.max_by(F.struct("run_id", "format"), "committed_at").alias("r")).first()
    if row is None or row["r"] is None:
        return None
    return row["r"]["run_id"], row["r"]["format"]


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType | str | None = None,
               run: tuple[str, str] | None = None) -> DataFrame:
    """A committed copy of ``table``: of the given run (id, format), else the latest.

    CSV is read with the declared schema.
    """
    found = run or latest_run(spark, root, table)
    if found is None:
        raise FileNotFoundError(f"no published {table} under {root}")
    run_id, fmt = found
    path = table_run_path(root, table, run_id)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading a published CSV needs its declared schema")
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == WITH_PARTS:
        parts = spark.read.schema("table string, folder string").json(table_run_path(root, PARTS, run_id))
        folders = [r.folder for r in parts.where(F.col("table") == table).collect()]
        if folders:
            base = f"{root.rstrip('/')}/{table}"
            return reader.option("basePath", base).parquet(*(f"{base}/{f}" for f in folders)).drop("run")
    return reader.option("basePath", path).parquet(path)


def has_tables(spark: SparkSession, root: str, tables: list[str]) -> bool:
    """True when every table has a committed copy."""
    return all(latest_run(spark, root, t) is not None for t in tables)
