"""Keep the latest-month watch list current while raw records keep arriving.

Records are cleaned as they arrive and summed per route and month within each
Arrow batch, so a busy route sends few rows to its group.  Each series then
keeps the sums of all its months in keyed state, which the stream checkpoints.  A
micro-batch gets from the state the last rows of the series it changed, as many
as the lags and the moving mean of a series' last month need, and the batch
monitor scores them.  A late record for an earlier month therefore changes that
month and everything that depends on it, exactly as a batch run over all records
would; repeated records count each time.

Alerts concern the latest month alone, and that month never moves back.  So a
micro-batch reads, besides its own series, only the latest month that the one
before it published: its work grows with neither the number of micro-batches nor
the records seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from routewatch import config as C
from routewatch.config import DEFAULT_CONFIG, MonitorConfig
from routewatch.operators.cleaning import traffic_master
from routewatch.operators.monitor import latest_alerts, latest_period, recent_records, score_route_sums
from routewatch.sources.published import COMMITS, commit, latest_run, new_run_id, read_table, table_run_path, write_table

MEASURES = ["passengers", "direct_flights"]
SERIES_KEYS, MONTH_KEYS = list(C.SERIES_KEYS), list(C.ROUTE_MONTH_KEYS)
SUM_COLUMNS = [*MONTH_KEYS, *MEASURES]
SERIES_STATE = "dates array<date>, continents array<string>, passengers array<double>, direct_flights array<double>"

# The state functions travel with the query, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_COLUMNS = (
    "date", "segment_label", "origin_zone", "destination", "destination_continent", "passengers",
    "passengers_yoy_pct", "rolling_gap_pct", "alert_reason",
)


def record_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw record files (Parquet) landing in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per route and month of each batch."""
    for batch in batches:
        summed = pa.Table.from_batches([batch]).group_by(MONTH_KEYS).aggregate([(m, "sum") for m in MEASURES])
        yield from summed.select([*MONTH_KEYS, *(f"{m}_sum" for m in MEASURES)]).rename_columns(SUM_COLUMNS).to_batches()


def fold_series(reach: int):
    """Add new sums to a series' state, and return its last month with the ``reach`` rows before it."""
    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sums = {(day, continent): values for day, continent, *values in zip(*state.get)} if state.exists else {}
        for frame in frames:
            for day, continent, *new in frame[["date", "destination_continent", *MEASURES]].itertuples(index=False):
                old = sums.get((day, continent), (0.0, 0.0))
                sums[day, continent] = [a + b for a, b in zip(old, new)]
        rows = [(*place, *sums[place]) for place in sorted(sums)]
        state.update(tuple(list(column) for column in zip(*rows)))
        last = next(at for at, row in enumerate(rows) if row[0] == rows[-1][0])
        tail = pd.DataFrame(rows[max(0, last - reach):], columns=["date", "destination_continent", *MEASURES])
        days = pd.to_datetime(tail["date"])
        yield tail.assign(year=days.dt.year, month=days.dt.month, **dict(zip(SERIES_KEYS, key)))[SUM_COLUMNS]
    return fold


def changed_series(records: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per micro-batch of the stream, the last route-month sums of every series that it changed."""
    recent = traffic_master(recent_records(records, cfg), cfg).where(F.col("year") >= cfg.start_year)
    sums = recent.select(*SUM_COLUMNS)
    return (sums.mapInArrow(partial_sums, sums.schema).groupBy(*SERIES_KEYS)
            .applyInPandasWithState(fold_series(max(cfg.lag_rows, cfg.rolling_rows - 1)), sums.schema, SERIES_STATE,
                                    "update", GroupStateTimeout.NoTimeout))


def _run_before(spark: SparkSession, alerts_root: str, batch_id: int) -> str | None:
    """The last run that an earlier micro-batch published; an attempt at this one does not count."""
    if latest_run(spark, alerts_root, "latest_month") is None:
        return None
    commits = spark.read.schema("run_id string").json(f"{alerts_root.rstrip('/')}/{COMMITS}")
    return commits.where(F.col("run_id") < _batch_name(batch_id)).agg(F.max("run_id")).first()[0]


def _batch_name(batch_id: int) -> str:
    return f"batch{batch_id:09d}"


def start_latest_alerts(spark: SparkSession, records: DataFrame, alerts_root: str, checkpoint_dir: str,
                        available_now: bool = True, cfg: MonitorConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the stream; each micro-batch republishes the latest alerts under ``alerts_root``."""
    before: dict[str, str] = {}

    def publish_batch(changed: DataFrame, batch_id: int) -> None:
        session, run_id = changed.sparkSession, f"{_batch_name(batch_id)}-{new_run_id()}"

        def stored(rows: DataFrame, table: str) -> DataFrame:
            path = table_run_path(alerts_root, table, run_id)
            write_table(rows, path)
            return session.read.schema(rows.schema).parquet(path)

        changed = stored(changed, "changed_series")
        last = F.max("date").over(Window.partitionBy(*SERIES_KEYS))
        current = score_route_sums(changed, cfg).withColumn("last", last).where("date = last").drop("last")
        previous = before["run"] if before else _run_before(session, alerts_root, batch_id)
        if previous:
            kept = session.read.schema(current.schema).parquet(table_run_path(alerts_root, "latest_month", previous))
            current = current.unionByName(kept.join(changed.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_anti"))
        current = stored(latest_period(current), "latest_month")
        stored(latest_alerts(current).select(*ALERT_COLUMNS), "latest_alerts")
        commit(session, alerts_root, run_id, ["latest_month", "latest_alerts"], "parquet")
        before["run"] = run_id

    writer = (changed_series(records, cfg).writeStream.outputMode("update")
              .foreachBatch(publish_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """The latest published watch list."""
    return read_table(spark, alerts_root, "latest_alerts").select(*ALERT_COLUMNS)


def run_latest_alerts(spark: SparkSession, records: DataFrame, alerts_root: str, checkpoint_dir: str,
                      cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Process every record available now and return the current watch list."""
    query = start_latest_alerts(spark, records, alerts_root, checkpoint_dir, True, cfg)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_alerts(spark, alerts_root)
