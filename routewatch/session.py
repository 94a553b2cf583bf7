"""Session helpers: the shared folder for job outputs and local sessions."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares, as named in ``spark.checkpoint.dir``.

    Job outputs and lineage cuts go there, never to a machine-local
    temporary folder.  It is the folder itself, not the subfolder that Spark
    makes anew for every session, so later sessions find earlier outputs.
    Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session without a setting: its own disk is the shared folder.
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="routewatch-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/routewatch/{job}/run-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """The stable folder of ``job`` under the shared folder (reruns publish here again).

    Jobs that reuse earlier outputs name their ``source`` folder, so outputs of
    one input never answer for another.
    """
    own = f"/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}" if source else ""
    return f"{shared_dir(spark)}/routewatch/{job}{own}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "routewatch") -> SparkSession:
    """A local session with the settings this library expects (AQE on, UTC, no UI)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .getOrCreate())
