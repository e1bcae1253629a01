"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (epoch values are converted with
# explicit offsets, never with the JVM zone) and adaptive execution for skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Pinned (checkpointed) intermediates are removed once no DataFrame uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shoppulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage data write below it, so every executor (and a
    restarted driver) sees the same files. Only a local-mode session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staging")
        path = tempfile.mkdtemp(prefix="shoppulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared working folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def pin(df):
    """Materialize ``df`` once in the shared folder and cut its lineage.

    Used where a plan would otherwise recompute an expensive input several
    times (each recomputation a fresh scan of the largest table). A reliable
    checkpoint survives the loss of executors, unlike cached blocks.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
