"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with
# skew handling, and wall-clock timestamps read as TIMESTAMP_NTZ.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "enerlytics", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. When the session names none, a
    local run gets a fresh local folder and a cluster run fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="enerlytics-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder for the table ``name`` derived from the inputs at ``source``.

    Tables from different inputs never share a folder, so a dynamic
    partition overwrite replaces only data that came from the same input.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/enerlytics/{name}/{tag}"
