"""Spark session helpers: a session builder for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "guestlapse", shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests; clusters bring their own configuration."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, store tables and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_DIRS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="guestlapse-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_WORK_DIRS[key] = folder
    return _LOCAL_WORK_DIRS[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/guestlapse/{job}/run-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
