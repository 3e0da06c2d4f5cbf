"""Session helpers: a configured session and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "flightlake", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC wall clock, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def compile_large_steps(spark: SparkSession) -> None:
    """Have Spark split generated code that the JVM would otherwise leave uncompiled.

    HotSpot only interprets methods of more than 8,000 bytes, and the parsers of a
    raw line together are longer.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    setting gets a fresh private folder, which is then also set as the
    checkpoint folder; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for flightlake jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="flightlake-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the work folder for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
