"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starmetrics",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: streaming checkpoints, change logs, extracts.

    The cluster names it in ``spark.checkpoint.dir``; the driver and every executor reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: for a small result of a large scan that
    several steps need, so that the scan runs once, and survives the loss of executors."""
    path = f"{work_root(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_tag(tables_dir: str) -> str:
    """Short, stable tag naming a source folder, for per-source work areas."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:10]


def default_database(lane: str, tables_dir: str) -> str:
    """Database name for a job's published tables, keyed to its source folder."""
    return re.sub(r"[^a-z0-9_]", "_", f"{lane}_{source_tag(tables_dir)}".lower())
