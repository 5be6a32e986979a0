"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution
# (partition coalescing and skew-join splitting), no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "thali",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so that spark-submit decides; the
    shared checkpoint folder comes from ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so
    they survive the loss of any executor.  A machine-local folder would not.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or object storage)")
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/thali/{name}-{uuid.uuid4().hex}"
