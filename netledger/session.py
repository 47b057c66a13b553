"""Session settings and shared-storage helpers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "netledger", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    * The session time zone is UTC: all timestamps in the inputs are naive
      wall-clock values and are built with ``make_timestamp_ntz``; pinning
      the zone keeps any derived ``date`` arithmetic independent of the host.
    * Adaptive execution is on, so join strategies, partition coalescing and
      skewed-partition splitting are decided from runtime statistics.
    * The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder.  It must be
    storage every executor can reach (HDFS, object store, shared volume);
    the library never invents a machine-local default.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running stateful jobs")
    spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured ``spark.checkpoint.dir``, or set ``fallback`` when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        value = fallback
    spark.sparkContext.setCheckpointDir(value)
    return value
