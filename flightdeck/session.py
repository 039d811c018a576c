"""Spark session settings and the shared working folder.

``build_session`` is for local runs and tests; on a cluster, pass in the
session the platform gives you.  Jobs that persist state (report files,
streaming checkpoints, loaded tables, iteration checkpoints) put it under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage visible to every executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions;
# UTC keeps date arithmetic on timestamps independent of the machine;
# streaming state (one row per flight id for the current-record report)
# lives in RocksDB on local disk instead of the executor heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "flightdeck",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    The web UI is off unless ``conf`` turns it on, so batch runs open no
    port beyond Spark's own internal ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **DEFAULT_CONF}
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a session with a ``local`` master gets a new temporary
    folder.  Any other master raises: a machine-local folder would silently
    lose state when an executor or the driver moves to another host.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs "
                "that keep state"
            )
        root = tempfile.mkdtemp(prefix="flightdeck-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` under ``checkpoint_root``; use as ``df.transform(checkpointed)``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/flightdeck/{job}/{uuid.uuid4().hex}"
