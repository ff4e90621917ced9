"""Session helpers: building a session, the UTC requirement and the table store.

Every job in this package reads instants as UTC and converts to the service's
local zone explicitly, so the session time zone must be UTC. Jobs that persist
tables (samples, rollups, reports) write below a *store* folder. The store sits
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) unless
``gaugeflow.store.dir`` names another shared folder.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def build_session(
    app_name: str = "gaugeflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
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
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session clock UTC; calendar fields are derived from explicit zones."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh private folder,
    since a machine-local folder would not survive the loss of an executor on a
    cluster.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            found = jdir.get()
    if not found:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and stored tables"
            )
        with _LOCK:
            jdir = sc._jsc.sc().getCheckpointDir()
            if jdir.isDefined():
                return jdir.get()
            found = tempfile.mkdtemp(prefix="gaugeflow-ckpt-")
            sc.setCheckpointDir(found)
    return found


def store_dir(spark: SparkSession) -> str:
    """Folder for the tables that jobs write; all sessions with the same setting share it."""
    return spark.conf.get("gaugeflow.store.dir", None) or os.path.join(checkpoint_dir(spark), "gaugeflow-store")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the store folder."""
    return os.path.join(store_dir(spark), *parts)
