"""Session helpers: a configured SparkSession and shared storage folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that skewed shuffle partitions are split and
    small ones coalesced at run time; the UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _require_local(spark: SparkSession, setting: str) -> None:
    """A local folder will do only where the executors run in the driver's process."""
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {setting} to a folder that all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder on shared storage there. Only when the setting is
    unset (local runs and tests) a fresh folder under the system temp dir is
    taken and recorded in the session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        _require_local(spark, "spark.checkpoint.dir")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"riskloom-ckpt-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def table_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write when no output folder is given.

    Uses the session's warehouse folder, which a cluster points at shared
    storage.
    """
    root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        _require_local(spark, "spark.sql.warehouse.dir")
        root = "spark-warehouse"
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "riskloom")
