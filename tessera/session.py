"""Session helpers: building a session and finding a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``) is
    used as is.  Without it a folder of the warehouse serves, which all
    executors share too.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint base, one per call."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex}"
