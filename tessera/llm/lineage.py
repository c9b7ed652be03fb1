"""Cutting lineage with checkpoints in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import checkpoint_base


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it, so that lost executors cost no earlier work."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_base(df.sparkSession))
    return df.checkpoint()
