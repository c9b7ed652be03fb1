"""Idempotent micro-batch sinks and helpers shared by the streaming jobs.

Every micro-batch writes into its own ``<table>/batch=<id>`` folder with
overwrite.  If a run stops after writing a batch but before the checkpoint
records it, the restarted query replays the same batch id with the same input
files and rewrites the same folder, so no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = ("path string, collection string, body string, modified_at timestamp_ntz, "
                 "ingested_at timestamp_ntz")
STEP_SCHEMA = "step_id long, seq_id long, ts timestamp_ntz, symbol string, received_at timestamp_ntz"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={int(batch_id):012d}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes (or rewrites, on replay) the folder of one micro-batch."""
    if partition_by:
        df = df.repartition(*partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(table, batch_id))


def read_batches_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by earlier micro-batches, or ``None`` before the first one."""
    if not path_exists(spark, table):
        return None
    return spark.read.parquet(table).where(F.col("batch") < batch_id).drop("batch")


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def run_to_completion(writer, checkpoint_dir: str, available_now: bool = True):
    """Starts the query, processes every available input file, and stops."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
