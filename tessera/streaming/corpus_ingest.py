"""Streaming corpus ingest: each distinct file version appended exactly once.

A version is a distinct ``(path, modified_at, body)``, null equal to null; it
is represented by its first arrival (smallest ``ingested_at``).  Late rows are
kept.  The versions seen so far are a table of their own, with a SHA-256 in place
of the body and in buckets of the path.  A batch reads only the buckets that its
paths fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.bucketed import bucket_of
from tessera.streaming.batch_sink import (
    CORPUS_SCHEMA,
    batch_folder,
    null_safe_on,
    read_batches_before,
    run_to_completion,
    write_batch,
)

VERSION_KEY = ["path", "modified_at", "body_sha"]
SEEN_BUCKETS = 256
COLUMNS = ["path", "collection", "body", "modified_at", "ingested_at"]


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per version: the one with the smallest ``ingested_at``."""
    keyed = rows.withColumn("body_sha", F.sha2(F.col("body"), 256))
    first = F.min_by(F.struct(*COLUMNS), F.col("ingested_at")).alias("_r")
    return keyed.groupBy(*VERSION_KEY).agg(first).select("body_sha", *[F.col(f"_r.{c}").alias(c) for c in COLUMNS])


def new_versions(firsts: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The versions in ``firsts`` that an earlier micro-batch has not written."""
    return firsts if seen is None else firsts.join(seen, null_safe_on(firsts, seen, VERSION_KEY), "left_anti")


def seen_versions(spark: SparkSession, seen_table: str, batch_id: int, paths: DataFrame) -> DataFrame | None:
    """Keys of earlier versions from the buckets of ``paths``; at most SEEN_BUCKETS bucket numbers reach the driver."""
    earlier = read_batches_before(spark, seen_table, batch_id)
    if earlier is None:
        return None
    touched = [r["b"] for r in paths.select(bucket_of("path", SEEN_BUCKETS).alias("b")).distinct().collect()]
    return earlier.where(F.col("bucket").isin(touched)).select(*VERSION_KEY)


def ingest_versions(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 1, available_now: bool = True):
    """Streams the Parquet files of ``source_dir`` (oldest first) into ``table``; the seen keys go to ``<table>_seen``.

    Returns the finished streaming query.  Rerunning with the same checkpoint
    resumes after the last committed micro-batch.
    """
    stream = (spark.readStream.schema(CORPUS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        seen_table = f"{table}_seen"
        write_batch(new_versions(first_arrivals(batch), seen_versions(spark, seen_table, batch_id, batch)), table, batch_id)
        # Read back what was written, so that both tables hold the same versions.
        keys = spark.read.parquet(batch_folder(table, batch_id)).select(*VERSION_KEY)
        write_batch(keys.withColumn("bucket", bucket_of("path", SEEN_BUCKETS)), seen_table, batch_id, ["bucket"])

    return run_to_completion(stream.writeStream.foreachBatch(process), checkpoint_dir, available_now)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """The ingested versions: ``path, collection, body, modified_at, ingested_at``."""
    return spark.read.parquet(table).select(*COLUMNS)
