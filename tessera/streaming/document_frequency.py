"""Streaming document frequencies that follow the latest version of each file.

Every micro-batch stores its newest version of each path.  Where an earlier batch
has that path too, the newest of the earlier versions is looked up.  A newer
version adds its tokens and takes away those of the version that it replaces;
older or repeated rows change nothing.  Each batch appends what it added to and
took from each token, and the frequencies are the sums per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalize_for_stats, split_spaces
from tessera.sources.corpus import latest_versions, version_order
from tessera.streaming.batch_sink import CORPUS_SCHEMA, batch_folder, read_batches_before, run_to_completion, write_batch

VERSION = ("modified_at", "ingested_at", "body")


def replaced_versions(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``new, old``: versions that are newer than all earlier ones of their path, with the newest of these or null."""
    new = arrived.select("path", version_order(*VERSION).alias("new"))
    if earlier is None:
        return new.select("new", F.lit(None).cast(new.schema["new"].dataType).alias("old"))
    # Few paths come again, and only their texts are compared.
    again = arrived.select("path").join(earlier.select("path").distinct(), "path", "left_semi")
    known = latest_versions(earlier.join(again, "path", "left_semi"), carry=())
    old = known.select("path", version_order(*VERSION).alias("old"))
    return new.join(old, "path", "left").where("old IS NULL OR new > old").select("new", "old")


def token_changes(replaced: DataFrame) -> DataFrame:
    """``token, delta``: how many more documents hold each token than before."""

    def counted(version: str, delta: int) -> Column:
        tokens = F.array_distinct(split_spaces(normalize_for_stats(F.col(version)["body"])))
        return F.transform(tokens, lambda token: F.struct(token.alias("token"), F.lit(delta).cast("long").alias("delta")))

    # With a plain explode, Spark would test for empty arrays first and split each text twice.
    each = replaced.select(F.explode_outer(F.concat(counted("new", 1), counted("old", -1))).alias("c")).select("c.*")
    return each.where("token IS NOT NULL").groupBy("token").agg(F.sum("delta").alias("delta")).where("delta != 0")


def track_document_frequency(spark: SparkSession, source_dir: str, deltas_table: str, checkpoint_dir: str,
                             max_files_per_trigger: int = 1, available_now: bool = True):
    """Streams corpus files into a table of per-token deltas, and their versions into ``<deltas_table>_versions``.

    Returns the finished query.  A rerun with the same checkpoint goes on after the last finished batch.
    """
    stream = (spark.readStream.schema(CORPUS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    versions = f"{deltas_table}_versions"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch, carry=()), versions, batch_id)
        arrived = spark.read.parquet(batch_folder(versions, batch_id))
        earlier = read_batches_before(spark, versions, batch_id) if batch_id else None
        write_batch(token_changes(replaced_versions(arrived, earlier)), deltas_table, batch_id)

    return run_to_completion(stream.writeStream.foreachBatch(process), checkpoint_dir, available_now)


def read_document_frequency(spark: SparkSession, deltas_table: str) -> DataFrame:
    """``token, df`` for tokens held by at least one latest version."""
    deltas = spark.read.parquet(deltas_table)
    return deltas.groupBy("token").agg(F.sum("delta").alias("df")).where(F.col("df") > 0)
