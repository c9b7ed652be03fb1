"""Batch ingest jobs: latest-version upserts, row validation and step de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import patterns as P
from tessera.session import new_folder
from tessera.sources import bucketed
from tessera.sources.corpus import corpus_rows, latest_versions
from tessera.sources.tables import read_table

CORPUS_COLUMNS = ("path", "collection", "body", "modified_at", "ingested_at")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The upsert of ``batch`` into ``current``: per path, the newest row of either.

    Newer means a greater ``modified_at`` (null lowest), then a greater
    ``ingested_at``, then a greater body (null lowest).  ``max`` is
    associative, commutative and idempotent, so the result does not depend on
    batch sizes or arrival order, and merging the same rows twice changes
    nothing.
    """
    rows = batch.select(*CORPUS_COLUMNS)
    if current is not None:
        rows = current.select(*CORPUS_COLUMNS).unionByName(rows)
    return latest_versions(rows).select(*CORPUS_COLUMNS)


# Hash buckets of the path-keyed table; a merge rewrites only the buckets its rows fall in.
UPSERT_BUCKETS = 64


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Merges ``batch`` into the bucketed table at ``table`` and returns the new current table.

    Only the buckets that ``batch`` touches are read, merged and written as a
    new version; the others stay where they are.  The touched bucket numbers
    (at most ``buckets`` of them) are the only values collected.  ``buckets``
    sets the layout of a new table; an existing one keeps its own.
    """
    buckets = bucketed.bucket_count(spark, table) or buckets
    keyed = batch.select(*CORPUS_COLUMNS).withColumn("bucket", bucketed.bucket_of("path", buckets))
    touched = sorted(r.bucket for r in keyed.select("bucket").distinct().collect())
    if touched:
        current = bucketed.read_buckets(spark, table, touched)
        merged = merge_latest(current, keyed.drop("bucket"))
        bucketed.write_version(merged.withColumn("bucket", bucketed.bucket_of("path", buckets)), table, buckets, touched)
    return bucketed.read_buckets(spark, table).select(*CORPUS_COLUMNS)


def corpus_latest_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upserts the corpus rows into a path-keyed table and returns the table: one row per path."""
    table = table or new_folder(spark, "corpus-latest")
    return upsert_latest(spark, table, corpus_rows(spark, tables_dir))


def validation_status():
    """The first failed check of a corpus row, or ``'ok'``."""
    body = F.col("body")
    return (
        F.when(body.isNull(), "null_body")
        .when(body == "", "empty_body")
        .when(body.rlike(P.BINARY_CHAR), "binary")
        .when(F.col("modified_at").isNull(), "no_mtime")
        .otherwise("ok")
    )


def validate_corpus_docs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks each distinct corpus row; ``ok`` rows go to a clean table, the rest to a quarantine table.

    One write, partitioned by destination, produces both tables:
    ``<out_dir>/checked/destination=clean`` and ``<out_dir>/checked/destination=quarantine``.
    Returns ``path, modified_at, ingested_at, status`` for every distinct row.
    """
    out_dir = out_dir or new_folder(spark, "validated-corpus")
    checked = corpus_rows(spark, tables_dir).select(*CORPUS_COLUMNS).distinct().withColumn("status", validation_status())
    destination = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    checked.withColumn("destination", destination).write.mode("errorifexists").partitionBy("destination").parquet(f"{out_dir}/checked")
    stored = spark.read.parquet(f"{out_dir}/checked")
    return stored.select("path", "modified_at", "ingested_at", "status")


def step_log_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one row per distinct ``step_id`` with ``copies``, the rows that carried it.

    Copies of a step are identical, so any one represents it; the aggregate
    combines copies map-side before the shuffle on ``step_id``.
    """
    out_dir = out_dir or new_folder(spark, "step-log-dedupe")
    steps = read_table(spark, tables_dir, "step_log")
    deduped = steps.groupBy("step_id").agg(
        F.any_value("seq_id").alias("seq_id"), F.any_value("ts").alias("ts"), F.any_value("symbol").alias("symbol"),
        F.any_value("received_at").alias("received_at"), F.count("*").alias("copies"),
    )
    deduped.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("step_id", "seq_id", "ts", "symbol", "received_at", "copies")


# --- DuckDB statements of the same results -------------------------------------------------

LATEST_ROWS_SQL = """
SELECT path, collection, body, modified_at, ingested_at FROM corpus_docs
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
    body DESC NULLS LAST, collection DESC NULLS LAST) = 1"""

VALIDATION_SQL = r"""
SELECT path, modified_at, ingested_at,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN body = '' THEN 'empty_body'
       WHEN regexp_matches(body, '[\x00-\x08\x0B\x0C\x0E-\x1F]') THEN 'binary'
       WHEN modified_at IS NULL THEN 'no_mtime'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT path, collection, body, modified_at, ingested_at FROM corpus_docs)"""

DEDUPED_STEPS_SQL = """
SELECT step_id, any_value(seq_id) AS seq_id, any_value(ts) AS ts, any_value(symbol) AS symbol,
  any_value(received_at) AS received_at, count(*) AS copies
FROM step_log GROUP BY step_id"""
