"""File-corpus sources: whole-text folders and tables of file rows.

A corpus row is one file as a folder reader delivers it:
``path, collection, body, modified_at, ingested_at``.  A path can arrive more
than once (exact repeats, or a newer version with an edited body); most jobs
work on one document per path, its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """One record per file under ``path``: ``path STRING, body STRING``.

    ``wholetext`` must be passed to ``text`` itself; as a plain option it is
    ignored and the reader returns lines.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``corpus_docs`` table."""
    return read_table(spark, tables_dir, "corpus_docs")


def version_order(*cols: str):
    """A struct whose ordering is the newest-wins order of ``cols``.

    Spark orders structs field by field with null below any value, which is
    exactly 'null counts lowest'.
    """
    return F.struct(*[F.col(c) for c in cols])


def latest_versions(rows: DataFrame, key: str = "path",
                    order: tuple[str, ...] = ("modified_at", "ingested_at", "body"),
                    carry: tuple[str, ...] = ("collection",)) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` tuple.

    Written as ``max(struct)`` so it is a hash-partitioned aggregate with a
    map-side partial step: a path that repeats many times is reduced before the
    shuffle, and no window has to sort a hot key in one task.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(version_order(*fields)).alias("_v")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in fields])


def documents(rows: DataFrame) -> DataFrame:
    """One document per path at its latest version: ``path, collection, body, modified_at, ingested_at``."""
    return latest_versions(rows).select("path", "collection", "body", "modified_at", "ingested_at")


def scan_whole_text(rows: DataFrame) -> DataFrame:
    """Distinct file rows (null equals null) with ``n_chars``, the body's code-point count."""
    return rows.select("path", "collection", "body", "modified_at", "ingested_at").distinct().withColumn(
        "n_chars", F.char_length("body").cast("int")
    )
