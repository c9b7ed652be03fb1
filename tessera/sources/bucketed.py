"""A keyed table stored in hash buckets, where each version rewrites only the buckets it changes.

Layout under the table folder:

* ``v<number>/bucket=<b>/`` - Parquet files of the buckets written by that version.
* ``_manifest/v<number>/`` - a tiny table ``bucket, folder, buckets`` naming, for every
  bucket, the version folder that holds its current rows, and the table's number of buckets.

Spark writes ``_SUCCESS`` last, so a manifest without it (a failed write) is
ignored and the previous version stays current.  Nothing is overwritten, so a
job can read the current version and write the next one at once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _numbers(spark: SparkSession, folder: str, complete: bool) -> list[int]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark._jvm
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if not m:
            continue
        if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of ``table``, oldest first."""
    return _numbers(spark, f"{table}/_manifest", complete=True)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, table: str) -> dict[int, str]:
    """``bucket -> folder`` of the current version (empty for a new table); at most one row per bucket."""
    done = versions(spark, table)
    if not done:
        return {}
    rows = spark.read.parquet(f"{table}/_manifest/v{done[-1]:08d}").collect()
    return {r.bucket: r.folder for r in rows}


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """The number of buckets that the table was made with; ``None`` for a new table."""
    done = versions(spark, table)
    row = spark.read.parquet(f"{table}/_manifest/v{done[-1]:08d}").first() if done else None
    return None if row is None else row["buckets"]


def read_buckets(spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame | None:
    """Current rows of the given buckets (all when ``None``), or ``None`` if none exist."""
    current = manifest(spark, table)
    folders = [f for b, f in sorted(current.items()) if buckets is None or b in buckets]
    return spark.read.parquet(*folders) if folders else None


def write_version(rows: DataFrame, table: str, buckets: int, touched: list[int]) -> None:
    """Writes ``rows`` (holding a ``bucket`` column) as the next version of the ``touched`` buckets."""
    spark = rows.sparkSession
    current = manifest(spark, table)
    taken = sorted(set(_numbers(spark, table, complete=False)) | set(_numbers(spark, f"{table}/_manifest", False)))
    number = (taken[-1] + 1) if taken else 1
    folder = f"{table}/v{number:08d}"
    rows.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    written = {b: f"{folder}/bucket={b}" for b in touched}
    merged = {**current, **written}
    entries = [(int(b), f, buckets) for b, f in sorted(merged.items())]
    spark.createDataFrame(entries, "bucket int, folder string, buckets int").coalesce(1).write.mode("errorifexists").parquet(
        f"{table}/_manifest/v{number:08d}")
