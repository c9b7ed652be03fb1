"""Size checks before broadcasting a join side or sorting exploded texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries and word lists up to this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000

# Text of one task where each token becomes a row: about 20 times as much memory when these are sorted.
TASK_TEXT_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows`` is a known upper bound on the row count, such as the row count of
    the raw table ``df`` is derived from (a Parquet count reads only file
    footers); without it ``df`` is counted.  Above the bound the join falls
    back to a shuffle join, which adaptive execution may still turn into a
    broadcast once it sees the real size.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def spread_text(docs: DataFrame, source: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` dealt by ``key`` into parts of about ``TASK_TEXT_BYTES`` of ``text``, if there is more than that for each core.

    Spark sizes shuffle partitions by their compressed bytes, which tell little
    about the rows that a text explodes into.  ``source`` is the raw table, whose
    text bounds that of ``docs`` and is measured in one scan.
    """
    size = source.select(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // TASK_TEXT_BYTES)
    return docs.repartition(parts, key) if parts > docs.sparkSession.sparkContext.defaultParallelism else docs
