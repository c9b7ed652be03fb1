"""Placing each row beside its successor in a global order, without a global sort in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The driver holds one bound for each range.
MAX_RANGES = 100_000


def with_next(rows: DataFrame, id_col: str, value_col: str, next_col: str, rows_per_range: int = 4000) -> DataFrame:
    """Add ``next_col``, the ``value_col`` of the row with the next smaller id; the last row gets the first one's.

    Rows are cut into ranges of ids.  A range also gets the first row of the
    range after it, so every successor is at hand and each row moves once.
    Ids are numbers and unique; a single row is its own successor.
    """
    n = rows.count()
    parts = max(1, min(MAX_RANGES, n // rows_per_range))
    ids = rows.select(F.col(id_col).cast("double").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    if cuts:
        placing = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_place_in", outputCol="_range")
        placed = placing.transform(rows.withColumn("_place_in", F.col(id_col).cast("double"))).drop("_place_in")
    else:
        placed = rows.withColumn("_range", F.lit(0.0))
    # The first row of each range, in descending order, is also the successor of the last row of the range above.
    firsts = sorted(placed.groupBy("_range").agg(F.max(id_col).alias("id")).collect(), reverse=True)
    if not firsts:
        return rows.withColumn(next_col, F.col(value_col))
    above = [(f["id"], g["_range"]) for f, g in zip(firsts, firsts[-1:] + firsts[:-1])]
    guests = rows.sparkSession.createDataFrame(above, f"_guest {rows.schema[id_col].dataType.simpleString()}, _also double")
    placed = placed.join(F.broadcast(guests), F.col(id_col) == F.col("_guest"), "left")
    home = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("_also").alias("range"), F.lit(True).alias("guest"))
    placed = placed.withColumn(
        "_at", F.explode(F.when(F.col("_also").isNull(), F.array(home)).otherwise(F.array(home, visit)))
    )
    order = Window.partitionBy("_at.range").orderBy(F.col("_at.guest"), F.col(id_col).desc())
    found = placed.withColumn(next_col, F.lead(value_col).over(order)).where("not _at.guest")
    return found.select(*rows.columns, next_col)
