"""Streaming run-length encoding of event sequences, and what late events did to the runs.

Both read the changes that ``ordered_steps.follow_steps`` writes: the counts of
each batch's late steps, and the runs of every day that a batch changed.  A late
event may split or merge runs; the runs of its day are then written anew, and
those of the other days stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.ordered_steps import BLOCK_STEPS, follow_steps, read_changes


def encode_stream(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int = 1, available_now: bool = True, block_steps: int = BLOCK_STEPS):
    """Streams step files (oldest first) and maintains the tables in ``work_dir``; returns the finished query."""
    return follow_steps(spark, source_dir, work_dir, checkpoint_dir, max_files_per_trigger, available_now, block_steps)


def read_runs(spark: SparkSession, work_dir: str) -> DataFrame:
    """``seq_id, run_id, run_len, symbol``: the runs of each sequence as they stand now.

    A day's runs are kept in blocks, which come from the last batch that changed that day.  One row per
    block tells how many runs lie before it and whether it goes on with the last
    one, so no task sorts the steps or runs of a long sequence.
    """
    changes = read_changes(spark, f"{work_dir}/changes").where(F.col("day").isNotNull())
    latest = changes.groupBy("seq_id", "day", "part").agg(
        F.max_by(F.struct("first_ts", "first_step", "run_lengths", "run_symbols"), "batch").alias("b")).select("seq_id", "b.*")
    order = Window.partitionBy("seq_id").orderBy("first_ts", "first_step")
    first, last = F.struct(F.get("run_symbols", F.lit(0)).alias("s")), F.struct(F.element_at("run_symbols", -1).alias("s"))
    goes_on = F.coalesce((F.lag(last).over(order)["s"].eqNullSafe(first["s"]) & F.lag(last).over(order).isNotNull()).cast("long"),
                         F.lit(0))
    blocks = latest.withColumn("goes_on", goes_on)
    earlier = F.sum(F.size("run_lengths") - F.col("goes_on")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = blocks.withColumn("before", F.coalesce(earlier, F.lit(0))).select(
        "seq_id", "before", "goes_on", F.posexplode(F.arrays_zip("run_lengths", "run_symbols")).alias("i", "run"))
    numbered = runs.select("seq_id", (F.col("before") + F.col("i") - F.col("goes_on")).cast("int").alias("run_id"), "run.*")
    return numbered.groupBy("seq_id", "run_id").agg(F.sum("run_lengths").alias("run_len"), F.first("run_symbols").alias("symbol"))


def read_late_step_impact(spark: SparkSession, work_dir: str) -> DataFrame:
    """``seq_id, late_steps, splits, merged, added``: how late steps changed the runs that were there when they came.

    A late step merges into a neighbouring run of its symbol, splits a run of
    another symbol, or else adds a run of its own.
    """
    counts = ("late_steps", "splits", "merged", "added")
    return read_changes(spark, f"{work_dir}/changes").groupBy("seq_id").agg(*(F.sum(c).alias(c) for c in counts))
