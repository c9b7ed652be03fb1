"""Each sequence's steps as a stored table, of which a batch reads only the days that it adds to.

Every micro-batch is appended to a table of steps cut by day.  The sequences that
it touches are then read from the earliest day that they got a step for, together
with the last symbol before it, and passed over once in order.  All of that is
done in bulk, so the cost of a batch follows its steps, neither the number of
sequences that they belong to nor the length of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.batch_sink import STEP_SCHEMA, path_exists, run_to_completion, write_batch

BLOCK_STEPS = 2048
DAY_MICROS = 24 * 3600 * 1_000_000
STORED_SCHEMA = "seq_id long, step_id long, symbol string, ts long, received long, batch long, day int"
#: What a batch reports: one row of counts for each sequence, and the runs of each day that it changed, in blocks.
CHANGE_SCHEMA = (
    "seq_id long, late_steps long, splits long, merged long, added long, day int, part int, "
    "first_ts long, first_step long, run_lengths array<long>, run_symbols array<string>, last_symbol string"
)
ARROW_SCHEMA = pa.schema([
    *((name, pa.int64()) for name in ("seq_id", "late_steps", "splits", "merged", "added")),
    ("day", pa.int32()), ("part", pa.int32()), ("first_ts", pa.int64()), ("first_step", pa.int64()),
    ("run_lengths", pa.list_(pa.int64())), ("run_symbols", pa.list_(pa.string())), ("last_symbol", pa.string()),
])
#: Stands for a neighbour that isn't there; a symbol may be null.
NOTHING = object()


class SequencePass:
    """One pass over a sequence's steps in order: late new steps by what they did, and the runs of changed days."""

    def __init__(self, seq_id: int, block_steps: int) -> None:
        self.seq_id, self.block_steps = seq_id, block_steps
        self.splits = self.merged = self.added = 0
        # Steps that no step to their right has preceded in arrival yet: arrival, symbol, symbol before it then.
        self.waiting: list[tuple] = []
        self.key = self.day = None
        self.blocks: list[tuple] = []
        self.size, self.changed = 0, False

    def arrive(self, arrival: int | None, symbol: str | None) -> None:
        """Settle the steps that came after this one did, and find what stood before it; stored steps have no ``arrival``."""
        waiting = self.waiting
        while waiting and waiting[-1][0] is not None and (arrival is None or waiting[-1][0] > arrival):
            _, late, before = waiting.pop()
            if late == before or late == symbol:
                self.merged += 1
            elif before == symbol:
                self.splits += 1
            else:
                self.added += 1
        before = waiting[-1][1] if waiting else NOTHING
        if arrival is None:
            waiting.clear()
        waiting.append((arrival, symbol, before))

    def add(self, ts: int, step_id: int, symbol: str | None, arrival: int | None, day: int) -> Iterator[tuple]:
        """Take the next step; copies of the last one change nothing."""
        if self.key == (ts, step_id):
            return
        if day != self.day:
            yield from self.finished_day()
            self.day = day
        self.key = ts, step_id
        self.arrive(arrival, symbol)
        self.changed |= arrival is not None
        if self.size % self.block_steps == 0:
            self.blocks.append((ts, step_id, [], []))
        self.size += 1
        _, _, lengths, symbols = self.blocks[-1]
        if symbols and symbols[-1] == symbol:
            lengths[-1] += 1
        else:
            lengths.append(1)
            symbols.append(symbol)

    def finished_day(self) -> Iterator[tuple]:
        if self.changed:
            for part, block in enumerate(self.blocks):
                yield self.seq_id, 0, 0, 0, 0, self.day, part, *block, block[3][-1]
        self.blocks, self.size, self.changed = [], 0, False

    def finish(self) -> Iterator[tuple]:
        yield from self.finished_day()
        late = self.splits + self.merged + self.added
        yield self.seq_id, late, self.splits, self.merged, self.added, *[None] * 7


def pass_over(steps: DataFrame, block_steps: int) -> DataFrame:
    """What ``SequencePass`` reports for steps with an ``arrival`` (null if stored before) and a ``day`` (null for a last symbol)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []
        for batch in batches:
            for seq_id, ts, step_id, symbol, arrival, day in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.seq_id != seq_id:
                    if current is not None:
                        found.extend(current.finish())
                    current = SequencePass(seq_id, block_steps)
                if day is None:
                    current.arrive(None, symbol)
                else:
                    found.extend(current.add(ts, step_id, symbol, arrival, day))
            yield reported(found)
            found = []
        if current is not None:
            yield reported(list(current.finish()))

    def reported(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(ARROW_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)

    placed = steps.repartition("seq_id").sortWithinPartitions("seq_id", F.col("day").isNotNull(), "ts", "step_id", "batch", "arrival")
    return placed.select("seq_id", "ts", "step_id", "symbol", "arrival", "day").mapInArrow(run, CHANGE_SCHEMA)


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """What all batches reported, with the number of each ``batch``."""
    return spark.read.schema(f"{CHANGE_SCHEMA}, batch long").parquet(changes)


def touched_steps(spark: SparkSession, stored: str, changes: str, batch_id: int) -> DataFrame:
    """The steps of a batch and the stored ones of the same sequences, from the first day that each got a step for.

    One row without a day holds the last symbol before that day, if there is one.
    """
    steps = spark.read.schema(STORED_SCHEMA).parquet(stored)
    new = steps.where(F.col("batch") == batch_id).withColumn("arrival", F.col("received"))
    if batch_id == 0 or not path_exists(spark, changes):
        return new
    first = new.agg(F.min("day")).first()[0]
    if first is None:
        return new
    lows = new.groupBy(F.col("seq_id").alias("touched")).agg(F.min("day").alias("low"))
    same = F.col("seq_id").eqNullSafe(F.col("touched"))
    earlier = steps.where((F.col("batch") < batch_id) & (F.col("day") >= first)).withColumn("arrival", F.lit(None).cast("long"))
    earlier = earlier.join(lows, same & (F.col("day") >= F.col("low"))).select(new.columns)
    blocks = read_changes(spark, changes).where((F.col("batch") < batch_id) & F.col("day").isNotNull())
    before = blocks.select("seq_id", "day", "batch", "part", "last_symbol").join(lows, same & (F.col("day") < F.col("low")))
    last = F.max(F.struct("day", "part", "batch", "last_symbol"))["last_symbol"].alias("symbol")
    return new.unionByName(earlier).unionByName(before.groupBy("seq_id").agg(last), allowMissingColumns=True)


def follow_steps(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                 available_now: bool = True, block_steps: int = BLOCK_STEPS):
    """Streams step files (oldest first) into ``<work_dir>/steps`` and writes what each batch changed to ``<work_dir>/changes``.

    Files must hold the steps in their order of arrival; how they are dealt into
    batches makes no difference.  A rerun with the same checkpoint goes on after
    the last finished batch.  Returns the finished query.
    """
    stored, changes = f"{work_dir}/steps", f"{work_dir}/changes"
    stream = spark.readStream.schema(STEP_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"
    steps = stream.select("seq_id", "step_id", "symbol", F.expr(micros.format("ts")).alias("ts"),
                          F.expr(micros.format("received_at")).alias("received"))
    steps = steps.withColumn("day", F.floor(F.col("ts") / DAY_MICROS).cast("int"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, stored, batch_id, ["day"])
        write_batch(pass_over(touched_steps(spark, stored, changes, batch_id), block_steps), changes, batch_id)

    return run_to_completion(steps.writeStream.outputMode("append").foreachBatch(process), checkpoint_dir, available_now)
