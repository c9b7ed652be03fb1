"""Ordered-sequence operators: positions, runs and reshaping of per-key sequences.

A sequence is the rows of one key (``seq_id``) ordered by ``(ts, step_id)``;
redelivered copies of a step (same ``step_id``) count once.

Positions and runs are computed without sorting a whole sequence in one
task.  A plain ``Window.partitionBy(seq_id)`` would put a hot sequence - which
may hold a third of all rows - on one executor.  Instead a hot sequence is cut
into contiguous blocks at approximate quantiles of its timestamps, and of its
step ids where many steps share a timestamp; each ``(seq_id, block)`` is numbered in one sorted pass, and a small per-block
table supplies each block's position offset, the number of runs before it and
whether it continues the previous block's last run.

Jobs that need only steps near an end of each sequence don't number the others:
every task passes on just its first few steps of a sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_folder

_UNBOUNDED = Window.unboundedPreceding

# A key with more rows than this is cut into blocks of about this many rows.
BLOCK_ROWS = 1_000_000

# Up to so many steps from an end are found without numbering the others; the planner limits ranks up to here.
EDGE_STEPS = 1000

# Blocks that a block with too many rows is cut into at a time.
FAN_OUT = 64


def _bounds(column: str, low: Column, step: Column) -> Column:
    """Every ``step``-th quantile above the lowest value; where most rows share that, all others are cut off from it."""
    cuts = F.array_distinct(F.filter(f"_q_{column}", lambda q, i: ((i + 1) % step == 0) & (q > low)))
    return F.when(F.size(cuts) > 0, cuts).otherwise(F.array_compact(F.array(f"_next_{column}")))


def _bounds_passed(column: str) -> Column:
    """How many of its block's bounds a row has reached, null where the column has none."""
    bounds = F.col(f"_bounds_{column}")
    return F.when(bounds.isNotNull(), F.size(F.filter(bounds, lambda bound: bound <= F.col(column))))


def with_blocks(df: DataFrame, key: str, order: str | Sequence[str], block_rows: int = BLOCK_ROWS, fan_out: int = FAN_OUT) -> DataFrame:
    """Adds ``_blk``: a block number that rises with the columns of ``order`` within each key.

    Each key starts as one block.  Blocks of more than ``block_rows`` rows are
    cut at approximate quantiles of the first column that varies in them, again
    and again until none is left that can be cut; rows that are equal in all
    columns always share a block.  The bounds of each level are stored, so every
    branch of a plan gets the same numbers.  There are at most
    ``rows / block_rows`` bounds lists a level; whether they are broadcast is
    left to the planner, which knows their stored size.
    """
    order = [order] if isinstance(order, str) else list(order)
    df = df.withColumn("_blk", F.lit(0).cast("long"))
    probs = [i / fan_out for i in range(1, fan_out)]
    while True:
        ends = [f(c).alias(f"_{name}_{c}") for c in order for f, name in ((F.min, "low"), (F.max, "high"))]
        large = df.groupBy(key, "_blk").agg(F.count("*").alias("_n"), *ends).where(F.col("_n") > block_rows)
        if large.isEmpty():
            return df
        # A block gets about as many parts as it has multiples of block_rows, by every so many quantiles.
        step = F.greatest(F.lit(1), F.floor(F.lit(fan_out) / F.ceil(F.col("_n") / F.lit(block_rows))))
        found, bounds, alike = [], [], F.lit(True)
        for c in order:
            low, high = F.col(f"_low_{c}"), F.col(f"_high_{c}")
            found += [F.percentile_approx(c, probs, 100 * fan_out).alias(f"_q_{c}"),
                      F.min(F.when(F.col(c) > low, F.col(c))).alias(f"_next_{c}")]
            bounds.append(F.when(alike, _bounds(c, low, step)).alias(f"_bounds_{c}"))
            alike = alike & (low == high)
        group = [key, "_blk", "_n", *(f"_{name}_{c}" for c in order for name in ("low", "high"))]
        cuts = df.join(large, [key, "_blk"]).groupBy(*group).agg(*found).select(key, "_blk", *bounds)
        total = sum((F.coalesce(F.size(f"_bounds_{c}"), F.lit(0)) for c in order), F.lit(0))
        folder = new_folder(df.sparkSession, "sequence-blocks")
        cuts.where(total > 0).write.parquet(folder)
        stored = df.sparkSession.read.parquet(folder)
        if stored.isEmpty():
            return df
        part = F.lit(0)
        for c in order:
            part = part + F.coalesce(_bounds_passed(c), F.lit(0))
        df = df.join(stored, [key, "_blk"], "left").withColumn("_blk", F.col("_blk") * fan_out + part)
        df = df.drop(*(f"_bounds_{c}" for c in order))


def ordered_steps(steps: DataFrame, key: str = "seq_id", order: Sequence[str] = ("ts", "step_id"),
                  id_col: str = "step_id", value: str = "symbol", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct steps with their position and run: adds ``pos``, ``len``, ``run_start`` and ``run_id``.

    Copies of an ``id_col`` share ``(ts, step_id)``, so they sit next to each
    other in their block and are dropped there.  One sorted pass over each
    ``(key, block)`` yields local positions, local run starts and the block's
    totals; one row per block forms a small table from which every block
    learns its position offset, the number of runs before it and whether its
    first step continues the previous block's last run.  Values compare
    exactly, null equal to null.
    """
    order = list(order)
    sv = F.struct(F.col(value).alias("v"))
    blocked = with_blocks(steps, key, order, block_rows)
    w = Window.partitionBy(key, "_blk").orderBy(*order)
    flagged = blocked.select("*", F.lag(id_col).over(w).alias("_prev_id"), F.lag(sv).over(w).alias("_prev_v"))
    unique = flagged.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(id_col)))
    starts = F.col("_prev_v").isNull() | ~F.col("_prev_v")["v"].eqNullSafe(F.col(value))
    unique = unique.withColumn("_ls", starts.cast("long")).drop("_prev_id", "_prev_v")

    whole = w.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    local = unique.select(
        "*",
        (F.row_number().over(w) - 1).alias("_lpos"),
        F.sum("_ls").over(w.rowsBetween(_UNBOUNDED, 0)).alias("_lrun"),
        F.count("*").over(whole).alias("_bn"),
        F.first(sv).over(whole).alias("_bfirst"),
        F.last(sv).over(whole).alias("_blast"),
        F.sum("_ls").over(whole).alias("_bruns"),
    )

    wk = Window.partitionBy(key).orderBy("_blk")
    blocks = local.where(F.col("_lpos") == 0).select(key, "_blk", "_bn", "_bruns", "_bfirst", "_blast")
    prev_last = F.lag("_blast").over(wk)
    blocks = blocks.select(
        key, "_blk", "_bn", "_bruns",
        (prev_last.isNotNull() & prev_last["v"].eqNullSafe(F.col("_bfirst")["v"])).cast("long").alias("_cont"),
    )
    offsets = blocks.select(
        key, "_blk", "_cont",
        F.coalesce(F.sum("_bn").over(wk.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("_boff"),
        F.sum("_bn").over(Window.partitionBy(key)).alias("len"),
        F.coalesce(F.sum(F.col("_bruns") - F.col("_cont")).over(wk.rowsBetween(_UNBOUNDED, -1)), F.lit(0))
        .alias("_roff"),
    )
    out = local.drop("_bn", "_bruns", "_bfirst", "_blast").join(offsets, [key, "_blk"])
    continues = (F.col("_lpos") == 0) & (F.col("_cont") == 1)
    return out.select(
        *steps.columns,
        "_blk",
        (F.col("_boff") + F.col("_lpos")).cast("long").alias("pos"),
        "len",
        ((F.col("_ls") == 1) & ~continues).alias("run_start"),
        (F.col("_roff") + F.col("_lrun") - 1 - F.col("_cont")).cast("int").alias("run_id"),
    )


def _blocks(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return int(blocks)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# --- Aggregates that need no positions -------------------------------------------------------

def seq_last(steps: DataFrame, key: str = "seq_id") -> DataFrame:
    """``seq_id, step_id, symbol`` of the latest step: one aggregate with a map-side partial step."""
    last = F.max_by(F.struct("step_id", "symbol"), F.struct("ts", "step_id")).alias("_l")
    return steps.groupBy(key).agg(last).select(key, "_l.step_id", "_l.symbol")


def seq_length(steps: DataFrame, key: str = "seq_id") -> DataFrame:
    """``seq_id, length``: distinct step ids per sequence (copies do not count)."""
    per_step = steps.select(key, "step_id").distinct()
    return per_step.groupBy(key).agg(F.count("*").alias("length"))


# --- Steps near an end ------------------------------------------------------------------------

def edge_steps(steps: DataFrame, n: int, from_end: bool = False, key: str = "seq_id",
               order: Sequence[str] = ("ts", "step_id")) -> DataFrame:
    """The first (or last) ``n`` distinct steps of every sequence, with ``place`` counted from that end, from 0.

    The rank has a limit that is applied before the shuffle too, so a task passes
    on ``n`` steps of a sequence at most and a long sequence is not collected in
    one place.  Copies share a rank and are dropped from what is left.
    """
    columns = [F.col(c).desc() if from_end else F.col(c) for c in order]
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy(*columns))
    near = steps.select(key, *order, "symbol").withColumn("_rank", rank).where(F.col("_rank") <= n)
    return near.distinct().withColumn("place", (F.col("_rank") - 1).cast("long")).drop("_rank")


def first_steps(steps: DataFrame, n: int) -> DataFrame:
    """The first ``n`` steps with ``place``; all steps are numbered, in blocks, only where ``n`` exceeds EDGE_STEPS."""
    if n <= EDGE_STEPS:
        return edge_steps(steps, n)
    return ordered_steps(steps).where(F.col("pos") < n).withColumn("place", F.col("pos"))


def seq_nth(steps: DataFrame, n: int) -> DataFrame:
    """The step at position ``n`` of every sequence long enough to have it."""
    return first_steps(steps, n + 1).where(F.col("place") == n).select("seq_id", "step_id", "symbol")


def seq_penultimate(steps: DataFrame) -> DataFrame:
    """The step before the latest of every sequence with at least two steps."""
    return edge_steps(steps, 2, from_end=True).where("place = 1").select("seq_id", "step_id", "symbol")


def seq_slice(steps: DataFrame, start: int, stop: int) -> DataFrame:
    """Positions ``start <= pos < stop``, renumbered from 0."""
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    kept = first_steps(steps, stop).where(F.col("place") >= start)
    return kept.select("seq_id", (F.col("place") - start).alias("pos"), "step_id", "symbol")


# --- Operators on positions ------------------------------------------------------------------

def seq_reverse(positioned: DataFrame) -> DataFrame:
    """Positions counted from the end: ``pos = len - 1 - pos``."""
    return positioned.select("seq_id", (F.col("len") - 1 - F.col("pos")).alias("pos"), "step_id", "symbol")


def seq_is_palindrome(positioned: DataFrame) -> DataFrame:
    """``seq_id, is_palindrome``: every position's symbol equals its mirror's (null equals null).

    The first half is joined to the mirrored second half on ``(seq_id, pos)``;
    that key spreads a long sequence over many tasks.
    """
    front = positioned.where(F.col("pos") * 2 < F.col("len") - 1).select("seq_id", "pos", F.col("symbol").alias("a"))
    back = positioned.where(F.col("pos") * 2 > F.col("len") - 1).select(
        "seq_id", (F.col("len") - 1 - F.col("pos")).alias("pos"), F.col("symbol").alias("b"))
    mismatches = front.join(back, ["seq_id", "pos"]).where(~F.col("a").eqNullSafe(F.col("b")))
    bad = mismatches.select("seq_id").distinct().withColumn("_bad", F.lit(True))
    ids = positioned.where(F.col("pos") == 0).select("seq_id")
    return ids.join(bad, "seq_id", "left").select("seq_id", F.col("_bad").isNull().alias("is_palindrome"))


def seq_duplicate(positioned: DataFrame, n: int) -> DataFrame:
    """Each step repeated ``n`` times in place: ``pos = pos * n + copy``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    copies = positioned.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.select("seq_id", (F.col("pos") * n + F.col("copy")).alias("pos"), F.col("copy").cast("int"),
                         "step_id", "symbol")


def seq_drop_every_nth(positioned: DataFrame, n: int) -> DataFrame:
    """Drops every step whose position + 1 is a multiple of ``n``; the rest are renumbered."""
    if n < 1:
        raise ValueError("n must be at least 1")
    kept = positioned.where((F.col("pos") + 1) % n != 0)
    new_pos = F.col("pos") - F.floor((F.col("pos") + 1) / n)
    return kept.select("seq_id", new_pos.cast("long").alias("pos"), "step_id", "symbol")


def seq_split(positioned: DataFrame, n: int) -> DataFrame:
    """``part`` 'first' for positions below ``n`` and 'rest' after, renumbered within each part."""
    if n < 0:
        raise ValueError("n must not be negative")
    first = F.col("pos") < n
    return positioned.select(
        "seq_id", F.when(first, "first").otherwise("rest").alias("part"),
        F.when(first, F.col("pos")).otherwise(F.col("pos") - n).alias("pos"), "step_id", "symbol",
    )


def seq_rotate(positioned: DataFrame, n: int) -> DataFrame:
    """Left by ``n`` (right if negative); ``|n| >= len`` leaves a sequence unchanged."""
    new_pos = F.when(F.lit(abs(n)) >= F.col("len"), F.col("pos")).otherwise(F.pmod(F.col("pos") - n, F.col("len")))
    return positioned.select("seq_id", new_pos.cast("long").alias("pos"), "step_id", "symbol")


def seq_remove_at(positioned: DataFrame, n: int) -> DataFrame:
    """Flags the step at position ``n`` as removed and renumbers the others."""
    if n < 0:
        raise ValueError("n must not be negative")
    removed = F.col("pos") == n
    new_pos = F.when(removed, F.lit(None)).when(F.col("pos") < n, F.col("pos")).otherwise(F.col("pos") - 1)
    return positioned.select("seq_id", "step_id", "symbol", removed.alias("removed"), new_pos.cast("long").alias("pos"))


# --- Operators on runs -----------------------------------------------------------------------

def seq_compress(runs: DataFrame) -> DataFrame:
    """One row per run: ``seq_id, pos (run number), step_id (first step), symbol``."""
    return runs.where("run_start").select("seq_id", F.col("run_id").alias("pos"), "step_id", "symbol")


def seq_rle_encode(runs: DataFrame) -> DataFrame:
    """``seq_id, run_id, run_len, symbol``; a run split over blocks is merged by the aggregate."""
    return runs.groupBy("seq_id", "run_id").agg(
        F.count("*").alias("run_len"), F.first(F.when(F.col("run_start"), F.struct("symbol")), ignorenulls=True).alias("_s")
    ).select("seq_id", "run_id", "run_len", F.col("_s.symbol").alias("symbol"))


def seq_pack(encoded: DataFrame) -> DataFrame:
    """``seq_id, run_id, symbols``: each run as a list holding its symbol once per step."""
    return encoded.select("seq_id", "run_id",
                          F.array_repeat(F.col("symbol"), F.col("run_len").cast("int")).alias("symbols"))


def state_transitions(runs: DataFrame) -> DataFrame:
    """``from_symbol, to_symbol, transitions, share, mean_stay_seconds`` over all sequences.

    Each run is joined to the one after it on ``(seq_id, run_id)``, which
    spreads a long sequence over many tasks.  ``share`` is the part of the
    moves out of ``from_symbol``; a stay lasts from the first step of a run to
    the first step of the next.  Null is a symbol like any other.
    """
    starts = runs.where("run_start").select("seq_id", "run_id", F.col("symbol").alias("from_symbol"), F.col("ts").alias("since"))
    entered = starts.select("seq_id", (F.col("run_id") - 1).alias("run_id"), F.col("from_symbol").alias("to_symbol"),
                            F.col("since").alias("until"))
    stay = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until"))
    moves = starts.join(entered, ["seq_id", "run_id"]).groupBy("from_symbol", "to_symbol").agg(
        F.count("*").alias("transitions"), (F.avg(stay) / 1e6).alias("mean_stay_seconds"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_symbol"))
    return moves.select("from_symbol", "to_symbol", "transitions", (F.col("transitions") / leaving).alias("share"),
                        "mean_stay_seconds")


# --- Decoding stored runs --------------------------------------------------------------------

# Values produced from one chunk of a run; long runs are cut into chunks that
# are spread over tasks before they are expanded.
DECODE_CHUNK = 4096


def rle_decode(runs: DataFrame, key: str = "seq_id", order: str = "run_no", length: str = "run_len",
               value: str = "symbol", block_rows: int = BLOCK_ROWS, blocks: int | None = None) -> DataFrame:
    """``seq_id, pos, run_no, symbol``: one row per value of runs with a positive length.

    Rows repeating ``(seq_id, run_no)`` are copies.  Each run's start is the
    sum of the earlier lengths, computed with the same blockwise prefix sum
    as positions, so a sequence with very many runs is not sorted in one task.
    """
    distinct = runs.dropDuplicates([key, order]).where(F.col(length) >= 1)
    n_blocks = _blocks(runs, blocks)
    ranged = with_blocks(distinct, key, order, block_rows)
    w = Window.partitionBy(key, "_blk").orderBy(order)
    local = ranged.withColumn("_lsum", F.coalesce(F.sum(length).over(w.rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
    sizes = ranged.groupBy(key, "_blk").agg(F.sum(length).alias("_bs"))
    wk = Window.partitionBy(key).orderBy("_blk")
    offsets = sizes.select(key, "_blk", F.coalesce(F.sum("_bs").over(wk.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("_off"))
    starts = local.join(offsets, [key, "_blk"]).withColumn("_start", F.col("_off") + F.col("_lsum"))
    n_chunks = F.ceil(F.col(length) / F.lit(DECODE_CHUNK)).cast("int")
    chunks = starts.select(key, order, value, length, "_start", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_c"))
    chunks = chunks.repartition(n_blocks, key, order, "_c")
    in_chunk = F.least(F.lit(DECODE_CHUNK), F.col(length) - F.col("_c") * DECODE_CHUNK)
    values = chunks.select(key, order, value, "_start", "_c", F.explode(F.sequence(F.lit(0), in_chunk - 1)).alias("_i"))
    pos = F.col("_start") + F.col("_c") * DECODE_CHUNK + F.col("_i")
    return values.select(key, pos.cast("long").alias("pos"), order, value)
