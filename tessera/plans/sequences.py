"""Sequence jobs over ``step_log``, ``encoded_runs`` and ``nested_lists``.

Parameters are checked before any data is read, so a bad value fails while the
plan is built rather than inside a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sequences as sq
from tessera.sources.tables import read_table


def steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "step_log")


def positioned_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct steps with ``pos``, ``len``, ``run_start`` and ``run_id`` per sequence."""
    return sq.ordered_steps(steps(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positioned_steps(spark, tables_dir)


def seq_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_last(steps(spark, tables_dir))


def seq_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_length(steps(spark, tables_dir))


def seq_nth(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    return sq.seq_nth(steps(spark, tables_dir), n)


def seq_penultimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_penultimate(steps(spark, tables_dir))


def seq_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_reverse(positioned_steps(spark, tables_dir))


def seq_is_palindrome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_is_palindrome(positioned_steps(spark, tables_dir))


def seq_duplicate(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return sq.seq_duplicate(positioned_steps(spark, tables_dir), n)


def seq_drop_every_nth(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return sq.seq_drop_every_nth(positioned_steps(spark, tables_dir), n)


def seq_split(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    return sq.seq_split(positioned_steps(spark, tables_dir), n)


def seq_slice(spark: SparkSession, tables_dir: str, start: int = 3, stop: int = 7) -> DataFrame:
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    return sq.seq_slice(steps(spark, tables_dir), start, stop)


def seq_rotate(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return sq.seq_rotate(positioned_steps(spark, tables_dir), n)


def seq_remove_at(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    return sq.seq_remove_at(positioned_steps(spark, tables_dir), n)


def seq_compress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_compress(_runs(spark, tables_dir)).withColumn("pos", F.col("pos").cast("int"))


def seq_rle_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_rle_encode(_runs(spark, tables_dir))


def seq_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.seq_pack(seq_rle_encode(spark, tables_dir))


def sequence_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol over all sequences: ``symbol, n_runs, mean_run_len, max_run_len`` (null is a symbol)."""
    runs = seq_rle_encode(spark, tables_dir)
    return runs.groupBy("symbol").agg(
        F.count("*").alias("n_runs"), F.avg("run_len").alias("mean_run_len"), F.max("run_len").alias("max_run_len"))


def state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each symbol gives way to each other one, and how long it lasted before."""
    return sq.state_transitions(_runs(spark, tables_dir))


def seq_rle_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.rle_decode(read_table(spark, tables_dir, "encoded_runs"))


def seq_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per value of each list of groups, numbered across the whole list.

    Null and empty groups add nothing; a null value inside a group is kept.
    ``flatten`` runs per row, so there is no shuffle.
    """
    lists = read_table(spark, tables_dir, "nested_lists")
    flat = F.flatten(F.filter(F.col("groups"), lambda g: g.isNotNull()))
    return lists.select("list_id", F.posexplode(flat).alias("pos", "value"))


# --- DuckDB statements of the same results -------------------------------------------------

_STEPS_SQL = """
s AS (SELECT DISTINCT ON (step_id) step_id, seq_id, ts, symbol FROM step_log),
p AS (
  SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY ts, step_id) - 1 AS pos,
    count(*) OVER (PARTITION BY seq_id) AS len
  FROM s
),
st AS (
  SELECT *, (pos = 0 OR symbol IS DISTINCT FROM lag(symbol) OVER (PARTITION BY seq_id ORDER BY pos)) AS run_start
  FROM p
),
r AS (
  SELECT *, CAST(sum(CAST(run_start AS INTEGER)) OVER (PARTITION BY seq_id ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) AS run_id
  FROM st
),
enc AS (SELECT seq_id, run_id, count(*) AS run_len, any_value(symbol) AS symbol FROM r GROUP BY seq_id, run_id)"""


def _steps_sql(body: str) -> str:
    return "WITH " + _STEPS_SQL + "\n" + body


LAST_STEP_SQL = _steps_sql("SELECT seq_id, step_id, symbol FROM p WHERE pos = len - 1")
SEQUENCE_LENGTH_SQL = _steps_sql("SELECT seq_id, count(*) AS length FROM s GROUP BY seq_id")
NTH_STEP_SQL = _steps_sql("SELECT seq_id, step_id, symbol FROM p WHERE pos = 2")
PENULTIMATE_STEP_SQL = _steps_sql("SELECT seq_id, step_id, symbol FROM p WHERE pos = len - 2")
REVERSED_SQL = _steps_sql("SELECT seq_id, len - 1 - pos AS pos, step_id, symbol FROM p")
PALINDROME_SQL = _steps_sql("""
SELECT a.seq_id, bool_and(a.symbol IS NOT DISTINCT FROM b.symbol) AS is_palindrome
FROM p a JOIN p b ON a.seq_id = b.seq_id AND b.pos = a.len - 1 - a.pos GROUP BY a.seq_id""")
DUPLICATED_SQL = _steps_sql("""
SELECT seq_id, pos * 2 + c AS pos, CAST(c AS INTEGER) AS copy, step_id, symbol FROM p, range(2) t(c)""")
DROP_EVERY_THIRD_SQL = _steps_sql("""
SELECT seq_id, CAST(pos - floor((pos + 1) / 3) AS BIGINT) AS pos, step_id, symbol FROM p WHERE (pos + 1) % 3 <> 0""")
SPLIT_AT_3_SQL = _steps_sql("""
SELECT seq_id, CASE WHEN pos < 3 THEN 'first' ELSE 'rest' END AS part,
  CASE WHEN pos < 3 THEN pos ELSE pos - 3 END AS pos, step_id, symbol FROM p""")
SLICE_3_7_SQL = _steps_sql("SELECT seq_id, pos - 3 AS pos, step_id, symbol FROM p WHERE pos >= 3 AND pos < 7")
ROTATE_3_SQL = _steps_sql("""
SELECT seq_id, CASE WHEN 3 >= len THEN pos ELSE ((pos - 3) % len + len) % len END AS pos, step_id, symbol FROM p""")
REMOVE_AT_1_SQL = _steps_sql("""
SELECT seq_id, step_id, symbol, pos = 1 AS removed,
  CASE WHEN pos = 1 THEN NULL WHEN pos < 1 THEN pos ELSE pos - 1 END AS pos FROM p""")
COMPRESSED_SQL = _steps_sql("SELECT seq_id, run_id AS pos, step_id, symbol FROM r WHERE run_start")
RLE_SQL = _steps_sql("SELECT seq_id, run_id, run_len, symbol FROM enc")
RUN_STATS_SQL = _steps_sql("""
SELECT symbol, count(*) AS n_runs, avg(run_len) AS mean_run_len, max(run_len) AS max_run_len FROM enc GROUP BY symbol""")
STATE_TRANSITIONS_SQL = _steps_sql("""
SELECT from_symbol, to_symbol, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_symbol) AS share,
  avg(epoch_us(until) - epoch_us(since)) / 1e6 AS mean_stay_seconds
FROM (
  SELECT symbol AS from_symbol, ts AS since, lead(symbol) OVER w AS to_symbol, lead(ts) OVER w AS until
  FROM r WHERE run_start WINDOW w AS (PARTITION BY seq_id ORDER BY run_id))
WHERE until IS NOT NULL GROUP BY from_symbol, to_symbol""")
PACKED_SQL = _steps_sql("SELECT seq_id, run_id, list_transform(range(run_len), lambda i: symbol) AS symbols FROM enc")

RLE_DECODED_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq_id, run_no) seq_id, run_no, run_len, symbol FROM encoded_runs WHERE run_len >= 1),
starts AS (
  SELECT *, coalesce(sum(run_len) OVER (PARTITION BY seq_id ORDER BY run_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM runs
)
SELECT seq_id, CAST(start + i AS BIGINT) AS pos, run_no, symbol FROM starts, range(run_len) t(i)"""

FLATTENED_SQL = """
WITH f AS (SELECT list_id, flatten(list_filter(groups, lambda g: g IS NOT NULL)) AS vals FROM nested_lists)
SELECT list_id, CAST(unnest(range(len(vals))) AS INTEGER) AS pos, unnest(vals) AS value FROM f"""
