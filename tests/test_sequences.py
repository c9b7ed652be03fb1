"""Hand-traced list cases and laws for the sequence operators, on cold and split (hot) sequences."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import sequences as sq

BASE = dt.datetime(2026, 1, 1)


def steps_of(spark, seqs, copies=()):
    """Rows of step_log for {seq_id: "letters"}; ``copies`` repeats some step ids."""
    rows, step = [], 0
    for seq_id, letters in seqs.items():
        for i, ch in enumerate(letters):
            step += 1
            sym = None if ch == "_" else ch
            rows.append((step, seq_id, BASE + dt.timedelta(minutes=i), sym, BASE + dt.timedelta(minutes=i, seconds=3)))
    rows += [r for r in rows if r[0] in set(copies)]
    return spark.createDataFrame(rows, "step_id long, seq_id long, ts timestamp_ntz, symbol string, "
                                       "received_at timestamp_ntz")


def letters(df, seq_id=1, col="symbol"):
    return "".join(r[col] or "_" for r in df.where(F.col("seq_id") == seq_id).orderBy("pos").collect())


@pytest.fixture(params=[10**9, 3], ids=["one-block", "split-blocks"])
def block_rows(request):
    return request.param


def positioned(spark, seqs, block_rows, copies=()):
    return sq.ordered_steps(steps_of(spark, seqs, copies), block_rows=block_rows)


def test_hot_sequences_are_cut_until_every_block_is_small(spark):
    rows = spark.range(5000).select(F.lit(1).alias("seq_id"), F.greatest("id", F.lit(500)).alias("at"))
    blocks = sq.with_blocks(rows, "seq_id", "at", block_rows=50, fan_out=4).groupBy("_blk").agg(
        F.count("*").alias("n"), F.min("at").alias("low"), F.max("at").alias("high")).orderBy("_blk").collect()
    assert sum(b.n for b in blocks) == 5000
    assert all(b.n <= 50 or b.low == b.high == 500 for b in blocks)
    assert all(a.high < b.low for a, b in zip(blocks, blocks[1:]))


def test_steps_of_one_timestamp_are_cut_by_their_ids(spark):
    rows = spark.range(4000).select(F.lit(1).alias("seq_id"), F.greatest("id", F.lit(3000)).alias("ts"), (F.col("id") % 977).alias("step_id"))
    blocks = sq.with_blocks(rows, "seq_id", ["ts", "step_id"], block_rows=60, fan_out=4).groupBy("_blk").agg(
        F.count("*").alias("n"), F.min(F.struct("ts", "step_id")).alias("low"), F.max(F.struct("ts", "step_id")).alias("high"))
    blocks = blocks.orderBy("_blk").collect()
    assert sum(b.n for b in blocks) == 4000 and all(b.n <= 60 for b in blocks)
    assert all(a.high < b.low for a, b in zip(blocks, blocks[1:]))


def test_steps_near_an_end_are_limited_before_the_shuffle(spark):
    s = steps_of(spark, {1: "abcdefghijk", 2: "xy"}, copies=[1, 2, 3, 11])
    assert [(r.seq_id, r.symbol) for r in sq.seq_nth(s, 2).collect()] == [(1, "c")]
    assert letters(sq.seq_slice(s, 1, 3)) == "bc" and letters(sq.seq_slice(s, 1, 3), 2) == "y"
    for found in (sq.seq_nth(s, 2), sq.seq_penultimate(s), sq.seq_slice(s, 1, 3)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("WindowGroupLimit") == 2


def test_far_positions_equal_near_ones(spark, monkeypatch):
    s = steps_of(spark, {1: "abcdefghijk", 2: "xy"}, copies=[2])
    monkeypatch.setattr(sq, "EDGE_STEPS", 1)
    assert letters(sq.seq_slice(s, 2, 5)) == "cde" and sq.seq_nth(s, 4).first().symbol == "e"


def test_last_and_penultimate(spark):
    s = steps_of(spark, {1: "112358", 2: "x"})
    last = {r.seq_id: r.symbol for r in sq.seq_last(s).collect()}
    assert last == {1: "8", 2: "x"}
    pen = {r.seq_id: r.symbol for r in sq.seq_penultimate(s).collect()}
    assert pen == {1: "5"}


def test_positions_ignore_copies(spark, block_rows):
    p = positioned(spark, {1: "abcdefghijk"}, block_rows, copies=[2, 5])
    assert letters(p) == "abcdefghijk"
    assert {r.len for r in p.collect()} == {11}


def test_compress_pack_and_encode(spark, block_rows):
    runs = positioned(spark, {1: "aaaabccaadeeee", 2: "a__a"}, block_rows, copies=[3])
    assert letters(sq.seq_compress(runs)) == "abcade"
    enc = sq.seq_rle_encode(runs)
    got = [(r.run_len, r.symbol) for r in enc.where("seq_id = 1").orderBy("run_id").collect()]
    assert got == [(4, "a"), (1, "b"), (2, "c"), (2, "a"), (1, "d"), (4, "e")]
    assert [(r.run_len, r.symbol) for r in enc.where("seq_id = 2").orderBy("run_id").collect()] == [
        (1, "a"), (2, None), (1, "a")]
    packed = [r.symbols for r in sq.seq_pack(enc).where("seq_id = 1").orderBy("run_id").collect()]
    assert ["".join(p) for p in packed] == ["aaaa", "b", "cc", "aa", "d", "eeee"]


def test_decode_restores_the_encoded_sequence(spark):
    runs = spark.createDataFrame(
        [(7, 1, 4, "a"), (7, 2, 1, "b"), (7, 4, 2, "c"), (7, 4, 2, "c"), (7, 5, 0, "z"), (7, 6, -1, "z"),
         (7, 7, None, "z"), (7, 9, 3, None), (8, 1, 5000, "q")],
        "seq_id long, run_no int, run_len int, symbol string")
    out = sq.rle_decode(runs, block_rows=2)
    assert letters(out, 7) == "aaaabcc___"
    assert out.where("seq_id = 8").count() == 5000
    assert [r.pos for r in out.where("seq_id = 8").orderBy("pos").select("pos").collect()] == list(range(5000))


def test_duplicate_drop_split_slice(spark, block_rows):
    p = positioned(spark, {1: "abccd", 2: "abcdefghijk"}, block_rows)
    assert letters(sq.seq_duplicate(p, 3)) == "aaabbbccccccddd"
    assert letters(sq.seq_drop_every_nth(p, 3), 2) == "abdeghjk"
    parts = sq.seq_split(p, 3).where("seq_id = 2")
    assert letters(parts.where("part = 'first'"), 2) == "abc" and letters(parts.where("part = 'rest'"), 2) == "defghijk"
    assert letters(sq.seq_slice(p, 3, 7), 2) == "defg"


def test_rotate_reverse_remove(spark, block_rows):
    p = positioned(spark, {1: "abcd", 2: "abcdefghijk"}, block_rows)
    assert letters(sq.seq_rotate(p, 3), 2) == "defghijkabc"
    assert letters(sq.seq_rotate(p, -2), 2) == "jkabcdefghi"
    assert letters(sq.seq_rotate(p, 5), 1) == "abcd"
    assert letters(sq.seq_reverse(p), 2) == "kjihgfedcba"
    removed = sq.seq_remove_at(p, 1).where("seq_id = 1")
    assert letters(removed.where("not removed"), 1) == "acd"
    assert removed.where("removed").first().symbol == "b"


def test_palindromes(spark, block_rows):
    p = positioned(spark, {1: "abcba", 2: "abba", 3: "a", 4: "ab", 5: "a_a", 6: "a_b"}, block_rows)
    flags = {r.seq_id: r.is_palindrome for r in sq.seq_is_palindrome(p).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: False, 5: True, 6: False}


def test_bad_parameters_fail_before_reading(spark):
    p = positioned(spark, {1: "ab"}, 10**9)
    for call in (lambda: sq.seq_duplicate(p, 0), lambda: sq.seq_drop_every_nth(p, 0),
                 lambda: sq.seq_split(p, -1), lambda: sq.seq_slice(p, 4, 2), lambda: sq.seq_remove_at(p, -1)):
        with pytest.raises(ValueError):
            call()


def test_state_transitions(spark, block_rows):
    p = positioned(spark, {1: "aaaabccaadeeee", 2: "a__a"}, block_rows)
    got = {(r.from_symbol, r.to_symbol): (r.transitions, round(r.share, 3), r.mean_stay_seconds)
           for r in sq.state_transitions(p).collect()}
    assert got == {("a", "b"): (1, 0.333, 240), ("b", "c"): (1, 1, 60), ("c", "a"): (1, 1, 120), ("a", "d"): (1, 0.333, 120),
                   ("d", "e"): (1, 1, 60), ("a", None): (1, 0.333, 60), (None, "a"): (1, 1, 120)}
