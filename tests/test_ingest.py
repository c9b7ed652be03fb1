"""Upserts, validation and the streaming jobs on small inputs built here, restarts included."""

import datetime as dt
import itertools
import random

import pytest

from tessera.plans import ingest
from tessera.sources import bucketed
from tessera.streaming import corpus_ingest, document_frequency, ordered_steps, sequence_runs
from tests.oracle import normalise

T = dt.datetime(2026, 1, 1)
SCHEMA = "path string, collection string, body string, modified_at timestamp_ntz, ingested_at timestamp_ntz"


def at(hours):
    return T + dt.timedelta(hours=hours)


def corpus(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# Made-up file rows: versions, an exact repeat, a late older version, null and binary bodies.
ROWS = [
    ("a", "c1", "the cat", at(0), at(1)),
    ("a", "c1", "the cat", at(0), at(1)),
    ("a", "c1", "the dog", at(5), at(6)),
    ("a", "c1", "the old", at(2), at(30)),
    ("b", "c2", None, None, at(2)),
    ("b", "c2", "bin\x01ary", at(3), at(4)),
    ("c", "c2", "", at(1), at(2)),
    ("d", "c1", "tab\tand\r\nlines", None, at(3)),
]


def test_upsert_is_order_and_batch_independent_and_idempotent(spark, tmp_path):
    rows = corpus(spark, ROWS)
    table = str(tmp_path / "latest")
    ingest.upsert_latest(spark, table, corpus(spark, ROWS[4:]))
    ingest.upsert_latest(spark, table, corpus(spark, ROWS[:4]))
    again = ingest.upsert_latest(spark, table, rows)
    want = normalise(ingest.merge_latest(None, rows).collect())
    assert normalise(again.collect()) == want
    assert {r.path: r.body for r in again.collect()}["a"] == "the dog"
    assert bucketed.versions(spark, table) == [1, 2, 3]


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path / "latest")
    ingest.upsert_latest(spark, table, corpus(spark, ROWS), buckets=16)
    before = bucketed.manifest(spark, table)
    ingest.upsert_latest(spark, table, corpus(spark, [("a", "c1", "newest", at(50), at(51))]), buckets=16)
    after = bucketed.manifest(spark, table)
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1
    assert {r.path: r.body for r in bucketed.read_buckets(spark, table).collect()}["a"] == "newest"


def test_validation_reasons(spark):
    rows = corpus(spark, ROWS).dropDuplicates().withColumn("status", ingest.validation_status())
    got = [(r.path, r.body, r.status) for r in rows.collect()]
    assert ("b", None, "null_body") in got and ("b", "bin\x01ary", "binary") in got
    assert ("c", "", "empty_body") in got and ("d", "tab\tand\r\nlines", "no_mtime") in got
    assert sum(1 for g in got if g[2] == "ok") == 3


def land(spark, folder, chunks, schema=SCHEMA):
    for rows in chunks:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_appends_each_version_once_across_restarts(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "versions"), str(tmp_path / "ckpt")
    land(spark, src, [ROWS[:3], ROWS[3:5]])
    corpus_ingest.ingest_versions(spark, src, table, ckpt)
    land(spark, src, [ROWS[5:], ROWS[:2]])
    corpus_ingest.ingest_versions(spark, src, table, ckpt)
    got = normalise(corpus_ingest.read_versions(spark, table).collect())
    keys = [(r[0], r[3], r[2]) for r in got]
    assert len(keys) == len(set(keys)) == 7
    assert ("a", "c1", "the cat", at(0), at(1)) in got


def test_streamed_document_frequency_follows_latest_versions(spark, tmp_path):
    src, deltas, ckpt = str(tmp_path / "src"), str(tmp_path / "deltas"), str(tmp_path / "ckpt")
    land(spark, src, [ROWS[:2], ROWS[2:4]])
    document_frequency.track_document_frequency(spark, src, deltas, ckpt)
    land(spark, src, [ROWS[4:]])
    document_frequency.track_document_frequency(spark, src, deltas, ckpt)
    df = {r.token: r.df for r in document_frequency.read_document_frequency(spark, deltas).collect()}
    # Latest versions: a="the dog", b="bin\x01ary" -> "binary", c="", d="tab\tand\r\nlines" -> "tabandlines".
    assert df == {"the": 1, "dog": 1, "binary": 1, "tabandlines": 1}


def test_a_batch_writes_one_change_per_token_and_none_for_older_versions(spark, tmp_path):
    src, deltas, ckpt = str(tmp_path / "src"), str(tmp_path / "deltas"), str(tmp_path / "ckpt")
    chunks = [
        [(f"p{k}", "c", "the cat", at(5), at(5)) for k in range(4)],
        [("p0", "c", "an older dog", at(1), at(9)), ("p1", "c", "the cat", at(5), at(5)), ("p2", "c", "no mtime", None, at(9))],
        [("p3", "c", "the dog", at(5), at(5)), ("p2", "c", None, at(6), at(6))],
    ]
    for rows in chunks:
        land(spark, src, [rows])
        document_frequency.track_document_frequency(spark, src, deltas, ckpt)
    written = {(r.batch, r.token, r.delta) for r in spark.read.parquet(deltas).collect()}
    assert written == {(0, "the", 4), (0, "cat", 4), (2, "the", -1), (2, "cat", -2), (2, "dog", 1)}
    df = {r.token: r.df for r in document_frequency.read_document_frequency(spark, deltas).collect()}
    assert df == {"the": 3, "cat": 2, "dog": 1}


def test_streamed_runs_match_the_batch_encoding_with_late_steps(spark, tmp_path):
    schema = "step_id long, seq_id long, ts timestamp_ntz, symbol string, received_at timestamp_ntz"
    steps = [(i + 1, 1, at(i), s, at(i)) for i, s in enumerate("aabbbcaa")]
    late = (99, 1, at(2.5), "a", at(100))
    src, work, ckpt = str(tmp_path / "src"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    land(spark, src, [steps[:4], steps[4:]], schema)
    sequence_runs.encode_stream(spark, src, work, ckpt)
    land(spark, src, [[late, steps[0]]], schema)
    sequence_runs.encode_stream(spark, src, work, ckpt)
    runs = [(r.run_len, r.symbol) for r in sequence_runs.read_runs(spark, work).orderBy("run_id").collect()]
    # Sequence after the late step: a a b a b b c a a
    assert runs == [(2, "a"), (1, "b"), (1, "a"), (2, "b"), (1, "c"), (2, "a")]


def plain_impact(steps):
    """Late, splitting, merged and added steps of each sequence, from steps in their order of arrival."""
    stored, found = {}, {}
    for step_id, seq, ts, symbol, _ in steps:
        held, counts = stored.setdefault(seq, {}), found.setdefault(seq, [0, 0, 0, 0])
        if (ts, step_id) in held:
            continue
        before = [held[k] for k in sorted(held) if k < (ts, step_id)][-1:]
        after = [held[k] for k in sorted(held) if k > (ts, step_id)][:1]
        held[ts, step_id] = symbol
        if after:
            kind = 2 if symbol in before + after else 1 if before == after else 3
            counts[0] += 1
            counts[kind] += 1
    return found, {seq: [held[k] for k in sorted(held)] for seq, held in stored.items()}


@pytest.mark.parametrize("cuts", [[100, 101, 250], [300]])
def test_late_steps_count_alike_for_any_batches_and_restarts(spark, tmp_path, cuts):
    random.seed(3)
    times = [(max(0, k // 3 - random.choice([0, 0, 0, 1, 5, 40])), random.choice([1, 1, 1, 2, 3])) for k in range(400)]
    steps = [(k, seq, at(t), random.choice(["a", "b", "b", None]), at(k)) for k, (t, seq) in enumerate(times)]
    steps += [steps[5], steps[399]]
    schema = "step_id long, seq_id long, ts timestamp_ntz, symbol string, received_at timestamp_ntz"
    src, work, ckpt = (str(tmp_path / name) for name in ("src", "work", "ckpt"))
    for low, high in zip([0, *cuts], [*cuts, len(steps)]):
        land(spark, src, [steps[low:high]], schema)
        sequence_runs.encode_stream(spark, src, work, ckpt, block_steps=4)
    impact, sequences = plain_impact(steps)
    got = {r.seq_id: [r.late_steps, r.splits, r.merged, r.added] for r in sequence_runs.read_late_step_impact(spark, work).collect()}
    assert got == impact and sum(row[1] for row in got.values()) > 0
    runs = sequence_runs.read_runs(spark, work).orderBy("seq_id", "run_id").collect()
    for seq, symbols in sequences.items():
        expected = [(len(list(run)), symbol) for symbol, run in itertools.groupby(symbols)]
        own = [r for r in runs if r.seq_id == seq]
        assert [(r.run_len, r.symbol) for r in own] == expected and [r.run_id for r in own] == list(range(len(own)))


def test_a_batch_reads_only_the_days_that_it_adds_to(spark, tmp_path):
    random.seed(5)
    schema = "step_id long, seq_id long, ts timestamp_ntz, symbol string, received_at timestamp_ntz"
    hours = [(max(0, 7 * k - random.choice([0, 0, 30, 200])), k % 3) for k in range(120)]
    steps = [(k, seq, at(hour), random.choice(["a", "b", None]), at(7 * k)) for k, (hour, seq) in enumerate(hours)]
    src, work, ckpt = (str(tmp_path / name) for name in ("src", "work", "ckpt"))
    for low, high in ((0, 60), (60, 100), (100, 120)):
        land(spark, src, [steps[low:high]], schema)
        sequence_runs.encode_stream(spark, src, work, ckpt)
    impact, sequences = plain_impact(steps)
    got = {r.seq_id: [r.late_steps, r.splits, r.merged, r.added] for r in sequence_runs.read_late_step_impact(spark, work).collect()}
    assert got == impact and all(row[0] > 0 for row in got.values())
    for seq, symbols in sequences.items():
        runs = sequence_runs.read_runs(spark, work).where(f"seq_id = {seq}").orderBy("run_id").collect()
        assert [(r.run_len, r.symbol) for r in runs] == [(len(list(run)), symbol) for symbol, run in itertools.groupby(symbols)]
    read = ordered_steps.touched_steps(spark, f"{work}/steps", f"{work}/changes", 2).collect()
    first = {seq: min(r.day for r in read if r.seq_id == seq and r.batch == 2) for seq in range(3)}
    assert all(r.day is None or r.day >= first[r.seq_id] for r in read)
    assert sorted(r.seq_id for r in read if r.day is None) == [0, 1, 2] and len(read) < len(steps)


def test_text_folder_gives_one_record_per_file_with_its_whole_text(spark, tmp_path):
    from tessera.sources.corpus import read_text_folder

    # Made-up files: line breaks, CRLF and a trailing newline must survive whole.
    files = {"a.txt": "The cat.\nThe dog.\n", "b.txt": "one\r\ntwo", "c.txt": "x"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    rows = {r.path.rsplit("/", 1)[-1]: r.body for r in read_text_folder(spark, str(tmp_path)).collect()}
    assert rows == files


def test_a_merge_keeps_the_tables_own_number_of_buckets(spark, tmp_path):
    table = str(tmp_path / "t")
    many = [(f"p{i}", "c", f"old {i}", at(1), at(2)) for i in range(200)]
    ingest.upsert_latest(spark, table, corpus(spark, many), buckets=16)
    newer = [(f"p{i}", "c", "new", at(3), at(4)) for i in range(5)]
    rows = ingest.upsert_latest(spark, table, corpus(spark, newer), buckets=64).collect()
    assert sorted(r.path for r in rows) == sorted(f"p{i}" for i in range(200))
    assert sum(r.body == "new" for r in rows) == 5
