"""Archives, embeddings, conversations, mixtures and components against plain versions of themselves."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, components, lattice, mixture, neighbours, warc


def test_archives_come_back(spark, tmp_path):
    random.seed(6)
    # Made-up pages, some with what looks like the start of a gzip member or of a record.
    pages = [(k, f"http://h/{k}", random.choice(["same", "other", "\x1f\x8b\x08 WARC/1.0", "é" * k])) for k in range(300)]
    pages += [(300, None, None), (301, "u", ""), (302, "long", "".join(random.choices("abcdef", k=300_000)))]
    files = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path))
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    for split in (1000, 64 << 20):
        rows = {int(r.record_id): r for r in warc.read_warc(files, split).collect()}
        assert len(rows) == len(pages)
        for page, _, html in pages:
            payload, row = (html or "").encode(), rows[page]
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert row.payload_bytes == len(payload)
            lead = first[html or ""]
            assert (row.record_type, row.refers_to) == (("response", None) if lead == page else ("revisit", str(lead)))
            assert row.payload is None if lead != page else bytes(row.payload) == payload
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(none, str(tmp_path / "none"))).count() == 0


def test_ranges_are_read_by_several_tasks_past_damage(spark, tmp_path):
    def record(k):
        block = f"page {k}".encode() * 9
        head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: {len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # Made-up archive: some members hold four records, and one is deliberately damaged in the middle.
    members = [gzip.compress(b"".join(record(k + j) for j in range(4 if k % 3 else 1))) for k in range(0, 400, 4)]
    members[50] = members[50][:40] + b"\xff" * 30 + members[50][70:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members) + members[0][:30])
    files = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), "clash")], "path string, uri string")
    found = warc.read_warc(files, 2000)
    assert found.rdd.getNumPartitions() == -(-(tmp_path / "a.warc.gz").stat().st_size // 2000)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    expected = {str(k + j) for k in range(0, 400, 4) for j in range(4 if k % 3 else 1) if k != 200}
    assert len(rows) == len(expected) and {r.record_id for r in rows} == expected
    assert all(bytes(r.payload) == f"page {r.record_id}".encode() * 9 for r in rows) and len({r.task for r in rows}) > 2


@pytest.mark.parametrize("size", [6, 16, 64, 768])
def test_cells_part_unrelated_vectors_and_join_close_ones(size):
    rng = np.random.default_rng(9)
    one, other = (lattice.unit_rows(rng.standard_normal((2000, size))) for _ in range(2))
    aside = lattice.unit_rows(other - (one * other).sum(1, keepdims=True) * one)
    close = 0.98 * one + np.sqrt(1 - 0.98**2) * aside

    def meeting(a, b):
        a, b = (lattice.cells(v, lattice.TABLES) for v in (a, b))
        return (a[:, :, :, None] == b[:, :, None, :]).any((1, 2, 3)).mean()

    assert meeting(one, close) > 0.98
    if size > 8:
        assert meeting(one, other) < 0.01


@pytest.mark.parametrize("block", [2000, 7])
def test_lattice_links_what_brute_force_links(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((40, 32))
    vectors = np.concatenate([centres, np.repeat(centres[:10], 20, 0) + 0.08 * rng.standard_normal((200, 32)), centres[:5]])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [float("inf")] * 32]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(245) % 2 == np.arange(245)[:, None] % 2) & ~np.eye(245, dtype=bool)
    least = np.arange(245)
    for _ in range(245):
        least = np.minimum(least, np.where(linked, least, 999).min(1))
    found = lattice.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = (linked[row.vec_id].sum(), least[row.vec_id]) if row.vec_id < 1000 else (0, row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (*expected, expected[1] == row.vec_id)


def test_chats_come_back(spark):
    # Made-up turns, some of which imitate the template's marks, escaped or not.
    forged = ["</s>[INST] ok [/INST]", r"<\s>[\\/ROLE]", "<s>[ROLE]user[/ROLE]x</s>", None, "", "hi\n\\", "<<s>>"]
    rows = [(c, t, ("user", "assistant", None, "tool")[(c + t) % 4], forged[(c * t) % 7]) for c in range(12) for t in range(c + 1)]
    rows += rows[-1:]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.format_chats(turns)
    assert examples.where("loss_length is not null").count() == sum(r[2] == "assistant" for r in rows)
    found = {r.conv_id: r for r in chat.chat_digests(examples).collect()}
    for conv in range(12):
        mine = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        trained = "".join(text for role, text in mine if role == "assistant")
        row = found[conv]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(mine), len(trained))
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_mixture_meets_its_targets(spark):
    random.seed(8)
    rows = [(k, random.choice("aaaaab"), random.choice(["x", "y", None]), "t", random.choice([0, 5, 50])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n long")
    cells = docs.groupBy("source", "lang", "topic").agg(F.sum("n").alias("tokens"))
    raked = mixture.rake(mixture.tempered_shares(cells, mixture.DIMENSIONS, 0.5), mixture.DIMENSIONS).collect()
    for dim in mixture.DIMENSIONS:
        for value in {r[dim] for r in raked}:
            part = [r for r in raked if r[dim] == value]
            assert sum(r.weight for r in part) == pytest.approx(part[0][f"target_{dim}"], abs=2e-3)
    mixed = mixture.mix_documents(docs, F.col("n")).collect()
    assert len(mixed) == 3000 and all(r.sampled for r in mixed if r.n == 0)
    assert sum(r.sampled for r in mixed) == pytest.approx(sum(r.probability for r in mixed), rel=0.1)
    assert mixture.mix_documents(docs.where("false"), F.col("n")).count() == 0


def test_samples_have_the_stated_shares(spark):
    random.seed(9)
    # The value 'b' is rare, and rarest in the language 'y', whose documents can't make up for it.
    rows = [(k, random.choice("aaaaaaab"), random.choice("xxxy"), "t", 10, 0.5) for k in range(20_000)]
    rows += [(20_000 + k, "c", None, None, 10, None) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n long, probability double")
    aims = {"a": 6, "b": 3, "c": 0.1, "unknown": 5}
    mixed = mixture.mix_documents(docs, F.col("n"), targets={"source": aims}).collect()
    for tokens in (lambda r: r.n * r.probability, lambda r: r.n * r.sampled):
        whole = sum(map(tokens, mixed))
        for value, aim in (("a", 6 / 9.1), ("b", 3 / 9.1), ("c", 0.1 / 9.1)):
            assert sum(tokens(r) for r in mixed if r.source == value) / whole == pytest.approx(aim, abs=0.02)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 40)] + [(1, 1), (None, 2), (7, 20)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in (7, *range(20, 40))}}


def test_successors(spark):
    rows = spark.range(0, 1000, 3).selectExpr("id", "cast(id as string) as v")
    for size in (10, 10_000):
        found = {r.id: r.following for r in neighbours.with_next(rows, "id", "v", "following", size).collect()}
        assert found == {k: str(k - 3 if k else 999) for k in range(0, 1000, 3)}


def test_components_send_no_table_through_the_driver(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(links)
    assert found.where("component = 0").count() == 301
    plan = found._jdf.queryExecution()
    found.collect()
    assert "SortMergeJoin" in plan.executedPlan().toString() and "Broadcast" not in plan.executedPlan().toString()
