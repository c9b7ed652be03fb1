"""Operators on texts against plain versions of themselves, on small rows that hold odd cases."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tessera.llm import language, language_model, pieces, repeats, spans

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, id string, component string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, nothing, one letter and one very long text."""
    random.seed(4)
    vocabulary = ["".join(random.choices("abcdeéß", k=random.randint(1, 7))) for _ in range(300)]
    found = [" ".join(random.choices(vocabulary, k=random.randint(20, 150))) for _ in range(40)]
    for base in found[:8]:
        near = base.split(" ")
        near[random.randrange(len(near))] = "changed"
        found += [base, " ".join(near), base.upper(), f"{random.choice(found)}\n{base[:200]}"]
    return [*found, None, "", "  \n ", "a", "a", "Two Words", "two words", "x" * 5000, " ".join(found[:30]) * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * k + 1, t, None, "clash", None) for k, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("frequent", "group_bytes"), [(100, 8 << 20), (2, 8 << 20), (100, 100)])
def test_repeats(docs, texts, monkeypatch, frequent, group_bytes):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    seen, expected = {}, {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        taken = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], k) < k:
                taken[at : at + 50] = True
        kept = bytes(b for b, t in zip(data, taken) if not t)
        expected[3 * k + 1] = len(data), int(np.count_nonzero(np.diff(taken.astype(int)) > 0) + taken[0]), kept
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in rows} == expected
    for row in repeats.remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()


@pytest.mark.parametrize("length", [16, 17, 50])
def test_windows_are_sorted_whole(length):
    """Strings of few letters, whose windows often agree for long; the last one is cut from the first."""
    rng = random.Random(length)
    strings = [bytes(rng.choices(b"ab\xc3\x00", [20, 1, 1, 1], k=rng.randint(length, 90))) for _ in range(60)]
    strings.append(strings[0][:length])
    places, first = repeats.sort_windows(strings, length)
    joined = b"".join(strings)
    windows = [joined[at : at + length] for at in places]
    assert windows == sorted(s[k : k + length] for s in strings for k in range(len(s) - length + 1))
    assert first.tolist() == [True, *(a != b for a, b in zip(windows, windows[1:]))]


def test_texts_with_carried_columns_are_shuffled_once(spark, docs):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan is then whole before it runs
    try:
        plan = repeats.remove_repeats(docs, carry=["lang"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line and "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1


def test_surroundings_of_a_frequent_line_are_spread(spark, monkeypatch):
    """Made-up pages with one line between fields that differ."""
    rows = [(k, f"{k * 7919:020d} this line is on all pages {k * 104729:020d}") for k in range(1000)]
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    settle, most = repeats.settle_runs, []

    def watched(runs, length):
        sizes = runs.where("content is not null").groupBy("anchor").agg({"content": "approx_count_distinct"})
        most.append(max(row[1] for row in sizes.collect()))
        return settle(runs, length)

    monkeypatch.setattr(repeats, "settle_runs", watched)
    assert repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).count() == 1000
    assert most[0] < 120


def test_backoff_scores(docs, texts):
    lines = [["<start>", *words(t)] for t in texts]
    uses = Counter(w for line in lines for w in line[1:])
    total = sum(uses.values())
    uses["<start>"] = len(lines)
    own = [Counter(zip(line, line[1:])) for line in lines]
    pairs = sum(own, Counter())
    rows = {r.doc_id: r for r in language_model.backoff_scores(docs).collect()}
    for k, mine in enumerate(own):
        n, row = sum(mine.values()), rows[3 * k + 1]
        assert row.n_words == n
        if n:
            score = sum(
                c * math.log((pairs[p] - c) / uses[p[0]] if pairs[p] > c else 0.4 * uses[p[1]] / total) for p, c in mine.items()
            )
            assert row.mean_log_score == pytest.approx(score / n)
        else:
            assert row.mean_log_score is None


def test_backoff_scores_know_every_word(spark):
    """Made-up words: many that two documents share, and two documents of words that nothing else has."""
    common = " ".join(f"w{k}" for k in range(140_000))
    rows = [(1, common), (2, common), (3, " ".join(f"x{k}" for k in range(500))), (4, " ".join(f"y{k}" for k in range(500)))]
    found = {r.doc_id: r for r in language_model.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].seen_share for k in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert found[3].mean_log_score == pytest.approx(math.log(0.4 / 281_000))


def test_a_frequent_pair_travels_once_per_block():
    block = pa.table({"id": range(1000), "text": ["so it goes so it goes"] * 1000, "block": [0] * 1000})
    counts = language_model.count_block(block, 4).to_pylist()
    uses = sorted(n for row in counts for n in language_model.unpack(row["uses"]).tolist())
    assert uses == [1000, 1000, 2000, 2000, 2000, 2000, 2000]


def test_pieces(docs, texts):
    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["  a  b\n\tc 😀\x00x ", "▁ ▁a", "<s> </s> <0x41>", "\n\n", "x" + " " * 40, "日本語 テキスト"]
    model = pieces.load(open(path, "rb").read())
    assert [model.encode(t) for t in odd] == library.encode(odd)
    assert [model.decode(model.encode(t)) for t in odd] == [library.decode(i) for i in library.encode(odd)]
    rows = {r.doc_id: r for r in pieces.encode_pieces(docs, path).collect()}
    for k, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        row = rows[3 * k + 1]
        assert (row.n_tokens, row.ids, row.decoded, row.agrees) == (len(ids), ids, library.decode(ids), True)
    digests = {r.doc_id: r for r in pieces.encode_pieces(docs, path, keep_ids=False).collect()}
    assert all(digests[k].decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest() for k, r in rows.items())


def test_common_extension_and_fingerprints(spark):
    random.seed(5)
    for _ in range(200):
        a, b = ("".join(random.choices("ab", k=random.randint(0, 30))) for _ in range(2))
        i, j = random.randint(0, len(a)), random.randint(0, len(b))
        assert spans.Prefixes(a).common_extension(i, spans.Prefixes(b), j) == len(os.path.commonprefix([a[i:], b[j:]]))
    base = " ".join(str(k * k) for k in range(400))
    rows = [(1, base, base), (2, base, base[:1200] + "z" * 500), (3, None, ""), (4, "é" * 200_000, "e"), (5, base, None)]
    rows = spark.createDataFrame(rows, "doc_id long, one string, two string")
    found = {r.doc_id: r for r in spans.compare_fingerprints(rows, ["one", "two"], [("one", "two")]).collect()}
    assert [found[k].one_two_likeness for k in (1, 3, 4, 5)] == [1, 1, 0, 0]
    assert 0.3 < found[2].one_two_likeness < 1 and found[2].one_two_prefix == 1200
    assert found[1].one_fingerprint == found[1].two_fingerprint == found[5].one_fingerprint


def test_languages_of_unseen_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_without_teachers(docs, none):
    assert language.learn_languages(docs) == {}
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    rows = language.identify_languages(docs, {"aa": b" a b c ", "bb": b" x y z "}).where("text is null or trim(text) = ''").collect()
    assert rows and all((r.lang_pred, r.score, r.accepted) == ("und", 0, False) for r in rows)
