"""Toxicity scores: accuracy on texts that taught nothing, odd rows, and the counts behind the models."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, score string, predicted string"


@pytest.fixture(scope="module")
def rows():
    """Made-up words; toxic texts hold a few with the made-up stem 'grolk' and varied endings."""
    random.seed(13)
    parts = ["an", "be", "cor", "di", "elu", "fan", "gro", "hal", "im", "jun", "lk"]
    found = []
    for k in range(900):
        text = ["".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(random.randint(20, 200))]
        toxic = k % 3 == 0
        for at in random.sample(range(len(text)), len(text) // 20 if toxic else 0):
            text[at] = "Grolkvo" + random.choice(parts) + random.choice(parts)
        found.append((k, " ".join(text), int(toxic), "clash", None))
    return found


def test_texts_that_taught_nothing_are_told_apart(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 600"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert len(found) == 300 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.97


def test_odd_rows_have_scores(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.learn_toxicity(docs, docs)
    odd = [None, "", " \n ", "42 - 17", "a", "é", "an" * 300_000, rows[0][1], rows[0][1]]
    docs = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(odd)], SCHEMA)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == len(odd) and found[0] == found[1] == found[2] == found[3] and found[7] == found[8]
    assert toxicity.score_toxicity(docs.where("doc_id < 0"), model).count() == 0


def test_without_both_classes_nothing_is_toxic(spark, rows):
    docs = spark.createDataFrame(rows[:9], SCHEMA)
    for labelled in (docs.where("toxic = 0"), docs.where("doc_id < 0")):
        model = toxicity.learn_toxicity(docs, labelled)
        assert {(r.score, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()} == {(0.0, 0)}


def test_runs_are_counted_within_words(spark):
    texts = ["Ab  abcdefghij", None, "x", "ab"]
    expected = Counter()
    for text in filter(None, texts):
        plain = " " + " ".join(text.lower().split())
        for end in range(2, len(plain) + 1):
            start = plain.rfind(" ", 0, end - 1)
            expected[plain[start:end][-toxicity.ORDER :]] += 1
    runs, row, _ = toxicity.letter_runs(pa.array(texts))
    found = Counter(int(r).to_bytes(8, "big").lstrip(b"\0").decode() for r in runs)
    assert found == expected and set(row.tolist()) == {0, 2, 3}


def test_probabilities_add_up():
    counts, contexts = np.array([5, 1, 2, 0, 3]), np.array([0, 0, 0, 1, 1])
    lower = np.array([0.5, 0.3, 0.2, 0.6, 0.4])
    assert np.allclose(np.bincount(contexts, toxicity.discounted(counts, contexts, lower)), 1)
