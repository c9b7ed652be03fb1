"""Hard negatives against a sort of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def by_sorting(vectors, labels, anchors):
    whole = np.floor(vectors * 256)
    found = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = sorted(range(len(whole)), key=lambda k: (-scores[k], k))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found |= {(a, p, r, k, scores[p], scores[k]) for r, k in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("anchors,rows", [(2048, 8192), (7, 50)])
def test_negatives_equal_a_sort_of_all_scores(spark, monkeypatch, anchors, rows):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", rows)
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((300, 20)) * np.linspace(1, 0.05, 20)
    vectors[100:150] = vectors[:50] + 0.1 * rng.standard_normal((50, 20))
    vectors[150:170] = vectors[:20]  # ties
    vectors[170] = 0
    labels = np.arange(300) // 3 % 4
    labels[171] = 9  # alone with its label
    table = [(k, v.tolist(), int(label), "clash") for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20]
    table += [(900 + k, v, 1, None) for k, v in enumerate(odd)] + [(950, vectors[0].tolist(), None, None)]
    picked = (F.col("vec_id") % 10 == 0) | (F.col("vec_id") == 171)
    found = negatives.mine_hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(3), picked).collect()
    expected = by_sorting(vectors, labels, [*range(0, 300, 10), 171])
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_no_rows_have_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    short = spark.createDataFrame([(0, [], 1, None), (1, [1.0], 1, None), (2, [0.7, 2.0], 2, None)], SCHEMA)
    assert negatives.mine_hard_negatives(short, F.lit(True)).count() == 1
