"""Neighbour search, hashed term counts and skip-gram training."""

import math
import os
import random
import shutil
from collections import Counter

import numpy as np
import pytest

from tessera.operators import cooccurrence as co
from tessera.operators import vector_index
from tessera.plans import sentences


def vectors(spark, rows):
    return spark.createDataFrame(rows, "word string, vector array<float>")


def test_index_of_nothing_finds_nothing(spark, tmp_path):
    none = spark.createDataFrame([], "word string, vector array<double>")
    index = vector_index.build_vector_index(none, str(tmp_path / "index"))
    assert vector_index.search_vector_index(spark, index, none, 3).count() == 0


@pytest.mark.parametrize("distance", [1, 3])
def test_near_pairs_equal_a_count_of_positions(spark, distance):
    random.seed(2)
    rows = [(k, random.choices("xyz ", k=k % 9)) for k in range(60)] + [(60, ["x", "y", "x"])]
    terms = spark.createDataFrame(rows, "path long, terms array<string>").repartition(4)
    words = spark.createDataFrame([("x",), ("y",), ("z",)], "word string")
    expected = Counter()
    for _, found in rows:
        t = [w for w in found if w != " "]
        expected.update((t[i], t[j]) for i in range(len(t)) for j in range(len(t)) if i != j and abs(i - j) <= distance)
    got = co.with_lift(co.near_pairs(co.known_terms(terms, words, ["path"]), distance)).collect()
    assert {(r.word, r.context): r.pairs for r in got} == expected
    first = Counter()
    for (word, _), n in expected.items():
        first[word] += n
    for r in got:
        assert math.isclose(r.lift, r.pairs * sum(expected.values()) / (first[r.word] * first[r.context]))


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, written out in plain Python for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_term_counts_match_a_brute_force_count(spark, sf0001):
    got = {(r.path, r.sent_id, r.bucket): r.tf for r in sentences.hashing_tf(spark, sf0001).collect()}
    want = {}
    for r in sentences.clean_sentences(spark, sf0001).collect():
        for term in [t for t in r.sentence.split(" ") if t]:
            b = murmur3_32(term.encode("utf-8")) % (1 << 20)
            want[(r.path, r.sent_id, b)] = want.get((r.path, r.sent_id, b), 0) + 1
    assert got == want
