"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from tessera.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Made-up words: dense clusters of variants, anagrams, doubled letters, accents and a very long word."""
    random.seed(12)
    found = {"".join(random.choices("abé", k=random.randint(5, 8))) for _ in range(500)}
    for base in ["garolinten", "mississippi", "ÿaaaaaaaa", "x" * 5000, "a", "bb"]:
        found |= {base, base + base[-1], base[1:], base.replace("a", "e", 1), base[:-1] + "q"}
    found.discard("")
    return {w: int(10 ** random.uniform(0.3, 5)) for w in found}


@pytest.mark.parametrize("limit", [20_000, 10])
def test_variants_equal_a_comparison_of_all_pairs(spark, counts, limit):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 5, None), ("", 7, None)]
    words = spark.createDataFrame(rows, "word string, n long, root string").repartition(3)
    found = spelling.group_variants(words, block_words=limit).collect()
    assert len(found) == len(counts)
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        best = form.get(r.word)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (best, root, counts[r.word], len(near[r.word]), counts.get(best))


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN's x2yćz"), (2, None), (3, ""), (4, "Abc abc")], "doc_id long, text string")
    found = sorted((r.doc_id, r.word) for r in spelling.letter_words(docs).collect())
    assert found == [(1, "s"), (1, "x"), (1, "y"), (1, "z"), (1, "Élan"), (1, "Élan"), (4, "abc"), (4, "abc")]
    counted = spelling.count_words(spelling.letter_words(docs), min_length=3, min_count=2).collect()
    assert {(r.word, r.n) for r in counted} == {("abc", 2), ("Élan", 2)}
