"""Counts of terms that stand near each other, without joining sentences to themselves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small


def known_terms(term_rows: DataFrame, words: DataFrame, keys: Iterable[str], terms: str = "terms",
                max_words: int | None = None) -> DataFrame:
    """``keys..., terms``: each sequence without the terms that are not in ``words``, order and repeats kept.

    ``max_words`` is a known bound on the number of ``words``.  Sequences that
    lose all terms are left out.
    """
    keys = list(keys)
    each = term_rows.select(*keys, F.posexplode(terms).alias("_pos", "word"))
    kept = each.join(broadcast_if_small(words.select("word"), rows=max_words), "word", "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "word")))
    return kept.groupBy(*keys).agg(ordered.alias("_t")).select(*keys, F.col("_t.word").alias("terms"))


def near_pairs(term_rows: DataFrame, distance: int, terms: str = "terms") -> DataFrame:
    """``word, context, pairs``: ordered pairs of positions of one sequence at most ``distance`` apart.

    Each sequence is laid over itself, shifted by 1 to ``distance`` places, so a
    term meets at most ``distance`` later ones.  Every such meeting is a pair in
    both directions; the second direction is added after the counting.
    """
    if distance < 1:
        raise ValueError("distance must be at least 1")
    t = F.col(terms)
    shifted = F.flatten(F.array(*(
        F.zip_with(F.slice(t, 1, F.greatest(F.size(t) - d, F.lit(0))), F.slice(t, d + 1, F.size(t)),
                   lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        for d in range(1, distance + 1)
    )))
    met = term_rows.select(F.explode(shifted).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n"))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("context")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("context")))
    return met.select(F.explode(both).alias("p"), "n").groupBy("p.word", "p.context").agg(F.sum("n").alias("pairs"))


def with_lift(pairs: DataFrame) -> DataFrame:
    """Adds ``lift``: how many times more often a pair occurs than if its words were placed by chance.

    Pairs count in both directions, so a word's total is the same as first and
    as second of a pair, and one small table of totals serves both.
    """
    totals = pairs.groupBy("word").agg(F.sum("pairs").cast("double").alias("_w"))
    contexts = totals.select(F.col("word").alias("context"), F.col("_w").alias("_c"))
    total = pairs.select(F.sum("pairs").cast("double")).scalar()
    found = pairs.join(totals, "word").join(contexts, "context")
    return found.select("word", "context", "pairs", (F.col("pairs") * total / (F.col("_w") * F.col("_c"))).alias("lift"))
