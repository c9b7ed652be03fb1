"""Corpus statistics: tokens, term and document frequencies, stop words, tf-idf.

Inputs are one document per row (``path`` plus text); outputs are tidy
DataFrames keyed by path and/or token.  Every count is an exact aggregate with
a map-side partial step unless the function name says it estimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import stable_id
from tessera.functions.text import normalize_for_stats, split_spaces


def normalized_text(docs: DataFrame, text: str = "body") -> DataFrame:
    """``path, text``: lower-case ASCII letters, spaces, periods and hyphens only."""
    return docs.select("path", normalize_for_stats(text).alias("text"))


def token_arrays(docs: DataFrame, text: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """``path, tokens`` (plus ``keep`` columns): normalised text split at single spaces."""
    return docs.select("path", *keep, split_spaces(normalize_for_stats(text)).alias("tokens"))


def explode_tokens(token_docs: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per token occurrence: ``path, pos, token``; documents without tokens give no rows."""
    return token_docs.select("path", *keep, F.posexplode("tokens").alias("pos", "token"))


def with_doc_ids(df: DataFrame, key: str = "path") -> DataFrame:
    """Adds ``doc_id``, a stable non-negative 63-bit hash of the path."""
    return df.withColumn("doc_id", stable_id(key))


def term_frequency(token_docs: DataFrame) -> DataFrame:
    """``path, token, tf``: occurrences of each token in each document, one document per row.

    A document's tokens are sorted inside its row, where equal ones lie side by
    side and need only be measured.  A task so holds one document at a time, not
    the counts of all its documents.
    """
    tokens, starts = F.col("tokens"), F.col("starts")
    ordered = token_docs.select("path", F.sort_array("tokens").alias("tokens"))
    firsts = F.transform(tokens, lambda token, i: F.when((i == 0) | (token != F.get(tokens, i - 1)), i))
    runs = ordered.select("path", "tokens", F.array_compact(firsts).alias("starts"))
    counts = F.transform(starts, lambda start, k: F.struct(
        F.get(tokens, start).alias("token"),
        (F.coalesce(F.get(starts, k + 1), F.size(tokens)) - start).cast("long").alias("tf"),
    ))
    # With a plain inline, Spark would test for empty arrays first and split and sort each text twice.
    return runs.select("path", F.inline_outer(counts)).where(F.col("token").isNotNull())


def document_frequency(token_docs: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """``[group...], token, df``: documents holding each token at least once.

    Tokens are de-duplicated inside each document row before the explode, so
    one shuffle on the token counts documents exactly with no distinct step.
    """
    group = list(group)
    return (
        token_docs.select(*group, F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy(*group, "token")
        .agg(F.count("*").alias("df"))
    )


def document_count(docs: DataFrame) -> Column:
    """The number of documents as a scalar-subquery column, planned once per query."""
    return docs.select(F.count("*")).scalar()


def stopwords_by_df(freq: DataFrame, ndoc: Column, pct: int = 50) -> DataFrame:
    """Tokens with ``df * 100 > ndoc * pct``; integer arithmetic, so ties fail."""
    return freq.where(F.col("df") * 100 > ndoc * F.lit(int(pct)))


def threshold_sweep(freq: DataFrame, ndoc: Column, pcts: Iterable[int]) -> DataFrame:
    """``pct, token, df`` for every threshold in one pass over the frequencies.

    A token passes every threshold below its share, so each token row is
    expanded to the thresholds it passes with a filtered array - no join.
    """
    pcts = sorted({int(p) for p in pcts})
    arr = F.array(*[F.lit(p) for p in pcts])
    passed = F.filter(arr, lambda p: F.col("df") * 100 > F.col("_ndoc") * p)
    return freq.withColumn("_ndoc", ndoc).select(F.explode(passed).alias("pct"), "token", "df")


def tf_idf(tf: DataFrame, freq: DataFrame, ndoc: Column) -> DataFrame:
    """``path, token, tf, df, tf_idf`` with ``idf = ln((N + 1) / (df + 1))``.

    The join is on token; a token held by most documents is a hot key on the
    term-frequency side, which adaptive execution splits (skew join).
    """
    idf = F.log((ndoc.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0))
    return tf.join(freq, "token").select("path", "token", "tf", "df", (F.col("tf") * idf).alias("tf_idf"))


def top_terms_per_doc(weights: DataFrame, k: int = 5) -> DataFrame:
    """``path, rank, token, tf_idf``: the k highest weights per document, ties by token.

    ``row_number() <= k`` is planned as a window group limit, so each map task
    keeps only its own top k per document before the shuffle.
    """
    w = Window.partitionBy("path").orderBy(F.col("tf_idf").desc(), F.col("token"))
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("path", F.col("rank").cast("int").alias("rank"), "token", "tf_idf")
    )


def approx_document_frequency(token_docs: DataFrame, ndoc: Column, error: float = 0.01, buckets: int = 256) -> DataFrame:
    """``token, df`` of the frequent tokens, estimated over all documents with frequent-items sketches.

    Tokens are dealt to ``buckets`` by hash, and each bucket counts its tokens
    in one sketch of bounded size, merged map-side.  A sketch of ``m`` items is
    off by at most ``3.5 / m`` of what it has counted, so ``m`` follows from the
    fullest bucket and each df is within ``error * ndoc`` of the exact one.
    Tokens with a df below that may be missing.
    """
    tokens = token_docs.select(F.explode(F.array_distinct("tokens")).alias("token"))
    tokens = tokens.withColumn("bucket", F.pmod(F.xxhash64("token"), F.lit(buckets)))
    fullest = F.max("count") / F.first(ndoc)
    per_document = tokens.groupBy("bucket").count().agg(fullest).first()[0] or 0.0
    tracked = max(64, math.ceil(3.5 * per_document / error))
    top = tokens.groupBy("bucket").agg(F.expr(f"approx_top_k(token, {tracked}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("token", "df"))
