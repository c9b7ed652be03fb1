"""Accuracy of the estimating jobs against exact answers."""

from pyspark.sql import functions as F

from tessera.operators import corpus_stats as cs
from tessera.operators import sizing
from tessera.plans import corpus
from tests.oracle import duck_rows

EXACT_DF_SQL = "WITH " + corpus.DOCS_CTE_SQL + " SELECT token, df, (SELECT count(*) FROM docs) FROM freq"


def test_approx_stopwords_meet_the_allowed_error(spark, sf001):
    exact = {t: (df, n) for t, df, n in duck_rows(sf001, EXACT_DF_SQL)}
    ndoc = next(iter(exact.values()))[1]
    got = {r.token: r.df for r in corpus.approx_stopwords_by_df(spark, sf001).collect()}
    assert all(t in got for t, (df, _) in exact.items() if df * 100 > ndoc * 52)
    assert not any(exact[t][0] * 100 <= ndoc * 48 for t in got)
    assert all(abs(df - exact[t][0]) <= 0.02 * ndoc for t, df in got.items())


def test_sketches_smaller_than_the_vocabulary_stay_within_their_error(spark):
    # Made-up documents: 50,000 with 20 words that no other document has, and three shared by 60, 40 and 5 %.
    shared = [F.when(F.col("id") % 100 < pct, F.lit(f"in{pct}")) for pct in (60, 40, 5)]
    rare = F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.concat_ws("-", F.col("id"), i))
    docs = spark.range(50_000).select(F.concat(rare, F.array_compact(F.array(*shared))).alias("tokens"))
    found = cs.approx_document_frequency(docs, F.lit(50_000), error=0.01, buckets=4).collect()
    assert len(found) < 100_000
    got = {r.token: r.df for r in found}
    for pct in (60, 40, 5):
        assert abs(got[f"in{pct}"] - pct * 500) <= 500
    assert all(df <= 500 for token, df in got.items() if "-" in token)


VOCAB_SQL = "WITH " + corpus.DOCS_CTE_SQL + """
SELECT d.collection, count(DISTINCT d.path), count(DISTINCT o.token)
FROM docs d LEFT JOIN occ o USING (path) GROUP BY d.collection"""


def test_vocabulary_estimates_are_within_five_percent(spark, sf001):
    exact = {c: (n, v) for c, n, v in duck_rows(sf001, VOCAB_SQL)}
    got = {r.collection: (r.n_documents, r.n_distinct_tokens) for r in corpus.approx_vocabulary_size(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, (n, v) in exact.items():
        assert got[c][0] == n
        assert (got[c][1] == 0) if v == 0 else abs(got[c][1] - v) <= 0.05 * v


def test_long_corpora_are_dealt_into_parts_by_their_text(spark, monkeypatch):
    docs = spark.createDataFrame([(f"d{i}", "One two. Three four." * 50) for i in range(40)] + [("none", None)], "path string, body string")
    assert sizing.spread_text(docs, docs, "path", "body") is docs
    monkeypatch.setattr(sizing, "TASK_TEXT_BYTES", 1000)
    parts = sizing.spread_text(docs, docs, "path", "body")
    assert parts.rdd.getNumPartitions() == 40
    assert sorted(parts.collect(), key=str) == sorted(docs.collect(), key=str)
