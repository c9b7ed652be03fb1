"""Corpus-statistics jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Documents are the paths of ``corpus_docs`` at their latest version; tokens are
the normalised body split at single spaces.  The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables; the tests compare
the two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus_stats as cs
from tessera.operators.sentences import stem_tokens as stem_token_rows
from tessera.operators.sizing import broadcast_if_small, spread_text
from tessera.session import new_folder
from tessera.sources.corpus import corpus_rows, documents, scan_whole_text as distinct_file_rows
from tessera.sources.sinks import read_stopword_lists, write_stopword_lists

# Thresholds of the stop-word sweep, in percent of documents.
SWEEP_PCTS = (70, 60, 50)


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per path at its latest version."""
    return documents(corpus_rows(spark, tables_dir))


def _token_docs(spark: SparkSession, tables_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    return cs.token_arrays(latest_documents(spark, tables_dir), keep=keep)


def scan_whole_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct file rows of the corpus, with the body's length in code points."""
    return distinct_file_rows(corpus_rows(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document reduced to lower-case ASCII letters, spaces, '.' and '-'."""
    return cs.normalized_text(latest_documents(spark, tables_dir))


def tokenize_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of the normalised text: ``path, pos, token``."""
    return cs.explode_tokens(_token_docs(spark, tables_dir))


def assign_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable 63-bit id per distinct path, independent of partitioning."""
    return cs.with_doc_ids(corpus_rows(spark, tables_dir).select("path").distinct())


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its document id: ``path, doc_id, pos, token``."""
    rows = cs.explode_tokens(_token_docs(spark, tables_dir))
    return cs.with_doc_ids(rows).select("path", "doc_id", F.col("pos").cast("int").alias("pos"), "token")


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token in each document: ``path, token, tf``."""
    return cs.term_frequency(_token_docs(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each token: ``token, df``."""
    return cs.document_frequency(_token_docs(spark, tables_dir))


def stopwords_by_df(spark: SparkSession, tables_dir: str, pct: int = 50) -> DataFrame:
    """Tokens held by more than ``pct`` percent of documents: ``token, df``."""
    docs = _token_docs(spark, tables_dir)
    return cs.stopwords_by_df(cs.document_frequency(docs), cs.document_count(docs), pct)


def stopword_threshold_sweep(spark: SparkSession, tables_dir: str, pcts: Iterable[int] = SWEEP_PCTS) -> DataFrame:
    """Stop words at every threshold in one pass: ``pct, token, df``."""
    docs = _token_docs(spark, tables_dir)
    return cs.threshold_sweep(cs.document_frequency(docs), cs.document_count(docs), pcts)


def stopword_levels(spark: SparkSession, tables_dir: str, pcts: Iterable[int] = (50, 60, 70, 80, 90)) -> DataFrame:
    """Each learned stop word with the strictest threshold it passes: ``token, df, ndoc, max_pct``.

    One pass over the document frequencies shows how the lists of a sweep
    nest: a token appears in every list up to its ``max_pct``.
    """
    docs = _token_docs(spark, tables_dir)
    ndoc = cs.document_count(docs)
    sweep = cs.threshold_sweep(cs.document_frequency(docs), ndoc, pcts)
    return sweep.groupBy("token", "df").agg(F.max("pct").alias("max_pct")).select(
        "token", "df", ndoc.alias("ndoc"), "max_pct")


def _weights(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """The tf-idf weights of ``docs``.

    The document frequencies are stored first, which tells how many there are.
    Few enough are shipped to every task, so that the far longer table of terms
    per document is neither shuffled nor sorted.
    """
    folder = new_folder(spark, "document-frequencies")
    everything = _token_docs(spark, tables_dir)
    cs.document_frequency(everything).write.parquet(folder)
    freq = broadcast_if_small(spark.read.parquet(folder))
    return cs.tf_idf(cs.term_frequency(cs.token_arrays(docs)), freq, cs.document_count(everything))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts weighted by ``ln((N + 1) / (df + 1))``: ``path, token, tf, df, tf_idf``."""
    return _weights(spark, tables_dir, latest_documents(spark, tables_dir))


def top_tfidf_terms_per_doc(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive tokens of each document: ``path, rank, token, tf_idf``.

    Weights are sorted by document, so the documents are dealt into parts whose terms fit into a task's memory.
    """
    docs = spread_text(latest_documents(spark, tables_dir), corpus_rows(spark, tables_dir), "path", "body")
    return cs.top_terms_per_doc(_weights(spark, tables_dir, docs), k)


def collection_stopwords(spark: SparkSession, tables_dir: str, pct: int = 50) -> DataFrame:
    """A separate stop-word list per collection: ``collection, token, df, ndoc``.

    The per-collection document counts are a small aggregate; the planner
    broadcasts them when its size estimate is under the broadcast threshold
    and adaptive execution re-checks that with the real size.
    """
    docs = _token_docs(spark, tables_dir, keep=["collection"])
    ndoc = docs.groupBy("collection").agg(F.count("*").alias("ndoc"))
    freq = cs.document_frequency(docs, group=["collection"])
    return (
        freq.join(ndoc, "collection")
        .where(F.col("df") * 100 > F.col("ndoc") * int(pct))
        .select("collection", "token", "df", "ndoc")
    )


def collection_stopword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of collections, how many learned stop words they share.

    ``collection_a, collection_b, words_a, words_b, shared``; pairs without a
    shared word are kept.  The pairs are those of collection names, not of rows.
    """
    words = collection_stopwords(spark, tables_dir).select("collection", "token")
    names = _token_docs(spark, tables_dir, keep=["collection"]).where("collection IS NOT NULL").select("collection").distinct()
    sizes = names.join(words, "collection", "left").groupBy("collection").agg(F.count("token").alias("words"))
    a, b = (sizes.toDF(f"collection_{side}", f"words_{side}") for side in "ab")
    held = [words.select("token", F.col("collection").alias(f"collection_{side}")) for side in "ab"]
    shared = held[0].join(held[1], "token").where("collection_a < collection_b")
    shared = shared.groupBy("collection_a", "collection_b").agg(F.count("*").alias("shared"))
    pairs = a.join(b, F.col("collection_a") < F.col("collection_b")).join(shared, ["collection_a", "collection_b"], "left")
    return pairs.select("collection_a", "collection_b", "words_a", "words_b", F.coalesce("shared", F.lit(0)).alias("shared"))


def approx_stopwords_by_df(spark: SparkSession, tables_dir: str, pct: int = 50, error: float = 0.01) -> DataFrame:
    """Stop words by document frequencies that sketches estimate to within ``error`` of all documents."""
    docs = _token_docs(spark, tables_dir)
    ndoc = cs.document_count(docs)
    return cs.approx_document_frequency(docs, ndoc, error).where(F.col("df") * 100 > ndoc * int(pct))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per collection: exact document count and a HyperLogLog++ estimate of distinct tokens.

    The sketches merge map-side, so a dominant collection costs no more than
    its share of the scan.
    """
    docs = _token_docs(spark, tables_dir, keep=["collection"])
    rows = docs.select("collection", F.posexplode_outer("tokens").alias("pos", "token"))
    return rows.groupBy("collection").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_documents"),
        F.approx_count_distinct("token", rsd).alias("n_distinct_tokens"),
    )


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with a final 'ing', then 'ed', stripped: ``path, pos, token, stem``."""
    return stem_token_rows(tokenize_spaces(spark, tables_dir))


def sink_stopword_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        pcts: Iterable[int] = SWEEP_PCTS) -> DataFrame:
    """Writes each threshold's list as ``[token]`` lines and returns the lines read back: ``pct, line``.

    The sweep is stored in the shared scratch folder first, so that all lists take one pass over the corpus.
    """
    pcts = list(pcts)
    out_dir = out_dir or new_folder(spark, "stopword-lists")
    table = new_folder(spark, "stopword-sweep")
    stopword_threshold_sweep(spark, tables_dir, pcts).write.parquet(table)
    write_stopword_lists(spark.read.parquet(table), out_dir, pcts)
    return read_stopword_lists(spark, out_dir)


def stopword_discovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       pcts: Iterable[int] = (50, 60, 70)) -> DataFrame:
    """The whole stop-word job: latest documents -> normalise -> split -> df -> lists per threshold.

    The threshold lists are written as ``<out_dir>/<pct>.0``; the result is
    ``pct, token, df, ndoc``.  The sweep is materialised once in the shared
    scratch folder so that the writes and the returned rows reuse it.
    """
    pcts = list(pcts)
    out_dir = out_dir or new_folder(spark, "stopword-discovery")
    docs = _token_docs(spark, tables_dir)
    ndoc = cs.document_count(docs)
    sweep = cs.threshold_sweep(cs.document_frequency(docs), ndoc, pcts).withColumn("ndoc", ndoc)
    table = f"{out_dir}/_sweep"
    sweep.write.mode("errorifexists").parquet(table)
    stored = spark.read.parquet(table)
    write_stopword_lists(stored, f"{out_dir}/lists", pcts)
    return stored.select(F.col("pct").cast("int").alias("pct"), "token", "df", "ndoc")


# Latest version per path and its space tokens, shared by the SQL below.
DOCS_CTE_SQL = """
docs AS (
  SELECT path, collection, body FROM corpus_docs
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST,
      ingested_at DESC NULLS LAST, body DESC NULLS LAST, collection DESC NULLS LAST) = 1
),
toks AS (
  SELECT path, collection,
    list_filter(string_split(lower(regexp_replace(coalesce(body, ''), '[^a-zA-Z .-]', '', 'g')), ' '),
                lambda x: x <> '') AS tokens
  FROM docs
),
occ AS (
  SELECT path, collection, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM toks
),
freq AS (SELECT token, count(DISTINCT path) AS df FROM occ GROUP BY token)
"""

NORMALIZED_TEXT_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT path, lower(regexp_replace(coalesce(body, ''), '[^a-zA-Z .-]', '', 'g')) AS text FROM docs"""

SPACE_TOKENS_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT path, CAST(pos AS INTEGER) AS pos, token FROM occ"""

TERM_FREQUENCY_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT path, token, count(*) AS tf FROM occ GROUP BY path, token"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT token, df FROM freq"""

STOPWORDS_50_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT token, df FROM freq WHERE df * 100 > (SELECT count(*) FROM docs) * 50"""

STOPWORD_SWEEP_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT p.pct, f.token, f.df FROM freq f, (VALUES (70), (60), (50)) p(pct)
WHERE f.df * 100 > (SELECT count(*) FROM docs) * p.pct"""

STOPWORD_DISCOVERY_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT CAST(p.pct AS INTEGER) AS pct, f.token, f.df, (SELECT count(*) FROM docs) AS ndoc
FROM freq f, (VALUES (50), (60), (70)) p(pct)
WHERE f.df * 100 > (SELECT count(*) FROM docs) * p.pct"""

STOPWORD_LIST_LINES_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT CAST(p.pct AS INTEGER) AS pct, '[' || f.token || ']' AS line FROM freq f, (VALUES (70), (60), (50)) p(pct)
WHERE f.df * 100 > (SELECT count(*) FROM docs) * p.pct"""

TF_IDF_SQL = f"""WITH {DOCS_CTE_SQL},
tf AS (SELECT path, token, count(*) AS tf FROM occ GROUP BY path, token)
SELECT tf.path, tf.token, tf.tf, freq.df,
  tf.tf * ln(((SELECT count(*) FROM docs) + 1.0) / (freq.df + 1.0)) AS tf_idf
FROM tf JOIN freq USING (token)"""

TOP_TFIDF_SQL = f"""WITH w AS ({TF_IDF_SQL})
SELECT path, CAST(rank AS INTEGER) AS rank, token, tf_idf FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY tf_idf DESC, token) AS rank FROM w)
WHERE rank <= 5"""

COLLECTION_STOPWORDS_SQL = f"""WITH {DOCS_CTE_SQL},
nd AS (SELECT collection, count(*) AS ndoc FROM docs GROUP BY collection),
cf AS (SELECT collection, token, count(DISTINCT path) AS df FROM occ GROUP BY collection, token)
SELECT cf.collection, cf.token, cf.df, nd.ndoc FROM cf JOIN nd USING (collection)
WHERE cf.df * 100 > nd.ndoc * 50"""

COLLECTION_STOPWORD_OVERLAP_SQL = f"""WITH sw AS ({COLLECTION_STOPWORDS_SQL}), {DOCS_CTE_SQL},
n AS (SELECT d.collection, count(sw.token) AS words FROM (SELECT DISTINCT collection FROM docs) d
      LEFT JOIN sw ON sw.collection = d.collection WHERE d.collection IS NOT NULL GROUP BY d.collection)
SELECT a.collection AS collection_a, b.collection AS collection_b, a.words AS words_a, b.words AS words_b,
  (SELECT count(*) FROM sw x JOIN sw y USING (token) WHERE x.collection = a.collection AND y.collection = b.collection) AS shared
FROM n a JOIN n b ON a.collection < b.collection"""

STEMMED_TOKENS_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT path, CAST(pos AS INTEGER) AS pos, token,
  regexp_replace(regexp_replace(token, 'ing$', ''), 'ed$', '') AS stem FROM occ"""

DISTINCT_FILE_ROWS_SQL = """
SELECT DISTINCT path, collection, body, modified_at, ingested_at, CAST(length(body) AS INTEGER) AS n_chars
FROM corpus_docs"""

STOPWORD_LEVELS_SQL = f"""WITH {DOCS_CTE_SQL}
SELECT f.token, f.df, (SELECT count(*) FROM docs) AS ndoc, CAST(max(p.pct) AS INTEGER) AS max_pct
FROM freq f, (VALUES (50), (60), (70), (80), (90)) p(pct)
WHERE f.df * 100 > (SELECT count(*) FROM docs) * p.pct
GROUP BY f.token, f.df"""
