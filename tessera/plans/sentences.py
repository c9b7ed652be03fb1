"""Training-sentence jobs: sentences, word tokens, lemmas, stop words and cleaning.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
They read ``corpus_docs`` (one document per path, latest version),
``lemma_forms`` (form -> lemma dictionary) and ``word_lists`` (stop-word list
files, one row per line).
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus_stats as cs
from tessera.operators import sentences as st
from tessera.operators.sizing import spread_text
from tessera.plans.corpus import latest_documents
from tessera.sources.corpus import corpus_rows
from tessera.sources.tables import read_table

# Hashed term vectors have 2**20 buckets.
HASHING_BUCKETS = 1 << 20


def scan_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list entries with brackets deleted: ``list_name, line_no, token``."""
    return st.word_list_entries(read_table(spark, tables_dir, "word_lists"))


def stopword_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built-in and learned 50% stop lists as one distinct list: ``token``."""
    return st.stopword_union(scan_word_list(spark, tables_dir))


def lemma_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``form_key, lemma``: one lemma per lower-cased form."""
    return st.lemma_dictionary(read_table(spark, tables_dir, "lemma_forms"))


def _dictionary_rows(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the raw form table: a bound on the dictionary, counted from Parquet footers."""
    return read_table(spark, tables_dir, "lemma_forms").count()


def _stoplist_rows(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the raw word-list table: a bound on the stop list."""
    return read_table(spark, tables_dir, "word_lists").count()


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of each document: ``path, sent_id, sentence``."""
    return st.split_sentences(latest_documents(spark, tables_dir))


def _tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.sentence_tokens(split_sentences(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of each sentence: ``path, sent_id, pos, token``."""
    return st.token_rows(_tokenized(spark, tables_dir))


def drop_long_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of fewer than 100 tokens: ``path, sent_id, sentence, n_tokens``."""
    kept = st.drop_long_sentences(_tokenized(spark, tables_dir))
    return kept.select("path", "sent_id", "sentence", F.size("tokens").cast("int").alias("n_tokens"))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word token with its lower-case lemma: ``path, sent_id, pos, token, lemma``."""
    return st.lemmatize(tokenize_words(spark, tables_dir), lemma_dictionary(spark, tables_dir),
                        _dictionary_rows(spark, tables_dir))


def _spread_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest documents in parts whose tokens, regrouped into sentences, fit into a task's memory."""
    return spread_text(latest_documents(spark, tables_dir), corpus_rows(spark, tables_dir), "path", "body")


def _marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokenized = st.sentence_tokens(st.split_sentences(_spread_documents(spark, tables_dir)))
    rows = st.token_rows(tokenized, max_tokens=st.MAX_SENTENCE_TOKENS)
    lemmas = st.lemmatize(rows, lemma_dictionary(spark, tables_dir), _dictionary_rows(spark, tables_dir))
    return st.mark_stopwords(lemmas, stopword_union(spark, tables_dir), _stoplist_rows(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of kept sentences whose lemma is not a stop word: ``path, sent_id, pos, lemma``."""
    return _marked(spark, tables_dir).where(~F.col("is_stop")).select("path", "sent_id", "pos", "lemma")


def drop_marker_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-stop lemmas without ':' or '#': ``path, sent_id, pos, lemma``."""
    return remove_stopwords(spark, tables_dir).where(~st.is_marker("lemma"))


def assemble_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving lemmas of every kept sentence joined by spaces: ``path, sent_id, sentence``."""
    return st.assemble_sentences(_marked(spark, tables_dir))


def drop_empty_or_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled sentences that are non-empty and hold no digit."""
    return st.drop_empty_or_numeric(assemble_sentences(spark, tables_dir))


def strip_non_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Those sentences with everything but ASCII letters, space and '-' deleted."""
    return st.strip_non_letters(drop_empty_or_numeric(spark, tables_dir))


def clean_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sentences of the whole corpus: ``path, sent_id, sentence``."""
    return st.clean_sentences(_spread_documents(spark, tables_dir), lemma_dictionary(spark, tables_dir),
                              stopword_union(spark, tables_dir), dictionary_rows=_dictionary_rows(spark, tables_dir),
                              stoplist_rows=_stoplist_rows(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.0001, seed: int = 10) -> DataFrame:
    """A seeded, partitioning-independent sample of the training sentences."""
    return st.sample_rows(clean_sentences(spark, tables_dir), fraction, seed)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_documents, n_tokens, n_sentences``.

    Each count is a scalar subquery over its own lazy plan, so no row of the
    corpus reaches the driver.
    """
    docs = cs.token_arrays(latest_documents(spark, tables_dir))
    n_docs = docs.select(F.count("*")).scalar()
    n_tokens = docs.select(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long")).scalar()
    n_sent = clean_sentences(spark, tables_dir).select(F.count("*")).scalar()
    return spark.range(1).select(
        n_docs.alias("n_documents"), n_tokens.alias("n_tokens"), n_sent.alias("n_sentences")
    )


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = HASHING_BUCKETS) -> DataFrame:
    """Hashed term counts of each training sentence: ``path, sent_id, bucket, tf``.

    Spark ML's ``HashingTF`` buckets a term by the 32-bit MurmurHash3 (x86) of
    its UTF-8 bytes with seed 42, modulo the bucket count.  Its sparse vectors
    are read back as ``indices``/``values`` arrays through their JSON form, so
    no dense array of 2**20 slots is ever built.
    """
    terms = st.sentence_terms(clean_sentences(spark, tables_dir), keep=["path", "sent_id"])
    vectors = HashingTF(numFeatures=num_features, inputCol="terms", outputCol="vec").transform(terms)
    sparse = "struct<vec:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"
    parsed = vectors.select("path", "sent_id", F.from_json(F.to_json(F.struct("vec")), sparse)["vec"].alias("v"))
    pairs = parsed.select("path", "sent_id", F.explode(F.arrays_zip(F.col("v.indices"), F.col("v.values"))).alias("e"))
    return pairs.select("path", "sent_id", F.col("e.indices").alias("bucket"), F.col("e.values").cast("long").alias("tf"))


# --- DuckDB statements of the same results -------------------------------------------------

_LATEST_DOCS_SQL = """
docs AS (
  SELECT path, body FROM corpus_docs
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST,
      ingested_at DESC NULLS LAST, body DESC NULLS LAST) = 1
)"""

_WORD_LIST_SQL = r"""
wl AS (
  SELECT DISTINCT ON (list_name, line_no) list_name, line_no,
    trim(replace(replace(line, '[', ''), ']', ''), ' ' || chr(9) || chr(13) || chr(10)) AS token
  FROM word_lists
),
stop AS (
  SELECT DISTINCT token FROM wl WHERE token <> '' AND list_name IN ('stop_base', 'stop_learned_50')
)"""

WORD_LIST_ENTRIES_SQL = "WITH " + _WORD_LIST_SQL + """
SELECT list_name, line_no, token FROM wl WHERE token <> ''"""

STOPWORD_UNION_SQL = "WITH " + _WORD_LIST_SQL + """
SELECT token FROM stop"""

_SENTENCES_SQL = _LATEST_DOCS_SQL + r""",
pieces AS (
  SELECT path, list_filter(list_transform(
      string_split(regexp_replace(coalesce(body, ''), '([.!?])[ \t\r\n]+', '\1' || chr(57344), 'g'), chr(57344)),
      lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: x <> '') AS ss
  FROM docs
),
sents AS (
  SELECT path, CAST(unnest(range(len(ss))) AS INTEGER) AS sent_id, unnest(ss) AS sentence FROM pieces
),
tokd AS (
  SELECT path, sent_id, sentence,
    regexp_extract_all(sentence, '[\p{L}\p{Nd}]+(?:[-:.][\p{L}\p{Nd}]+)*|''[A-Za-z]+|#[A-Za-z0-9_]+|[^ \t\r\n]')
      AS tokens
  FROM sents
),
toks AS (
  SELECT path, sent_id, CAST(unnest(range(len(tokens))) AS INTEGER) AS pos, unnest(tokens) AS token FROM tokd
),
dict AS (SELECT lower(form) AS form_key, lower(min(lemma)) AS lemma FROM lemma_forms GROUP BY 1)"""

_CLEAN_SQL = _SENTENCES_SQL + "," + _WORD_LIST_SQL + r""",
kept AS (SELECT path, sent_id FROM tokd WHERE len(tokens) < 100),
lem AS (
  SELECT t.path, t.sent_id, t.pos, coalesce(d.lemma, lower(t.token)) AS lemma
  FROM toks t JOIN kept USING (path, sent_id) LEFT JOIN dict d ON lower(t.token) = d.form_key
),
marked AS (
  SELECT lem.*, stop.token IS NOT NULL AS is_stop FROM lem LEFT JOIN stop ON lem.lemma = stop.token
),
asm AS (
  SELECT path, sent_id,
    coalesce(string_agg(lemma, ' ' ORDER BY pos) FILTER (WHERE NOT is_stop AND NOT regexp_matches(lemma, '[:#]')), '')
      AS sentence
  FROM marked GROUP BY path, sent_id
),
num AS (SELECT * FROM asm WHERE sentence <> '' AND NOT regexp_matches(sentence, '[0-9]')),
strip AS (SELECT path, sent_id, regexp_replace(sentence, '[^a-zA-Z -]', '', 'g') AS sentence FROM num),
clean AS (SELECT * FROM strip WHERE trim(sentence) <> '')"""

# The training-sentence chain as DuckDB common table expressions, ending in ``clean``.
CLEAN_SENTENCES_CTE_SQL = _CLEAN_SQL

SENTENCES_SQL = "WITH " + _SENTENCES_SQL + """
SELECT path, sent_id, sentence FROM sents"""

WORD_TOKENS_SQL = "WITH " + _SENTENCES_SQL + """
SELECT path, sent_id, pos, token FROM toks"""

SHORT_SENTENCES_SQL = "WITH " + _SENTENCES_SQL + """
SELECT path, sent_id, sentence, CAST(len(tokens) AS INTEGER) AS n_tokens FROM tokd WHERE len(tokens) < 100"""

LEMMAS_SQL = "WITH " + _SENTENCES_SQL + """
SELECT t.path, t.sent_id, t.pos, t.token, coalesce(d.lemma, lower(t.token)) AS lemma
FROM toks t LEFT JOIN dict d ON lower(t.token) = d.form_key"""

NON_STOP_LEMMAS_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, pos, lemma FROM marked WHERE NOT is_stop"""

NON_MARKER_LEMMAS_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, pos, lemma FROM marked WHERE NOT is_stop AND NOT regexp_matches(lemma, '[:#]')"""

ASSEMBLED_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, sentence FROM asm"""

NON_NUMERIC_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, sentence FROM num"""

LETTERS_ONLY_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, sentence FROM strip"""

CLEAN_SENTENCES_SQL = "WITH " + _CLEAN_SQL + """
SELECT path, sent_id, sentence FROM clean"""

CORPUS_COUNTS_SQL = "WITH " + _CLEAN_SQL + r""",
tk AS (
  SELECT list_filter(string_split(lower(regexp_replace(coalesce(body, ''), '[^a-zA-Z .-]', '', 'g')), ' '),
                     lambda x: x <> '') AS tokens FROM docs
)
SELECT (SELECT count(*) FROM docs) AS n_documents,
       (SELECT coalesce(sum(len(tokens)), 0) FROM tk) AS n_tokens,
       (SELECT count(*) FROM clean) AS n_sentences"""
