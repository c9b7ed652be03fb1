"""Sentence splitting, word tokens, lemmas, stop words and training sentences.

The chain that turns a document into training sentences is

    split_sentences -> sentence_tokens -> drop_long_sentences -> token_rows
    -> lemmatize -> mark_stopwords -> assemble_sentences -> drop_empty_or_numeric
    -> strip_non_letters

Documents arrive hash-partitioned by path (the latest-version aggregate leaves
them so).  Every later step is a row-local expression, a broadcast join to a
size-checked dictionary, or a group-by on ``(path, sent_id)``, which that
partitioning already satisfies - so the whole chain adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_interval
from tessera.functions.text import (
    bracket_free,
    sentence_pieces,
    stem_suffixes,
    strip_non_letters as strip_non_letters_col,
    word_tokens,
)
from tessera.operators.sizing import broadcast_if_small

# Sentences with this many tokens or more are not used for training.
MAX_SENTENCE_TOKENS = 100


def split_sentences(docs: DataFrame, text: str = "body", keys: Iterable[str] = ("path",)) -> DataFrame:
    """``keys..., sent_id, sentence``: one row per sentence, numbered from 0."""
    keys = list(keys)
    return docs.select(*keys, F.posexplode(sentence_pieces(text)).alias("sent_id", "sentence"))


def sentence_tokens(sentences: DataFrame) -> DataFrame:
    """Adds ``tokens``, the word tokens of ``sentence`` in order."""
    return sentences.withColumn("tokens", word_tokens("sentence"))


def drop_long_sentences(tokenized: DataFrame, max_tokens: int = MAX_SENTENCE_TOKENS) -> DataFrame:
    """Keeps sentences with fewer than ``max_tokens`` tokens, punctuation included."""
    return tokenized.where(F.size("tokens") < max_tokens)


def token_rows(tokenized: DataFrame, keys: Iterable[str] = ("path", "sent_id"),
               max_tokens: int | None = None) -> DataFrame:
    """``keys..., pos, token``: one row per token, positions from 0.

    With ``max_tokens``, sentences of that many tokens or more give no rows.
    The outer explode and the filter above it keep Spark from pushing an
    inferred ``size(tokens) > 0`` test below the tokenizer, which would run
    the tokenizing regex twice per sentence.
    """
    tokens = F.col("tokens")
    if max_tokens is not None:
        tokens = F.when(F.size(tokens) < max_tokens, tokens)
    rows = tokenized.select(*keys, F.posexplode_outer(tokens).alias("pos", "token"))
    return rows.where(F.col("pos").isNotNull())


def lemma_dictionary(forms: DataFrame) -> DataFrame:
    """``form_key, lemma``: per lower-cased form, the smallest lemma, lower-cased.

    Word classes and repeated rows do not matter; a form with two lemmas under
    different classes takes the smaller one in code-point order.
    """
    return forms.groupBy(F.lower("form").alias("form_key")).agg(F.lower(F.min("lemma")).alias("lemma"))


def lemmatize(tokens: DataFrame, dictionary: DataFrame, dictionary_rows: int | None = None) -> DataFrame:
    """Adds ``lemma``: the dictionary lemma of the lower-cased token, else the lower-cased token.

    The dictionary is broadcast when it is small (``dictionary_rows`` bounds
    its size); very common tokens would otherwise be hot keys of a shuffle join.
    """
    d = broadcast_if_small(dictionary.select(F.col("form_key").alias("_form_key"),
                                             F.col("lemma").alias("_dict_lemma")), rows=dictionary_rows)
    return (
        tokens.join(d, F.lower(F.col("token")) == F.col("_form_key"), "left")
        .withColumn("lemma", F.coalesce(F.col("_dict_lemma"), F.lower(F.col("token"))))
        .drop("_form_key", "_dict_lemma")
    )


def word_list_entries(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, token``: brackets deleted, trimmed, empty entries dropped.

    Rows repeating a ``(list_name, line_no)`` are copies and count once.
    """
    return (
        lines.dropDuplicates(["list_name", "line_no"])
        .select("list_name", "line_no", bracket_free("line").alias("token"))
        .where(F.col("token") != "")
    )


def stopword_union(entries: DataFrame, lists: Iterable[str] = ("stop_base", "stop_learned_50")) -> DataFrame:
    """``token``: the distinct union of the named lists; case is kept."""
    return entries.where(F.col("list_name").isin(list(lists))).select("token").distinct()


def mark_stopwords(lemmas: DataFrame, stoplist: DataFrame, stoplist_rows: int | None = None) -> DataFrame:
    """Adds ``is_stop``: the lemma equals a stop-list entry (case-sensitive)."""
    s = broadcast_if_small(stoplist.select(F.col("token").alias("_stop_token")).distinct(), rows=stoplist_rows)
    return (
        lemmas.join(s, F.col("lemma") == F.col("_stop_token"), "left")
        .withColumn("is_stop", s["_stop_token"].isNotNull())
        .drop("_stop_token")
    )


def is_marker(lemma: Column | str) -> Column:
    """Lemmas holding ':' or '#', such as times and hashtags."""
    c = F.col(lemma) if isinstance(lemma, str) else lemma
    return c.rlike("[:#]")


def assemble_sentences(marked: DataFrame, keys: Iterable[str] = ("path", "sent_id")) -> DataFrame:
    """``keys..., sentence``: surviving lemmas in position order joined by single spaces.

    Survivors are the lemmas that are neither stop words nor markers.  Every
    sentence gets a row, an empty string when nothing survives.
    """
    keys = list(keys)
    keep = ~F.col("is_stop") & ~is_marker("lemma")
    survivors = marked.withColumn("_kept", F.when(keep, F.col("lemma")))
    joined = F.expr("listagg(_kept, ' ') WITHIN GROUP (ORDER BY pos)")
    return survivors.groupBy(*keys).agg(F.coalesce(joined, F.lit("")).alias("sentence"))


def drop_empty_or_numeric(sentences: DataFrame) -> DataFrame:
    """Drops whole sentences that are empty or hold an ASCII digit."""
    return sentences.where((F.col("sentence") != "") & ~F.col("sentence").rlike("[0-9]"))


def strip_non_letters(sentences: DataFrame) -> DataFrame:
    """Deletes everything but ASCII letters, space and '-'; spaces are not collapsed."""
    return sentences.withColumn("sentence", strip_non_letters_col("sentence"))


def drop_blank(sentences: DataFrame) -> DataFrame:
    """Drops sentences that hold nothing but spaces."""
    return sentences.where(F.trim("sentence") != "")


def clean_sentences(docs: DataFrame, dictionary: DataFrame, stoplist: DataFrame, text: str = "body",
                    max_tokens: int = MAX_SENTENCE_TOKENS, dictionary_rows: int | None = None,
                    stoplist_rows: int | None = None) -> DataFrame:
    """``path, sent_id, sentence``: training sentences of each document, as one lazy plan."""
    tok = sentence_tokens(split_sentences(docs, text))
    lemmas = lemmatize(token_rows(tok, max_tokens=max_tokens), dictionary, dictionary_rows)
    marked = mark_stopwords(lemmas, stoplist, stoplist_rows)
    return drop_blank(strip_non_letters(drop_empty_or_numeric(assemble_sentences(marked))))


def sentence_terms(sentences: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Adds ``terms``: the sentence split at single spaces, empty pieces dropped."""
    return sentences.select(*keep, F.array_remove(F.split("sentence", " "), "").alias("terms"))


def sample_rows(rows: DataFrame, fraction: float = 0.0001, seed: int = 10,
                keys: Iterable[str] = ("path", "sent_id")) -> DataFrame:
    """Bernoulli sample decided by a hash of ``keys`` and ``seed``.

    Unlike ``DataFrame.sample``, the choice for a row does not depend on how
    the rows are partitioned or ordered, so reruns give the same sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return rows.where(unit_interval(seed, *keys) < F.lit(float(fraction)))


def stem_tokens(tokens: DataFrame) -> DataFrame:
    """Adds ``stem``: a final 'ing', then a final 'ed', stripped."""
    return tokens.withColumn("stem", stem_suffixes("token"))
