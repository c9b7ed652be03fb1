"""Markup jobs over ``markup_pages``: DOCTYPE removal, paragraphs, cleaning, sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import markup as mk
from tessera.sources.tables import read_table


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page per path at its latest fetch."""
    return mk.latest_pages(read_table(spark, tables_dir, "markup_pages"))


def strip_doctype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page without its first one-line DOCTYPE: ``path, markup``."""
    return mk.strip_doctype(pages(spark, tables_dir))


def extract_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw paragraphs of each page: ``path, para_id, text``."""
    return mk.extract_paragraphs(pages(spark, tables_dir))


def clean_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-free paragraphs: ``path, para_id, text``."""
    return mk.clean_paragraphs(extract_paragraphs(spark, tables_dir))


def markup_to_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole markup job: ``path, para_id, sent_id, sentence``."""
    return mk.markup_to_sentences(pages(spark, tables_dir))


# --- DuckDB statements of the same results -------------------------------------------------
# DuckDB's RE2 has no back-references, so inline elements are matched per tag
# name; these are the element names that occur in the page tables.
MARKUP_ELEMENT_NAMES = ("P", "a", "b", "body", "br", "code", "div", "em", "head", "html", "i", "p", "pre",
                        "script", "span", "style", "tag-tag", "title")

_ELEMENT_ALTERNATIVES = "|".join(
    rf"<{n}(?:\s(?:[^>]*[^/>])?)?>.*?</{n}\s*>" for n in MARKUP_ELEMENT_NAMES
)

_PAGES_SQL = r"""
pages AS (
  SELECT path, markup FROM markup_pages
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC NULLS LAST, markup DESC NULLS LAST) = 1
),
nodoc AS (SELECT path, regexp_replace(markup, '<!DOCTYPE [^\r\n]*?>', '') AS markup FROM pages),
body AS (
  SELECT path, replace(regexp_replace(markup, '(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->', '', 'g'),
                       '<p/>', '<p></p>') AS html FROM nodoc
),
pieces AS (SELECT path, string_split_regex(html, '<p(?:\s[^>]*)?>') AS parts FROM body),
paras AS (
  SELECT path, list_transform(list_slice(parts, 2, len(parts)),
           lambda x: string_split_regex(x, '</(?:p|div|article|section|li|td|body|html)\s*>')[1]) AS ps
  FROM pieces
),
para AS (SELECT path, CAST(unnest(range(len(ps))) AS INTEGER) AS para_id, unnest(ps) AS text FROM paras),
clean AS (
  SELECT path, para_id,
    regexp_replace(regexp_replace(text, '(?s)""" + _ELEMENT_ALTERNATIVES + r"""', '', 'g'), '<[^>]*>', '', 'g') AS text
  FROM para
),
spl AS (
  SELECT path, para_id, list_filter(list_transform(
      string_split(regexp_replace(text, '([.!?])[ \t\r\n]+', '\1' || chr(57344), 'g'), chr(57344)),
      lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: x <> '') AS ss
  FROM clean
)"""

NO_DOCTYPE_SQL = "WITH " + _PAGES_SQL + """
SELECT path, markup FROM nodoc"""

RAW_PARAGRAPHS_SQL = "WITH " + _PAGES_SQL + """
SELECT path, para_id, text FROM para"""

CLEAN_PARAGRAPHS_SQL = "WITH " + _PAGES_SQL + """
SELECT path, para_id, text FROM clean"""

PARAGRAPH_SENTENCES_SQL = "WITH " + _PAGES_SQL + """
SELECT path, para_id, CAST(unnest(range(len(ss))) AS INTEGER) AS sent_id, unnest(ss) AS sentence FROM spl"""
