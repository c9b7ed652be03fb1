"""Markup to paragraphs to sentences, tolerant of malformed pages.

Pages are not required to be well-formed XML.  Paragraph boundaries come from
patterns (see ``tessera.functions.patterns``): a paragraph starts at an
opening ``<p>`` tag and ends at the next one, at ``</p>``, at a closing
container tag or at the end of the page.  All of it is Spark SQL string and
array functions, so it runs in generated code with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import patterns as P
from tessera.functions.text import clean_markup_text, sentence_pieces, strip_doctype as strip_doctype_col
from tessera.sources.corpus import latest_versions


def latest_pages(rows: DataFrame) -> DataFrame:
    """One page per path: the greatest ``fetched_at``, then the greatest markup."""
    return latest_versions(rows, key="path", order=("fetched_at", "markup"), carry=()).select("path", "markup")


def strip_doctype(pages: DataFrame) -> DataFrame:
    """``path, markup`` with the first one-line DOCTYPE declaration removed."""
    return pages.select("path", strip_doctype_col("markup").alias("markup"))


def paragraph_texts(markup):
    """Array of raw paragraph texts of a page, in document order."""
    html = F.regexp_replace(strip_doctype_col(markup), P.NON_CONTENT, "")
    html = F.replace(html, F.lit("<p/>"), F.lit("<p></p>"))
    pieces = F.split(html, P.P_OPEN)
    after_open = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    return F.transform(after_open, lambda piece: F.split(piece, P.P_END, 2)[0])


def extract_paragraphs(pages: DataFrame) -> DataFrame:
    """``path, para_id, text``: raw paragraph contents, numbered from 0; empty ones kept."""
    return pages.select("path", F.posexplode(paragraph_texts("markup")).alias("para_id", "text"))


def clean_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """``path, para_id, text`` with inline elements (and their text) and leftover tags removed."""
    return paragraphs.withColumn("text", clean_markup_text("text"))


def paragraph_sentences(paragraphs: DataFrame) -> DataFrame:
    """``path, para_id, sent_id, sentence``: each paragraph split after '.', '!' or '?'."""
    return paragraphs.select("path", "para_id", F.posexplode(sentence_pieces("text")).alias("sent_id", "sentence"))


def markup_to_sentences(pages: DataFrame) -> DataFrame:
    """The whole chain: pages -> paragraphs -> cleaned paragraphs -> sentences."""
    return paragraph_sentences(clean_paragraphs(extract_paragraphs(pages)))
