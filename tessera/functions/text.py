"""Column-level text functions built only from Spark SQL built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_for_stats(text: Column | str, drop_pattern: str = P.NOT_STAT_CHAR) -> Column:
    """Delete every character outside the kept class, then lower-case.

    A null text is treated as empty.  Line breaks are deleted, not replaced,
    so 'the\\nend' becomes 'theend'.
    """
    return F.lower(F.regexp_replace(F.coalesce(_col(text), F.lit("")), drop_pattern, ""))


def split_spaces(text: Column | str) -> Column:
    """Pieces between single spaces, with empty pieces dropped."""
    return F.array_remove(F.split(_col(text), " "), "")


def word_tokens(sentence: Column | str) -> Column:
    """Word, number, clitic, hashtag and punctuation tokens of a sentence, in order."""
    return F.regexp_extract_all(_col(sentence), F.lit(P.WORD_TOKEN), 0)


def trim_space(text: Column | str) -> Column:
    """Trim space, tab, CR and LF from both ends."""
    return F.trim(_col(text), F.lit(" \t\r\n"))


def sentence_pieces(text: Column | str) -> Column:
    """Sentences of a text: split after '.', '!' or '?' followed by white space.

    The mark stays with its sentence, the white-space run goes, each piece is
    trimmed and empty pieces are dropped.  A null text gives an empty array.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), P.SENTENCE_BREAK)
    return F.filter(F.transform(pieces, trim_space), lambda s: s != "")


def replace_first(text: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace only the first match of ``pattern``.

    ``split`` with a limit of 2 cuts at the first match alone, which
    ``regexp_replace`` (always global) cannot do.
    """
    parts = F.split(_col(text), pattern, 2)
    return F.array_join(parts, replacement)


def strip_doctype(markup: Column | str) -> Column:
    """Delete the first one-line, upper-case ``<!DOCTYPE ...>`` declaration."""
    return replace_first(markup, P.DOCTYPE, "")


def clean_markup_text(text: Column | str) -> Column:
    """Delete inline elements together with their text, then leftover tags."""
    return F.regexp_replace(F.regexp_replace(_col(text), P.ELEMENT, ""), P.TAG, "")


def stem_suffixes(token: Column | str) -> Column:
    """Strip a final 'ing', then a final 'ed', with no length guard."""
    return F.regexp_replace(F.regexp_replace(_col(token), "ing$", ""), "ed$", "")


def strip_non_letters(text: Column | str) -> Column:
    """Delete everything but ASCII letters, space and '-'."""
    return F.regexp_replace(_col(text), P.NOT_SENTENCE_CHAR, "")


def bracket_free(line: Column | str) -> Column:
    """A word-list line with every '[' and ']' deleted and white space trimmed."""
    return trim_space(F.translate(_col(line), "[]", ""))
