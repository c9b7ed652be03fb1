"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is cut
into chunks, every chunk is compressed with every dictionary, and the language
whose dictionary gives the fewest bytes in all wins.  A text is rejected when
the runner-up needs hardly more bytes than the winner.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import slices
from tessera.sources.tables import read_table

UNDETERMINED = "und"
CHUNK_BYTES = 4096
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's words in lower case with single spaces around them; nothing if it has no letter."""
    plain = NOT_LETTERS.sub(" ", text or "").strip().lower()
    return f" {plain} ".encode() if any(map(str.isalpha, plain)) else b""


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 400,
    sample_chars: int = 131_072,
) -> dict[str, bytes]:
    """A dictionary of raw text for each language, most frequent language first.

    It is fitted on a bounded sample: at most ``sample_docs`` labelled texts of
    each language, picked by a hash of their id, and about ``sample_chars``
    characters of them together.  Each gives a stretch of equal length from any
    place in it.  Rows without a language or without letters teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null and text rlike '[\\\\p{L}]'")
    counts = dict(sorted(((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect()), key=lambda x: (-x[1], x[0])))
    if not counts:
        return {}
    # A loose draw by hash keeps the sort below small; twice the wanted number all but surely suffices.
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 2 * sample_docs / n))))
    hashed = F.xxhash64("id", F.lit("language sample"))
    drawn = rows.where(F.pmod(hashed, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    first = Window.partitionBy("lang").orderBy("hashed", "text")
    stretch = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, sample_chars // min(n, sample_docs))))[F.col("lang")]
    start = F.pmod(hashed, F.greatest(F.length("text") - stretch + 1, F.lit(1))).cast("int") + 1
    drawn = drawn.select("lang", F.substring("text", start, stretch).alias("text"), hashed.alias("hashed"))
    drawn = drawn.withColumn("k", F.row_number().over(first)).where(F.col("k") <= sample_docs)
    samples: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for row in sorted(drawn.collect(), key=lambda r: r["k"]):
        samples[row["lang"]].append(letters(row["text"]))
    return {lang: b"\n".join(texts) for lang, texts in samples.items() if any(texts)}


class Compressors:
    """One compressor per language, each with that language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=17, chain_log=17, search_log=3, min_match=3,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False,
        )
        self.all = {}
        for lang, text in dictionaries.items():
            known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.all[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def classify(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        """Language, score and whether the margin is wide enough."""
        plain = letters(text)
        if not plain or not self.all:
            return UNDETERMINED, 0.0, False
        chunks = [plain[at : at + CHUNK_BYTES] for at in range(0, len(plain), CHUNK_BYTES)]
        sizes = {lang: sum(len(c.compress(chunk)) for chunk in chunks) for lang, c in self.all.items()}
        best, *others = sorted(sizes, key=sizes.get)  # on equal sizes the more frequent language
        margins = [sizes[lang] - sizes[best] for lang in others]
        score = 1 / (1 + sum(2.0 ** -min(m, 1000) for m in margins))
        return best, score, not margins or margins[0] >= max(1, min_margin * len(plain))


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = 0.002
) -> DataFrame:
    """Add the language of each whole text: ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``accepted`` is false when the margin to the runner-up is under one byte or
    under ``min_margin`` of the text's bytes.  Null texts and texts without a
    letter are ``und`` with score 0 and not accepted, as is everything when no
    language was learned.  Only the text has an influence; the other columns
    pass through, but for any that have the names of the new ones.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            found = [compressors.classify(text.as_py(), min_margin) for text in batch.column(text_col)]
            added = [pa.array(c, k) for c, k in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    docs = docs.drop("lang_pred", "score", "accepted")
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("accepted", T.BooleanType())]
    names = [*docs.columns, *(name for name, _ in fields)]
    return docs.mapInArrow(classify, T.StructType([*docs.schema.fields, *(T.StructField(*f) for f in fields)]))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, which never teaches the classifier."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked for measuring accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
