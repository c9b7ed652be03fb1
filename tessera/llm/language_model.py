"""Stupid-backoff scores of all documents under a bigram model of the corpus itself.

A word that follows another as it does in some other document scores the share
of such pairs among the first word's uses; else it scores 0.4 times its own share
of all words.  All words and all word pairs are counted, by 64-bit hash.

Documents are dealt into blocks.  Each block counts its own words and pairs, so
that even the most frequent pair travels once per block.  The blocks' counts are
summed by ranges of the hash, and each block gets the sums of what it holds and
scores its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import mix, slices, utf8, word_hashes
from tessera.llm.lineage import cut
from tessera.sources.tables import read_table

BACKOFF = 0.4
BLOCK_BYTES = 12 << 20
#: Stands before the first word of each text.
START = np.uint64(0)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, then all second ones and so on; the zeros of small numbers compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def read_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a block its document's id, the hash of the word before it and its own."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for batch in (part for whole in block.to_batches() for part in slices(whole, "text")):
        hashes, firsts = word_hashes(*utf8(batch.column("text")))
        counts = np.diff(firsts)
        before = np.roll(hashes, 1)
        before[firsts[:-1][counts > 0]] = START
        found.append((np.repeat(batch.column("id").to_numpy(), counts), before, hashes))
    ids, before, hashes = (np.concatenate(c) for c in zip(*found))
    return ids, before, hashes


def pair_keys(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(1)) + hashes)


def count_block(block: pa.Table, ranges: int) -> pa.Table:
    """The words and pairs of a block, each once: sorted ``keys`` (as differences) and ``uses`` for each ``range`` of the hash."""
    _, before, hashes = read_words(block)
    keys, uses = np.unique(np.concatenate([hashes, pair_keys(before, hashes)]), return_counts=True)
    edges = np.searchsorted(keys >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64) * np.uint64(-(-(1 << 32) // ranges)))
    taken = np.flatnonzero(np.diff(edges)).tolist()
    parts = [slice(edges[k], edges[k + 1]) for k in taken]
    columns = {
        "range": pa.array(taken, pa.int64()),
        "block": pa.array([block.column("block")[0].as_py()] * len(taken), pa.int64()),
        "keys": pa.array([pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
        "uses": pa.array([pack(uses[part]) for part in parts], pa.binary()),
    }
    return pa.table(columns)


def sum_range(counts: pa.Table) -> pa.Table:
    """For each block the ``uses`` in all blocks of the keys that it sent, in their order."""
    keys = [np.cumsum(unpack(k).view(np.uint64), dtype=np.uint64) for k in counts.column("keys").to_pylist()]
    uses = np.concatenate([unpack(u) for u in counts.column("uses").to_pylist()])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    sums = np.zeros(int(place.max()) + 1, np.int64)
    np.add.at(sums, place, uses)
    answers = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
    return counts.select(["block", "range"]).append_column("uses", pa.array([pack(a) for a in answers], pa.binary()))


def score_block(block: pa.Table, sums: pa.Table, n_texts: int) -> pa.Table:
    """``id``, ``n_words``, ``seen`` and ``log_score`` of each document with words.

    Words that back off lack the division by the number of all words.
    """
    ids, before, hashes = read_words(block)
    docs, doc = np.unique(ids, return_inverse=True)
    keys = np.unique(np.concatenate([hashes, pairs := pair_keys(before, hashes)]))
    uses = np.concatenate([np.zeros(0, np.int64), *(unpack(u) for u in sums.sort_by("range").column("uses").to_pylist())])
    place = np.searchsorted(keys, pairs)
    _, at, own = np.unique(doc.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64), return_index=True, return_counts=True)
    others = uses[place[at]] - own
    seen = others > 0
    word = np.where(seen, before[at], hashes[at])
    starts = word == START
    word_uses = np.where(starts, n_texts, uses[np.searchsorted(keys, np.where(starts, hashes[at], word))])
    scores = own * np.log(np.where(seen, others / word_uses, BACKOFF * word_uses))
    n_words, n_seen, log_score = (np.bincount(doc[at], w, len(docs)) for w in (own, own * seen, scores))
    columns = {"id": docs, "n_words": n_words.astype(np.int64), "seen": n_seen.astype(np.int64), "log_score": log_score}
    return pa.table(columns)


def score_pairs(texts: DataFrame) -> DataFrame:
    """``id``, ``n_words``, ``seen`` (pairs that another document has) and ``log_score`` of each text with words."""
    n_texts, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = (size or 0) // BLOCK_BYTES + 8
    # Both the counts and the scores read this one shuffle.
    placed = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block")
    counts = placed.groupBy("block").applyInArrow(
        lambda block: count_block(block, blocks), "range long, block long, keys binary, uses binary"
    )
    sums = counts.groupBy("range").applyInArrow(sum_range, "block long, range long, uses binary")
    scored = placed.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        lambda block, found: score_block(block, found, n_texts), "id long, n_words long, seen long, log_score double"
    )
    scored = cut(scored)
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    backed_off = F.col("n_words") - F.col("seen")
    return scored.withColumn("log_score", F.col("log_score") - backed_off * F.log(F.lit(float(total))))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by the corpus without itself.

    Returns ``id_col``, ``n_words``, ``seen_share`` (word pairs that another
    document has) and ``mean_log_score``, the mean natural logarithm of the word
    scores; higher is more usual.  A-Z count as a-z and words end at ASCII white
    space.  Null texts and texts without words have no words and null scores.
    Ids are integers; rows with one id are scored as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.select("id").distinct().join(score_pairs(texts), "id", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        (F.col("seen") / F.col("n_words")).alias("seen_share"),
        (F.col("log_score") / F.col("n_words")).alias("mean_log_score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of each document is in the whole corpus."""
    return backoff_scores(read_table(spark, tables_dir, "documents"))
