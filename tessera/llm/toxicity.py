"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models spell words letter by letter, one as toxic texts do and one as
ordinary texts do.  What a class has seen too rarely is left to backoff counts
that both share, so a rare expression is about equally likely under both and
moves no score.  Letters rather than words are modelled because abusive stems
take endings that no training text may hold.

Most words of a toxic text are ordinary ones.  Its likelihood is therefore that
of a text in which a small share of the words comes from the toxic model.  The
evidence is the difference to the ordinary log-likelihood, divided by the
number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import mix, slices, utf8
from tessera.llm.lineage import cut
from tessera.sources.tables import read_table

#: Bytes of a counted run; it fits into one 64-bit number.
ORDER = 8
#: The share of a toxic text's words that the toxic model spells.
TOXIC_SHARE = 0.02
#: A text has at least so many words when its evidence is averaged, so a single odd word doesn't decide.
LEAST_WORDS = 8
SLICE_BYTES = 1 << 18
PIECE_BYTES = 4096
#: A longer text teaches with pieces of about so many bytes together.
TEXT_BYTES = 1 << 16
#: Of 8 lots by which labelled rows are dealt, those that set the scale of the scores and don't train the models.
SCALE_LOTS = 2

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32
#: Masks that keep the last 0 to ORDER bytes of a run.
TAILS = np.array([(1 << 8 * k) - 1 for k in range(ORDER + 1)], np.uint64)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte the run that it ends, as a number; the row of each byte; its place in the text.

    A run holds the byte, what stands before it in its word, and the space before
    the word, up to ORDER bytes.  A-Z count as a-z, and a stretch of other ASCII
    characters as one space.
    """
    data, offsets = utf8(column)
    data = PLAIN[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    keep[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    row = np.repeat(np.arange(len(column)), np.diff(offsets))[keep]
    place = (np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets)))[keep]
    at = np.arange(len(row)) + row + 1  # behind a space for each text
    runs = np.full(len(row) + len(column) + 1, 32, np.uint64)
    runs[at] = data[keep]
    spaces = np.maximum.accumulate(np.where(runs == 32, np.arange(len(runs)), 0))
    for back in (1, 2, 4):
        runs[back:] |= runs[:-back] << np.uint64(8 * back)
    return runs[at] & TAILS[np.minimum(at - spaces[at - 1] + 1, ORDER)], row, place


def count_runs(rows: DataFrame) -> DataFrame:
    """``toxic``, ``run`` and its count ``n``; of a long text, pieces that amount to TEXT_BYTES are drawn from all parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            runs, row, place = letter_runs(batch.column("text"))
            toxic, lot = (batch.column(name).to_numpy() for name in ("toxic", "lot"))
            share = TEXT_BYTES / np.maximum(np.diff(utf8(batch.column("text"))[1]), TEXT_BYTES)
            drawn = mix(lot.view(np.uint64)[row] + (place // PIECE_BYTES).astype(np.uint64)) < share[row] * 2.0**64
            for label in (0, 1):
                found, n = np.unique(runs[(toxic[row] == label) & drawn], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), label, np.int32)), pa.array(found.view(np.int64)), pa.array(n)],
                    ["toxic", "run", "n"],
                )

    counts = rows.select("text", "toxic", "lot").mapInArrow(run, "toxic int, run long, n long")
    return counts.groupBy("toxic", "run").agg(F.sum("n").alias("n"))


class Lookup:
    """Numbers by 64-bit key, found in buckets of hashed keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashed = mix(keys)
        order = np.argsort(hashed)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        buckets = np.arange((1 << (64 - int(self.shift))), dtype=np.uint64)
        self.starts = np.searchsorted(hashed[order] >> self.shift, buckets).astype(np.int32)
        self.hashed = np.append(hashed[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0).astype(np.float32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 if it is unknown."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashed[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashed[at[behind]] < wanted[behind]]
        return np.where(self.hashed[at] == wanted, self.values[at], np.float32(0))


def discounted(counts: np.ndarray, contexts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each run's last byte; what the discount frees goes by ``lower``."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    discount = (once + 0.5) / (once + 2 * twice + 1)
    total = np.bincount(contexts, counts)
    freed = np.bincount(contexts, np.minimum(counts, discount))
    weight = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
    return np.maximum(counts - discount, 0) / np.maximum(total, 1)[contexts] + weight[contexts] * lower


@dataclass
class ToxicityModel:
    """How much likelier each run's last byte is in toxic words, and the scale from evidence to scores."""

    runs: Lookup
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> ToxicityModel:
        """From distinct runs in ascending order and their counts, one row for each class."""
        levels = [(runs, counts.sum(0))]
        for length in range(ORDER - 1, 0, -1):
            # A shorter run counts once for each byte that stands before it, in either class.
            shorter, n = np.unique(levels[-1][0] & TAILS[length], return_counts=True)
            levels.append((shorter, n))
        shared, shorter = np.full(1, 1 / 256), np.zeros(1, np.uint64)
        for length, (found, n) in enumerate(reversed(levels)):
            contexts = np.unique(found >> np.uint64(8), return_inverse=True)[1]
            below = shared[np.searchsorted(shorter, found & TAILS[length])]
            shared, shorter = discounted(n, contexts, below), found
        ordinary, toxic = (discounted(n, contexts, shared) for n in counts)
        return cls(Lookup(runs, np.log(toxic / ordinary)))

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Mean difference of the log-likelihoods per word of each text; 0 without letters."""
        runs, row, _ = letter_runs(column)
        if not len(runs):
            return np.zeros(len(column))
        word = np.cumsum((runs & np.uint64(255)) == 32) + row  # a new text begins a new word
        first = np.flatnonzero(np.diff(word, prepend=-1))
        ratios = np.exp(np.clip(np.add.reduceat(self.runs.find(runs), first, dtype=float), -50, 50))
        gains = np.log(1 - TOXIC_SHARE + TOXIC_SHARE * ratios)
        words = np.bincount(row[first], minlength=len(column))
        return np.bincount(row[first], gains, len(column)) / np.maximum(words, LEAST_WORDS)

    def scaled(self, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """This model with scores fitted by logistic regression to texts that did not train it."""
        spread = evidence.std() or 1.0
        x, weights = np.stack([evidence / spread, np.ones(len(evidence))], 1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            # A weak pull towards 0 keeps the slope finite where the classes don't overlap.
            pull = np.array([0.01, 0.001])
            slope = x.T @ (p - toxic) + pull * weights
            weights = weights - np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(pull), slope)
        return ToxicityModel(self.runs, max(weights[0], 0.0) / spread, weights[1])

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(column) + self.offset, -500, 500)))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_bytes: int = 6_000_000,
    scale_texts: int = 20_000,
) -> ToxicityModel | None:
    """Fit both models and the scale of the scores to the texts whose ids ``labels`` marks as 0 or 1.

    The models are fitted on a bounded sample: about ``sample_bytes`` of each
    class, of which a text gives at most about 64 KB, in pieces from all its
    parts.  Another sample of about ``scale_texts`` whole texts, none of which
    trains the models, sets the scale.  Empty texts and other labels teach
    nothing.  None if a class is missing.
    """
    lot = F.xxhash64("id", F.lit("toxicity sample"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("length(text) > 0")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Only ids and lengths are shuffled; the drawn ids are few enough to meet the texts where these lie.
    known = texts.select("id", F.least(F.octet_length("text"), F.lit(TEXT_BYTES)).alias("bytes")).join(marks, "id")
    known = known.withColumn("lot", lot).withColumn("scale", F.pmod("lot", F.lit(8)) < SCALE_LOTS)
    sizes = known.groupBy("toxic").agg(
        F.sum(F.when(~F.col("scale"), F.col("bytes"))).alias("bytes"), F.count_if("scale").alias("texts")
    ).collect()
    if len(sizes) < 2 or not all(r["bytes"] for r in sizes):
        return None
    shares = F.create_map(*(F.lit(v) for r in sizes for v in (r["toxic"], sample_bytes / r["bytes"])))
    share = F.when(F.col("scale"), scale_texts / max(1, sum(r["texts"] for r in sizes))).otherwise(shares[F.col("toxic")])
    drawn = known.where(F.pmod(F.xxhash64("lot"), F.lit(1 << 30)) < share * (1 << 30))
    drawn = cut(drawn.select("id", "toxic", "lot", "scale").distinct())
    counts = count_runs(texts.join(F.broadcast(drawn.where("not scale")), "id")).toArrow()
    toxic, run, n = (counts.column(name).to_numpy() for name in ("toxic", "run", "n"))
    runs, at = np.unique(run.view(np.uint64), return_inverse=True)
    model = ToxicityModel.fit(runs, np.stack([np.bincount(at[toxic == k], n[toxic == k], len(runs)) for k in (0, 1)]))
    checked = texts.join(F.broadcast(drawn.where("scale")), "id").select("text", "toxic")
    found = _with_numbers(checked, "text", {"evidence": model.evidence}).select("evidence", "toxic").toArrow()
    return model.scaled(found.column("evidence").to_numpy(), found.column("toxic").to_numpy()) if len(found) else model


def _with_numbers(docs: DataFrame, text_col: str, added: dict) -> DataFrame:
    """Add columns of numbers that a function gives for a column of texts."""
    sent = docs.sparkSession.sparkContext.broadcast(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col, SLICE_BYTES)):
            texts = batch.column(text_col)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(f(texts)) for f in sent.value.values())], names)

    names = [*docs.columns, *added]
    fields = [T.StructField(name, T.DoubleType()) for name in added]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on) to each whole text.

    Null, empty and letterless texts have no evidence and get the score of a
    text that fits both models equally.  Without a model all scores are 0.
    Only the text has an influence; other columns pass through, but for any
    that have the names of the new ones.
    """
    docs = docs.drop("score", "predicted")
    scored = _with_numbers(docs, text_col, {"score": model.score}) if model else docs.withColumn("score", F.lit(0.0))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, which never teaches the models."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out third marked for measuring accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
