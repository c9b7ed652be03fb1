"""Hard negatives by threshold joins in the manner of L2AP.

Each anchor looks for its most similar rows of its own label, and then for rows
of other labels whose scores fall into a window below each of these.  Anchors
and rows meet in blocks.  Within a block the rows' components form an inverted
index that leaves out the last components of a row as long as their norm can't
lift a score over the threshold.  Partial scores come from the index, and a row
is dropped when its score plus the bound on what is left out stays too low; only
the others are scored in full.  The threshold starts high in each window and is
lowered until the window has enough rows or ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.lineage import cut

BLOCK_ANCHORS = 2048
BLOCK_ROWS = 8192
#: Anchors of a block that are scored at once.
ANCHORS_AT_ONCE = 256
#: Components that are read from the index at once.
STEP = 8
#: How far down its window a threshold is in each round.
LOWERED = (0.1, 0.3, 0.45, 1.0)


class NormIndex:
    """Rows as an inverted index whose extent depends on the threshold."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.argsort(-np.square(rows).sum(0), kind="stable")
        self.rows = rows[:, self.order]
        left = np.sqrt(np.cumsum(np.square(self.rows)[:, ::-1], axis=1)[:, ::-1])
        self.left = np.append(left, np.zeros((len(rows), 1)), axis=1)

    def at_least(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs whose score reaches the anchor's threshold."""
        anchors = anchors[:, self.order]
        norms = np.sqrt(np.cumsum(np.square(anchors)[:, ::-1], axis=1)[:, ::-1])
        norms = np.append(norms, np.zeros((len(anchors), 1)), axis=1)
        # Rows need no index entries from where on no anchor can gain its threshold; bounds are a little wide for rounding.
        wide = 1 + 1e-9
        held = (self.left * norms.max(0) * wide >= thresholds.min()).sum(1)
        held = np.minimum(-(-held // STEP) * STEP, self.rows.shape[1])
        listed = np.argsort(-held, kind="stable")
        scores = np.zeros((len(anchors), len(listed)))
        for at in range(0, self.rows.shape[1], STEP):
            lists = listed[: np.searchsorted(-held[listed], -at)]
            scores[:, : len(lists)] += anchors[:, at : at + STEP] @ self.rows[lists, at : at + STEP].T
        most = scores + norms[:, held[listed]] * self.left[listed, held[listed]] * wide
        anchor, row = np.nonzero(most >= thresholds[:, None])
        found = scores[anchor, row]
        row = listed[row]
        for extent in np.unique(held[row]):
            rest = np.flatnonzero(held[row] == extent)
            found[rest] += np.einsum("ij,ij->i", anchors[anchor[rest], extent:], self.rows[row[rest], extent:])
        good = found >= thresholds[anchor]
        return anchor[good], row[good], found[good]


def best_in_windows(
    index: NormIndex, anchors: np.ndarray, allowed: Callable, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, row and score of the first ``k`` rows in each window; ``low`` and ``high`` have a column for each window.

    Windows are numbered row by row.  ``allowed`` says which pairs of anchor and row count.
    """
    width = low.shape[1]
    open_ = low <= high
    out = []
    for lowered in LOWERED:
        going = np.flatnonzero(open_.any(1))
        if not len(going):
            break
        thresholds = np.ceil(high - (high - low) * lowered)
        lowest = np.where(open_, thresholds, np.inf)[going].min(1)
        anchor, row, score = index.at_least(anchors[going], lowest)
        anchor = going[anchor]
        good = allowed(anchor, row)
        anchor, row, score = anchor[good], row[good], score[good]
        order = np.lexsort([ids[row], -score, anchor])
        anchor, row, score = anchor[order], row[order], score[order]
        for w in range(width):
            inside = np.flatnonzero(open_[anchor, w] & (score <= high[anchor, w]) & (score >= thresholds[anchor, w]))
            owner = anchor[inside]
            first = np.searchsorted(owner, owner)
            inside = inside[np.arange(len(owner)) - first < k]
            full = np.bincount(anchor[inside], minlength=len(low)) >= k
            done = open_[:, w] & (full | (lowered == LOWERED[-1]))
            inside = inside[done[anchor[inside]]]
            out.append((anchor[inside] * width + w, row[inside], score[inside]))
            open_[done, w] = False
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def search_block(table: pa.Table, percent: tuple[int, int] | None, k: int) -> pa.Table:
    """The best rows of one block for each target of its anchors, or of their own label where ``percent`` is None."""
    is_anchor = table.column("targets").is_valid().to_numpy()
    width = max(pa.compute.max(pa.compute.list_value_length(table.column("vector"))).as_py(), 1)
    anchors, rows = table.filter(pa.array(is_anchor)), table.filter(pa.array(~is_anchor))
    index, ids, labels = NormIndex(matrix(rows.column("vector"), width)), *(rows.column(c).to_numpy() for c in ("id", "label"))
    parts = []
    for at in range(0, len(anchors) if len(rows) else 0, ANCHORS_AT_ONCE):
        part = anchors.slice(at, ANCHORS_AT_ONCE)
        vectors = matrix(part.column("vector"), width)
        own_id, own_label = (part.column(c).to_numpy() for c in ("id", "label"))
        if percent is None:
            high = np.ceil(np.linalg.norm(vectors, axis=1) * index.left[:, 0].max() * (1 + 1e-9))[:, None]
            low, target = -high, np.full(high.shape, -1)
        else:
            targets = part.column("targets").to_pylist()
            low, high, target = np.ones((len(part), 1)), np.zeros((len(part), 1)), np.full((len(part), 1), -1)
            most = max(map(len, targets))
            low, high, target = (np.repeat(x, most, 1) for x in (low, high, target))
            for i, scores in enumerate(targets):
                for w, score in enumerate(scores):
                    low[i, w], high[i, w], target[i, w] = -(-percent[0] * score // 100), percent[1] * score // 100, w

        def allowed(a: np.ndarray, r: np.ndarray) -> np.ndarray:
            same = own_label[a] == labels[r]
            return (same & (own_id[a] != ids[r])) if percent is None else ~same

        window, row, score = best_in_windows(index, vectors, allowed, ids, low, high, k)
        parts.append((own_id[window // low.shape[1]], target.ravel()[window], ids[row], score.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["anchor_id", "target", "found_id", "score"])


def meet_in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], percent: tuple[int, int] | None, k: int) -> DataFrame:
    """The first ``k`` rows for each target of each anchor: ``anchor_id``, ``target``, ``place``, ``found_id``, ``score``."""
    across, down = (max(1, math.ceil(n / block)) for n, block in zip(sizes, (BLOCK_ANCHORS, BLOCK_ROWS)))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id", F.lit(own)), F.lit(parts)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return side.withColumn(own, place).withColumn(other, copies).select("across", "down", "id", "label", "vector", "targets")

    nothing = F.lit(None).cast("array<long>")
    both = dealt(anchors, "across", across, "down", down).unionByName(
        dealt(rows.withColumn("targets", nothing), "down", down, "across", across)
    )
    both = both.repartition(across * down, "across", "down")
    found = both.groupBy("across", "down").applyInArrow(
        lambda table: search_block(table, percent, k), "anchor_id long, target long, found_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For the rows that ``anchors`` picks, similar rows of the same label and, for each, hard negatives.

    Components are multiplied by ``scale`` and rounded down, so scores are exact
    inner products of integers (below 2**53).  Higher scores come first, equal
    ones by id.  An anchor's positives are the first rows of its label with
    another id.  For each, the first rows of other labels are returned whose
    score lies between the two ``percent`` of the positive's score:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  A positive without such rows is
    left out, and so is any with a negative score.  Rows with a null label or
    vector, or with a null or non-finite component, take no part; a shorter
    vector counts as filled up with zeros.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), steps.alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = cut(rows)
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    queries = rows.where("anchor").drop("anchor")
    every = rows.drop("anchor")
    asked = queries.withColumn("targets", F.array().cast("array<long>"))
    similar = cut(meet_in_blocks(asked, every, (n_anchors, n), None, positives))
    ordered = F.array_sort(F.collect_list(F.struct("place", F.col("score").alias("s"), F.col("found_id").alias("i"))))
    of_anchor = similar.groupBy(F.col("anchor_id").alias("id")).agg(ordered.alias("positives"))
    asked = queries.join(of_anchor, "id").withColumn("targets", F.col("positives.s")).drop("positives")
    found = meet_in_blocks(asked, every, (n_anchors, n), percent, negatives)
    positive = similar.select(
        "anchor_id", (F.col("place") - 1).cast("long").alias("target"),
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
    )
    found = found.select("anchor_id", "target", "place", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(positive, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
