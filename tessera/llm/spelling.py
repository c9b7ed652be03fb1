"""Spelling variants: words one letter apart, found in a trie of letter counts.

Letters fall into a few groups, and a word's frequency vector says how many of
its letters each group has.  The vectors of a block of words form a trie, one
level for each letter group.  An inserted letter adds one to a single count, a
deleted one takes one away, and a replaced one does both at most.  So a search
down the trie may spend a surplus of one and a deficit of one, and only the
words of the leaves that it reaches are compared letter by letter.

Two words one edit apart also agree in their first or in their last half.  Words
are therefore dealt into blocks by length and half, which many tasks search.  A
block that is still large is dealt again along the upper levels of its trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import cut

#: Levels of the trie; a letter's group is its code point modulo this number.
LETTER_GROUPS = 8
#: Words of a block that one task searches.
BLOCK_WORDS = 20_000
#: Pairs of trie nodes or letters compared that are held at once.
HELD = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for each run of Latin letters (up to U+00FF) of each text, with A-Z as a-z.

    Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), 0)
    return docs.select(id_col, F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, the occurrences of each word that is long and frequent enough."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_count(word: Column, group: int) -> Column:
    """How many letters of a word fall into a letter group."""
    return F.size(F.filter(F.split(word, ""), lambda c: (c != "") & (F.pmod(F.ascii(c), F.lit(LETTER_GROUPS)) == group)))


def half_blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks where its neighbours are: by the length of the shorter word, and by first or last half.

    ``home`` rows are found, ``probe`` rows search.
    """
    m = F.length("word")
    blocks = words.withColumn("length", F.explode(F.array(m - 1, m))).withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("length") / 2).cast("int")
    part = F.when(F.col("last"), F.right("word", half)).otherwise(F.left("word", half))
    key = F.xxhash64("length", "last", part)
    return blocks.select(key.alias("block"), "length", "last", "word", "n", F.lit(True).alias("home"), F.lit(True).alias("probe"))


def deal_large_blocks(blocks: DataFrame, limit: int) -> DataFrame:
    """Blocks of at most about ``limit`` words, as far as letter counts can tell their words apart.

    A word stays findable under its own count and searches under that count, one
    less and one more.
    """
    done = []
    for group in range(LETTER_GROUPS):
        sizes = blocks.groupBy("block").agg(F.count_if("home").alias("size")).where(F.col("size") > limit)
        large = cut(sizes.select("block"))
        if large.isEmpty():
            break
        done.append(blocks.join(large, "block", "left_anti"))
        count = group_count(F.col("word"), group)
        own = F.struct(count.alias("count"), F.col("home").alias("home"), F.lit(False).alias("probe"))
        sought = [F.struct((count + k).alias("count"), F.lit(False).alias("home"), F.lit(True).alias("probe")) for k in (-1, 0, 1)]
        rows = blocks.join(large, "block", "left_semi").withColumn(
            "to", F.explode(F.filter(F.array(own, *sought), lambda r: r["home"] | (r["probe"] & F.col("probe"))))
        )
        blocks = cut(rows.select(
            F.xxhash64("block", "to.count").alias("block"), "length", "last", "word", "n", "to.home", "to.probe"
        ))
    for part in done:
        blocks = blocks.unionByName(part)
    return blocks


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class CountTrie:
    """Frequency vectors of words, block by block, as sorted nodes: one level of blocks, then one for each letter group."""

    def __init__(self, block: np.ndarray, vectors: np.ndarray) -> None:
        self.words = np.lexsort([*vectors.T[::-1], block])
        columns = [block, *vectors.T]
        new = np.zeros(len(block), bool)
        new[:1] = True
        self.first, self.counts = [], []
        for column in columns:
            column = column[self.words]
            new[1:] |= column[1:] != column[:-1]
            self.first.append(np.flatnonzero(new))
            self.counts.append(column[self.first[-1]])
        self.first.append(np.arange(len(block)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child and number of children of each node; below the last level come the words."""
        bounds = np.append(self.first[level], len(self.words))
        low, high = (np.searchsorted(self.first[level + 1], bounds[nodes + k]) for k in (0, 1))
        return low, high - low

    def close_words(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words of the same block whose vectors differ by a surplus and a deficit of one at most.

        The search goes depth first, in pieces, so few node pairs are held at once.
        """
        roots = np.arange(len(self.first[0]))
        unspent = np.zeros(len(roots), bool)
        stack = [(0, roots, roots, unspent, unspent)]
        while stack:
            level, a, b, surplus, deficit = stack.pop()
            (a_first, a_size), (b_first, b_size) = self.children(level, a), self.children(level, b)
            pairs = np.cumsum(a_size * b_size)
            if pairs[-1] > HELD and len(a) > 1:
                half = min(max(int(np.searchsorted(pairs, pairs[-1] / 2)), 1), len(a) - 1)
                stack += [(level, *(x[part] for x in (a, b, surplus, deficit))) for part in (slice(half), slice(half, None))]
                continue
            pair = np.repeat(np.arange(len(a)), a_size)
            a = ranges(a_first, a_size)
            b = ranges(b_first[pair], b_size[pair])
            a, pair = (np.repeat(x, b_size[pair]) for x in (a, pair))
            if level == LETTER_GROUPS:
                yield self.words[a], self.words[b]
                continue
            counts = self.counts[level + 1]
            more = counts[a] - counts[b]
            good = (np.abs(more) <= 1) & ~((more > 0) & surplus[pair]) & ~((more < 0) & deficit[pair])
            if good.any():
                a, b, pair, more = a[good], b[good], pair[good], more[good]
                stack.append((level + 1, a, b, surplus[pair] | (more > 0), deficit[pair] | (more < 0)))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter or, where ``b`` has one column more, by an inserted one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    same_after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_before + same_after >= a.shape[1]


def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with neighbours in its block: their number and the most frequent one."""
    for rows in whole_blocks(batches):
        block = rows.column("block").to_numpy()
        words = rows.column("word")
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        cells = np.repeat(np.arange(len(sizes)) * LETTER_GROUPS, sizes) + letters % LETTER_GROUPS
        vectors = np.bincount(cells, minlength=len(sizes) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)
        length, n = rows.column("length").to_numpy(), rows.column("n").to_numpy()
        last, home, probe = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("last", "home", "probe"))
        found = []
        for a, b in CountTrie(block, vectors).close_words():
            # A pair belongs to the block of its shorter word's length.
            fits = (a != b) & probe[a] & home[b] & (np.minimum(sizes[a], sizes[b]) == length[a])
            a, b = a[fits], b[fits]
            swapped = sizes[a] > sizes[b]
            short, long = np.where(swapped, b, a), np.where(swapped, a, b)
            kind = length[a] * 2 + (sizes[long] - sizes[short])
            for k in np.unique(kind):
                same = np.flatnonzero(kind == k)
                width, wider = int(k) // 2, int(k) // 2 + int(k) % 2
                for part in np.array_split(same, len(same) * wider // HELD + 1):
                    x = letters[starts[short[part]][:, None] + np.arange(width)]
                    y = letters[starts[long[part]][:, None] + np.arange(wider)]
                    near = one_edit_apart(x, y)
                    # Words that share both halves meet twice and count where the first half is shared.
                    near &= ~last[a[part]] | (x[:, : width // 2] != y[:, : width // 2]).any(1)
                    found.append((a[part[near]], b[part[near]]))
        if not found:
            continue
        a, b = (np.concatenate(side) for side in zip(*found))
        rank = pc.rank(words, tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.lexsort([rank[b], -n[b], a])
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        counts = np.diff(np.append(first, len(a)))
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(a[first])), pa.array(counts), pa.array(n[b[first]]), words.take(pa.array(b[first]))],
            ["word", "n_near", "near_n", "near"],
        )


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by block, in batches that end between blocks."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block").to_numpy()
        new = np.flatnonzero(block[1:] != block[:-1]) + 1
        if waiting and waiting[-1].column("block")[-1].as_py() != block[0]:
            new = np.append(0, new)
        if len(new):
            yield pa.concat_batches([*waiting, batch.slice(0, int(new[-1]))])
            waiting = []
            batch = batch.slice(int(new[-1]))
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; each round doubles the steps."""
    roots = cut(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut(roots.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ))
    return roots.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Group each word under the usual spelling that it is a variant of.

    ``words`` has distinct words in ``word`` and their frequency in ``n``; other
    columns are ignored.  Two words are near if one inserted, deleted or replaced
    letter parts them.  A word's ``form`` is its near word of largest ``n`` (of
    equal ones the first in code-point order) if that is at least ``ratio`` times
    the word's own, else null; ``root`` is where the forms lead in the end.  Also
    returns ``n_near``, the number of near words, and ``form_n``.  Null and empty
    words are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = cut(words.select("word", F.col("n").cast("long").alias("n")).where("length(word) > 0"))
    blocks = deal_large_blocks(half_blocks(words), block_words)
    dealt = blocks.repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(search_blocks, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = cut(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    known = words.join(near, "word", "left")
    usual = -F.col("best.rank") >= ratio * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    roots = last_forms(known.where("form is not null"))
    known = known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return known.select("word", "form", "root", "n", "n_near", "form_n")
