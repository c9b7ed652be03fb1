"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings modulo the
prime 2**31 - 1.  The hash of any span is the difference of two entries, so two
spans compare in one step, and the longest stretch that two texts have in
common from given places on is found by binary search.  A fingerprint joins a
hash of the whole text with the least span hashes of a fixed number of bins,
whose agreement estimates how many spans two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.arrow_text import mix, slices

PRIME = (1 << 31) - 1
BASES = (1_315_423_911, 1_709_483_219)
BLOCK_CHARS = 1 << 17


def reduce(x: np.ndarray) -> np.ndarray:
    """Values under 2**62 modulo PRIME."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


class Powers:
    """Powers of each base and of its inverse modulo PRIME, computed once per worker and extended as needed."""

    def __init__(self) -> None:
        self.tables = {base: np.ones(1, np.int64) for base in (*BASES, *(pow(b, -1, PRIME) for b in BASES))}

    def upto(self, base: int, n: int) -> np.ndarray:
        table = self.tables[base]
        while len(table) < n:
            table = np.concatenate([table, reduce(table * pow(base, len(table), PRIME))])
        self.tables[base] = table
        return table[:n]


POWERS = Powers()


def prefix_hashes(chars: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Entry i is the sum of chars[j] * base**j over all j < i, modulo PRIME; entry 0 is 0."""
    sums = np.zeros(len(chars) + 1, np.int64)
    for at in range(0, len(chars), BLOCK_CHARS):  # a block's sum stays under 2**48
        block = chars[at : at + BLOCK_CHARS].astype(np.int64) + 1
        terms = reduce(block * POWERS.upto(base, at + len(block))[at:])
        sums[at + 1 : at + 1 + len(block)] = reduce(np.cumsum(terms) + sums[at])
    return sums


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


class Prefixes:
    """A text's prefix arrays under both bases, for comparing its spans with those of other texts."""

    def __init__(self, text: str | None) -> None:
        chars = code_points(text)
        self.n = len(chars)
        self.sums = [prefix_hashes(chars, base) for base in BASES]

    def span(self, start: int, length: int, to: int) -> tuple[int, ...]:
        """Hashes of a span as if it began at ``to``, which is no earlier than its start."""
        return tuple(
            int(s[start + length] - s[start]) % PRIME * pow(base, to - start, PRIME) % PRIME
            for s, base in zip(self.sums, BASES)
        )

    def same(self, start: int, other: Prefixes, other_start: int, length: int) -> bool:
        to = max(start, other_start)
        return self.span(start, length, to) == other.span(other_start, length, to)

    def common_extension(self, start: int, other: Prefixes, other_start: int) -> int:
        """The greatest length for which the spans from both starts on are equal."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(prefixes: Prefixes, span: int, bins: int) -> bytes:
    """Length and hashes of the whole text, then sixteen bits for the least span hash of each bin."""
    whole = [int(s[-1]) for s in prefixes.sums]
    out = b"".join((prefixes.n.to_bytes(8, "big"), *(w.to_bytes(4, "big") for w in whole)))
    least = np.full(bins, 2**64 - 1, np.uint64)
    length = min(span, prefixes.n)
    sums, back = prefixes.sums[0], pow(BASES[0], -1, PRIME)
    for at in range(0, prefixes.n - length + 1 if length else 0, BLOCK_CHARS):
        stop = min(at + BLOCK_CHARS, prefixes.n - length + 1)
        inside = sums[at + length : stop + length] - sums[at:stop]
        inside = np.where(inside < 0, inside + PRIME, inside)
        hashes = mix(reduce(inside * POWERS.upto(back, stop)[at:]).astype(np.uint64))
        np.minimum.at(least, (hashes % np.uint64(bins)).astype(np.int64), hashes)
    # 0 marks a bin without spans.
    kept = np.where(least == 2**64 - 1, 0, (least >> np.uint64(8)) % np.uint64(65535) + np.uint64(1))
    return out + kept.astype(">u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The share of bins on which two fingerprints agree, among those that either uses; 1 only for equal ones."""
    if one == other:
        return 1.0
    a, b = np.frombuffer(one[16:], ">u2"), np.frombuffer(other[16:], ">u2")
    used = np.count_nonzero(a | b)
    return min(np.count_nonzero((a == b) & (a > 0)) / used, 0.999) if used else 0.0


def compare_fingerprints(
    rows: DataFrame, text_cols: list[str], pairs: list[tuple[str, str]], id_col: str = "doc_id", span: int = 16, bins: int = 64
) -> DataFrame:
    """Fingerprint several texts of each row and compare them.

    Returns ``id_col``, ``<col>_fingerprint`` (hexadecimal) for every text
    column, and for each pair of them ``<a>_<b>_likeness`` (0 to 1) and
    ``<a>_<b>_prefix``, the number of code points with which both begin.  Null
    counts as empty; texts shorter than ``span`` code points are one span.
    Equal texts have equal fingerprints and likeness 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, tuple[Prefixes, bytes]] = {}
        for batch in (part for whole in batches for part in slices(whole, text_cols[0])):
            columns = [batch.column(c).to_pylist() for c in text_cols]
            prints, found = [[] for _ in text_cols], [[] for _ in range(2 * len(pairs))]
            for texts in zip(*columns):
                seen = {}
                for text in (t or "" for t in texts):
                    if text not in seen:
                        # In ordered rows one row's second text is often the next row's first.
                        seen[text] = last.get(text) or (p := Prefixes(text), fingerprint(p, span, bins))
                last = seen
                of = {c: seen[t or ""] for c, t in zip(text_cols, texts)}
                for column, c in zip(prints, text_cols):
                    column.append(of[c][1].hex())
                for k, (a, b) in enumerate(pairs):
                    found[2 * k].append(likeness(of[a][1], of[b][1]))
                    found[2 * k + 1].append(of[a][0].common_extension(0, of[b][0], 0))
            arrays = [pa.array(c, pa.string()) for c in prints]
            arrays += [pa.array(c, (pa.float64(), pa.int64())[k % 2]) for k, c in enumerate(found)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *arrays], names)

    names = [id_col, *(f"{c}_fingerprint" for c in text_cols)]
    names += [f"{a}_{b}_{what}" for a, b in pairs for what in ("likeness", "prefix")]
    kinds = [rows.schema[id_col].dataType.simpleString(), *["string"] * len(text_cols), *["double", "long"] * len(pairs)]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    return rows.select(id_col, *text_cols).mapInArrow(run, schema)
