"""Text columns of Arrow batches as numpy arrays, and 64-bit hashes of their words.

Hashing works on the UTF-8 bytes of a whole batch at once, in blocks that end
between words, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
#: An odd multiplier has an inverse modulo 2**64, so a span hash can be moved to position 0.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD_BREAKS = b" \t\n\x0b\x0c\r"


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and each text's start (plus the end); null counts as empty."""
    column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    offsets = utf8(batch.column(text_col))[1]
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as the longest block so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            powers = []
            for base in (BASE, INVERSE):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                powers.append(np.cumprod(steps))
            self.up, self.down = powers
        return self.up[:n], self.down[:n]


POWERS = Powers()
IS_WORD = np.ones(256, bool)
IS_WORD[list(WORD_BREAKS)] = False
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (plus the end).

    Words are maximal runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IS_WORD[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]  # a word never runs on into the next text
    starts = np.flatnonzero(first)
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside[:-1] & ~inside[1:]
    cut = heads[1:]
    after[cut] = inside[cut - 1]
    ends = np.flatnonzero(after)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = max(int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")), at + 1)
        up, down = POWERS.upto(int(ends[stop - 1] - begin))
        sums = np.zeros(len(up) + 1, np.uint64)
        np.cumsum(LOWER[data[begin : ends[stop - 1]]] * up, out=sums[1:])
        low, high = starts[at:stop] - begin, ends[at:stop] - begin
        hashes[at:stop] = (sums[high] - sums[low]) * down[low]
        at = stop
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; without
    words (null, empty or only white space) the set is empty.
    """
    hashes, firsts = word_hashes(*utf8(column))
    whole = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        whole = mix(whole + hashes[k : k + len(whole)])
    sets = []
    for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if high - low >= words:
            sets.append(np.unique(whole[low : high - words + 1]))
        elif high > low:
            short = np.full(1, high - low, np.uint64)
            for h in hashes[low:high]:
                short = mix(short + h)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
