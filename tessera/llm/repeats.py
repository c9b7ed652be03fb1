"""Removal of long byte strings that an earlier document already has.

Every 50-byte window of a text belongs to the run of windows around it that
share one anchor, the window's 16-byte string with the least hash.  Equal
windows have equal anchors, so runs meet by anchor:

1. Copies of whole texts are settled.  Anchors that only one document has are set
   aside; what lies around them is new.
2. The runs of shared anchors are cut out and brought together by anchor, sorted,
   so that a task holds one anchor's surroundings at a time.  Those of very
   frequent anchors, and of any whose surroundings outgrow a task's memory, are
   cut into single windows, which meet by a hash of the whole window instead.
3. A suffix array of each collection is built by prefix doubling: suffixes are
   sorted by their first eight bytes, then by about twice as many in every pass.
   Windows that are equal over their whole length lie side by side, and the
   smallest document id among them owns the string.

Copies inside one Arrow batch are settled there and then, so that only one of
them travels, however many documents hold a passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import mix, slices, utf8
from tessera.llm.lineage import cut
from tessera.sources.tables import read_table

ANCHOR = 16
#: A run of more windows, as in text that repeats itself, is cut.
RUN_WINDOWS = 64
NOTHING = 0xFF  # occurs in no UTF-8 text
COLLECTION_BYTES = 1 << 18
BUCKET_BYTES = 32 << 20
#: What a task holds of one anchor's surroundings at most.
GROUP_BYTES = 8 << 20
#: An anchor is frequent if this many texts have it among one in ``SAMPLE``, or more if that could be over ``MOST_FREQUENT`` anchors.
FREQUENT = 100
SAMPLE = 64
MOST_FREQUENT = 1 << 20
RUNS = "anchor long, id long, start long, stop long, content binary"


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All runs in order: text number, first byte in ``data``, number of windows and hash of the anchor."""
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
    data = np.ascontiguousarray(data)
    eight = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))  # the eight bytes from each place on
    least = eight[: len(data) - ANCHOR + 1]
    for at in range(8, ANCHOR, 8):
        at = min(at, ANCHOR - 8)
        least = mix(least * np.uint64(0x9E3779B97F4A7C15) ^ eight[at : len(data) - ANCHOR + 1 + at])
    span, reach = length - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    sizes = np.diff(offsets)
    valid = np.zeros(len(data) + 1, np.int8)
    long = sizes >= length
    valid[offsets[:-1][long]] = 1
    valid[offsets[1:][long] - length + 1] -= 1
    valid = np.cumsum(valid[:windows], dtype=np.int8) > 0
    first = valid.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first[offsets[:-1][long]] = True
    starts = np.flatnonzero(first)
    texts = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], windows), offsets[texts + 1] - length + 1)
    parts = -(-(ends - starts) // RUN_WINDOWS)
    if (parts > 1).any():
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        texts, ends = np.repeat(texts, parts), np.repeat(ends, parts)
        starts = np.repeat(starts, parts) + nth * RUN_WINDOWS
        ends = np.minimum(ends, starts + RUN_WINDOWS)
    return texts, starts, ends - starts, least[starts]


def groups(keys: np.ndarray) -> np.ndarray:
    """Starts of the stretches of equal keys in sorted ``keys``."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)


def several(order: np.ndarray, keys: np.ndarray, docs: np.ndarray, flags: np.ndarray | None = None) -> np.ndarray:
    """For each entry whether its key occurs in more than one document, or with a flag."""
    starts = groups(keys[order])
    if not len(starts):
        return np.zeros(0, bool)
    found = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
    if flags is not None:
        found |= np.maximum.reduceat(flags[order], starts) > 0
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(found, np.diff(np.append(starts, len(keys))))
    return out


def shared_runs(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """``id`` and ``runs``, the numbers of its runs whose anchor another document has too."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            text, _, _, anchors = find_runs(*utf8(batch.column("text")), length)
            docs = batch.column("id").to_numpy()[text]
            runs = np.arange(len(text)) - np.searchsorted(text, text)
            order = np.argsort(anchors, kind="stable")
            known = several(order, anchors, docs)
            # Of an anchor known to be shared, one entry tells the others; the rest need no answer.
            leads = np.zeros(len(text), bool)
            leads[order[groups(anchors[order])]] = True
            asks = ~known | leads
            places = np.where(asks, anchors % np.uint64(buckets), 0).astype(np.int64)
            rows = []
            order = np.flatnonzero(asks)[np.argsort(places[asks], kind="stable")]
            for part in np.split(order, groups(places[order])[1:]):
                if len(part):
                    hashes = (anchors[part] >> np.uint64(32)).astype(np.uint32)
                    rows.append((int(places[part[0]]), hashes.tobytes(), docs[part], runs[part], known[part]))
            if known.any():  # answered already; any bucket passes them on
                rows.append((int(anchors[0] % np.uint64(buckets)), b"", docs[known], runs[known], known[known]))
            bucket, hashes, *arrays = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket, pa.int64()),
                    pa.array(hashes, pa.binary()),
                    *(pa.array([a.astype(k).tobytes() for a in c], pa.binary()) for c, k in zip(arrays, ("i8", "i4", "u1"))),
                ],
                ["bucket", "hashes", "docs", "runs", "known"],
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            for bucket, hashes, *arrays in zip(*(column.to_pylist() for column in batch.columns)):
                docs, runs, known = (np.frombuffer(a, k) for a, k in zip(arrays, ("i8", "i4", "u1")))
                if hashes:
                    keys = np.frombuffer(hashes, np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
                    asked.append((keys, docs, runs, known))
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(runs)], ["id", "run"])
        if asked:
            keys, docs, runs, known = (np.concatenate(c) for c in zip(*asked))
            found = several(np.argsort(keys, kind="stable"), keys, docs, known) & (known == 0)
            yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(runs[found])], ["id", "run"])

    sent = texts.mapInArrow(send, "bucket long, hashes binary, docs binary, runs binary, known binary")
    found = sent.repartition("bucket").mapInArrow(answer, "id long, run int")
    return found.groupBy("id").agg(F.collect_list("run").alias("runs"))


def places_in_order(keys: np.ndarray) -> np.ndarray:
    """For each key the number of smaller distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]], dtype=np.uint32)
    return rank


def sort_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the strings: where in the joined strings each window starts, in sorted order.

    Suffixes are sorted by their first ``length`` bytes, and those with fewer are
    left out.  The second array tells whether each window differs from the last.
    """
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    rank = places_in_order(np.ndarray(len(data) - 7, ">u8", data, 0, (1,)).astype(np.uint64))
    known = 8
    while known < length:
        # What follows the bytes compared so far has a rank too; at the end both may overlap.
        step = min(known, length - known)
        rank = places_in_order(rank[:-step] << np.uint64(32) | rank[step:])
        known += step
    rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    places = np.flatnonzero(rest >= length)  # no other suffix is compared beyond the end of its string
    places = places[np.argsort(rank[places])]
    ordered = rank[places]
    return places, np.r_[True, ordered[1:] != ordered[:-1]]


def window_owners(strings: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, the smallest document id that has each of its windows."""
    places, first = sort_windows(strings, length)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    owner = docs[np.searchsorted(ends, places, "right")]
    starts = np.flatnonzero(first)
    least = np.zeros(int(ends[-1]), np.int64)
    least[places] = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(places))))
    return [least[end - size : end - length + 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def window_key(window: bytes) -> int:
    return int.from_bytes(blake2b(window, digest_size=8).digest(), "little", signed=True)


def frequent_anchors(texts: DataFrame, length: int, size: int) -> frozenset[int]:
    """Anchors of very many texts, judged by a sample; which ones are found has no influence on what is a repeat.

    A text of n bytes has fewer than n anchors, so the sample's bytes limit how
    many anchors reach a given count, and ``size``, the bytes of all texts, tells
    which count keeps them below ``MOST_FREQUENT``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            text, _, _, anchors = find_runs(*utf8(batch.column("text")), length)
            order = np.lexsort((text, anchors))
            text, anchors = text[order], anchors[order]
            once = np.r_[True, (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])][: len(text)]
            found, counts = np.unique(anchors[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["anchor", "texts"])

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(run, "anchor long, texts long").groupBy("anchor").agg(F.sum("texts").alias("texts"))
    least = max(FREQUENT, size // SAMPLE // MOST_FREQUENT)
    return frozenset(row.anchor for row in counts.where(F.col("texts") >= least).collect())


def run_batch(rows: list[tuple[int, int, int, int | None, bytes | None]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "id", "start", "stop", "content"])


def cut_runs(members: DataFrame, length: int, frequent: frozenset[int]) -> DataFrame:
    """The bytes of each shared run (``anchor``, ``id``, ``start``, ``content``), or ``stop`` where it is known to be a repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets = utf8(batch.column("text"))
            text, starts, windows, anchors = find_runs(data, offsets, length)
            first = np.searchsorted(text, np.arange(len(batch)))
            lists = batch.column("runs")
            wanted = np.repeat(first, lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()
            ids = batch.column("id").to_numpy()[text[wanted]]
            wanted = wanted[np.argsort(ids, kind="stable")]
            raw, seen, rows = data.tobytes(), {}, []
            columns = (anchors.view(np.int64), batch.column("id").to_numpy()[text], starts - offsets[text], starts, windows)
            for anchor, doc, start, at, count in zip(*(c[wanted].tolist() for c in columns)):
                content = raw[at : at + count + length - 1]
                if seen.setdefault(content, doc) != doc:
                    rows.append((doc, doc, start, start + len(content), None))
                elif anchor not in frequent:
                    rows.append((anchor, doc, start, None, content))
                else:
                    for k in range(count):
                        window = content[k : k + length]
                        if seen.setdefault(window, doc) == doc:
                            rows.append((window_key(window), doc, start + k, None, window))
                        else:
                            rows.append((doc, doc, start + k, start + k + length, None))
            yield run_batch(rows)

    return members.mapInArrow(run, RUNS)


def settle_runs(runs: DataFrame, length: int) -> DataFrame:
    """``id``, ``start`` and ``stop`` of stretches whose windows all occur in documents with smaller ids."""

    def stretches(collection: list[tuple[bytes, int, list[int]]]) -> Iterator[tuple[int, int, int, int, None]]:
        docs = np.array([doc for _, doc, _ in collection], np.int64)
        owners = window_owners([content for content, _, _ in collection], docs, length)
        for (_, doc, starts), owner in zip(collection, owners):
            taken = owner < doc
            if taken.any():
                edges = np.flatnonzero(np.diff(np.r_[False, taken, False])).tolist()
                for start in starts:
                    yield from ((doc, doc, start + a, start + b - 1 + length, None) for a, b in zip(edges[::2], edges[1::2]))

    def windows(contents: dict[bytes, tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, None, bytes]]:
        for content, (doc, starts) in contents.items():
            for k in range(len(content) - length + 1):
                window = content[k : k + length]
                key = window_key(window)
                yield from ((key, doc, start + k, None, window) for start in starts)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settled stretches, and the windows of anchors with too much around them."""
        collection, waiting = [], 0
        anchor, contents, held, crowded = None, {}, 0, False
        for batch in batches:
            known = batch.column("content").is_null()
            yield batch.filter(known)
            batch, rows = batch.filter(pc.invert(known)), []
            for key, doc, start, content in zip(*(batch.column(n).to_pylist() for n in ("anchor", "id", "start", "content"))):
                if key != anchor:
                    if crowded:
                        rows += windows(contents)
                    elif len(contents) > 1:
                        collection += [(c, first, starts) for c, (first, starts) in contents.items()]
                        waiting += held
                        if waiting > COLLECTION_BYTES:
                            rows += stretches(collection)
                            collection, waiting = [], 0
                    anchor, contents, held, crowded = key, {}, 0, False
                if content not in contents:
                    if held > GROUP_BYTES:
                        yield run_batch(list(windows(contents)))
                        contents, held, crowded = {}, 0, True
                    contents[content] = doc, [start]
                    held += len(content)
                    continue
                first, starts = contents[content]
                if doc < first:  # all that were first until now are repeats
                    rows += [(first, first, s, s + len(content), None) for s in starts]
                    contents[content] = doc, [start]
                elif doc == first:
                    starts.append(start)
                else:
                    rows.append((doc, doc, start, start + len(content), None))
            yield run_batch(rows)
        if crowded:
            yield run_batch(list(windows(contents)))
        elif len(contents) > 1:
            collection += [(c, first, starts) for c, (first, starts) in contents.items()]
        if collection:
            yield run_batch(list(stretches(collection)))

    def settled(rows: DataFrame) -> DataFrame:
        return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, RUNS)

    # Equal windows are alone with their hash, so nothing is left over the second time.
    return settled(settled(runs)).select("id", "start", "stop")


def keep_rest(texts: DataFrame, whole_characters: bool) -> DataFrame:
    """``id``, ``n_bytes``, ``removed`` (merged stretches) and ``kept``, the remaining bytes; ``carried`` is passed along."""
    passed = [field for field in texts.schema.fields if field.name in ("id", "carried")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, merged = (text or "").encode(), []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([start, stop])
                if whole_characters:  # a character that is only partly covered stays
                    for span in merged:
                        while span[0] < len(data) and data[span[0]] & 0xC0 == 0x80:
                            span[0] += 1
                        while span[1] < len(data) and data[span[1]] & 0xC0 == 0x80:
                            span[1] -= 1
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), [{"start": a, "stop": b} for a, b in merged], kept))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                [*names, "n_bytes", "removed", "kept"],
            )

    kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary())
    names = [field.name for field in passed]
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in passed)
    return texts.mapInArrow(keep, f"{schema}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns ``id_col``, ``n_bytes``, ``removed`` (the maximal removed stretches,
    as byte offsets in the UTF-8 text) and ``kept`` (the remaining bytes, joined).
    Strings never run from one document into the next and are judged on the
    input, not on what is left of it.  With ``whole_characters`` a character is
    removed as a whole or not at all, so ``kept`` is UTF-8 again.  Null counts as
    empty.  Ids are integers that occur once; rows without one are left out.  The
    columns that ``carry`` names come along in the struct ``carried``, which saves
    joining them to the remaining texts.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    keys = cut(texts.select("id", F.octet_length("text").cast("long").alias("stop"), F.sha2("text", 256).alias("key")))
    size = keys.agg(F.sum("stop")).first()[0] or 0
    # A text that an earlier document has as a whole is settled, and has nothing that others lack.
    firsts = keys.where(F.col("stop") >= length).groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = keys.join(firsts.where("copies > 1"), "key").where("id > first").select("id", F.lit(0).cast("long").alias("start"), "stop")
    if carry:
        carried = F.struct(*(F.col(name) for name in carry)).alias("carried")
        placed = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), carried)
        placed = placed.where("id is not null")
    else:
        placed = texts
    # All that follows reads this one shuffle, and so takes all of its columns: with fewer it would be a second one.
    placed = placed.repartition("id")
    # An anti-join would move in front of that shuffle and make it a second one too.
    distinct = placed.join(copies.select("id", F.lit(True).alias("copy")), "id", "left").where("copy is null").drop("copy")
    members = distinct.join(shared_runs(distinct, length, size // BUCKET_BYTES + 8), "id")
    spans = settle_runs(cut_runs(members, length, frequent_anchors(texts, length, size)), length).union(copies)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return keep_rest(placed.join(spans, "id", "left"), whole_characters).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones, as counts and a digest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
