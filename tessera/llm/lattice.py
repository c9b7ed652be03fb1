"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected onto eight random directions several times, and each
projection is decoded to the nearest point of the E8 lattice.  A cell is named by
the points of two such projections, so unrelated vectors hardly ever share one.
E8 is two shifted copies of one simpler lattice, and the nearest point of the
other copy is a neighbour.  Besides its own cell a vector visits the two that have
such a neighbour in one place.  Vectors that meet in a cell are compared by their
exact cosine.

Of pairs with a cosine of exactly 0.98, over 99 % meet, for vectors of 16, 64 and
768 numbers alike; of unrelated pairs, under one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import mix
from tessera.llm.components import connected_components
from tessera.llm.lineage import cut
from tessera.sources.tables import read_table

TABLES = 8
#: Spread of a projected vector's coordinates, in steps of the lattice.
SCALE = 0.6
VISITS = 3
BLOCK_VECTORS = 2000


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    points = np.rint(x)
    off = x - points
    odd = np.flatnonzero(points.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    points[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return points


def decode_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, and the nearest one of the other copy; coordinates are doubled."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return np.where(first, 2 * whole, 2 * half).astype(np.int64), np.where(first, 2 * half, 2 * whole).astype(np.int64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(vectors: np.ndarray, tables: int) -> np.ndarray:
    """The numbers of the cells that each vector visits, shape (vectors, tables, VISITS)."""
    size, unit = vectors.shape[1], unit_rows(vectors)
    random = np.random.default_rng(size)
    found = np.empty((len(vectors), tables, VISITS), np.uint64)
    for table in range(tables):
        points = []
        for _ in range(2):
            directions = random.standard_normal((size, 8))
            # However long the vectors are, their coordinates spread alike.
            directions = np.linalg.qr(directions)[0] * np.sqrt(size) if size > 8 else directions
            points.append(decode_e8(unit @ directions * SCALE))
        for visit, chosen in enumerate(((0, 0), (1, 0), (0, 1))):
            number = mix(np.full(len(vectors), table + 1, np.uint64))
            for column in np.hstack([points[k][one] for k, one in enumerate(chosen)]).T:
                number = mix(number + column.astype(np.uint64))
            found[:, table, visit] = number
    return found


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def place_vectors(vectors: DataFrame, tables: int) -> DataFrame:
    """Add ``cells``, the numbers of the cells that each vector visits, table by table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = cells(matrix(part.column("vector")), tables).reshape(len(part), -1).view(np.int64)
                yield part.append_column("cells", pa.array(list(found), pa.list_(pa.int64())))

    return vectors.mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))]))


def first_meeting(a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` has the least number of those that each pair of rows shares; they meet in every one."""
    shared = (a.reshape(len(a), -1, 1, VISITS) == b.reshape(len(b), -1, VISITS, 1)).any(2).reshape(len(a), -1)
    return np.where(shared, a, np.iinfo(np.int64).max).min(1) == cell


def compare_cell(cell: int, unit: np.ndarray, places: np.ndarray, left: np.ndarray, right: np.ndarray, least: float):
    """Pairs of a cell's rows with a cosine of ``least`` or more that meet here first; all pairs if both sides are one."""
    a, b = np.nonzero(unit[left] @ unit[right].T >= least)
    a, b = left[a], right[b]
    if left is right:
        a, b = a[a < b], b[a < b]
    here = first_meeting(places[a], places[b], cell) if len(a) else np.zeros(0, bool)
    return a[here], b[here]


def join_cells(placed: DataFrame, least: float) -> DataFrame:
    """``id``, ``links`` (copies of linked vectors) and ``leader`` (a connected id), in parts to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            keys = np.stack([table.column(c).to_numpy() for c in ("group", "cell", "low", "high")], 1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else np.zeros(1, np.int64)
            yield from blocks(table, keys, starts.tolist())
            rest = table.slice(int(starts[-1]))
        if rest is not None and len(rest):
            keys = np.stack([rest.column(c).to_numpy() for c in ("group", "cell", "low", "high")], 1)
            yield from blocks(rest, keys, [0, len(rest)])

    def blocks(table: pa.Table, keys: np.ndarray, starts: list[int]) -> Iterator[pa.RecordBatch]:
        ids, counts, leaders = [], [], []
        for start, stop in zip(starts, starts[1:]):
            part = table.slice(start, stop - start).combine_chunks()
            if len(part) < 2:
                continue
            unit = unit_rows(matrix(part.column("vector").combine_chunks()))
            places = np.stack(part.column("cells").to_pylist())
            _, cell, low, high = keys[start].tolist()
            block = part.column("block").to_numpy()
            left = np.flatnonzero(block == low)
            a, b = compare_cell(cell, unit, places, left, left if low == high else np.flatnonzero(block == high), least)
            if len(a):
                copies, own = part.column("copies").to_numpy(), part.column("id").to_numpy()
                links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
                leader = own.copy()
                while True:  # the least id spreads over the links
                    before = leader.copy()
                    np.minimum.at(leader, a, leader[b])
                    np.minimum.at(leader, b, leader[a])
                    if (leader == before).all():
                        break
                hit = links > 0
                ids.append(own[hit])
                counts.append(links[hit].astype(np.int64))
                leaders.append(leader[hit])
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in (ids, counts, leaders)], ["id", "links", "leader"]
            )

    keys = ["group", "cell", "low", "high"]
    placed = placed.select(*keys, "block", "id", "copies", "vector", "cells")
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id long, links long, leader long")


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least: float = 0.98,
    tables: int = TABLES,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, itself included) and ``kept``
    (the vector has that id).  Cosines are computed in double precision, so no
    pair below the bound links.  Vectors without a label, null or zero vectors
    and those with null or non-finite components link with nothing; neither do
    vectors of different lengths.  Equal vectors are compared once.  Cells with
    many vectors are cut into blocks, and each pair of blocks is a group of its own.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumns({k: F.xxhash64("label", "vector", F.lit(k)) for k in ("key_a", "key_b")})
    keys = ["key_a", "key_b"]
    classes = rows.where("usable").groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = rows.where("usable").join(classes, keys).where("id = first").dropDuplicates(["id"])
    firsts = firsts.select("id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("group"))
    placed = cut(place_vectors(firsts, tables))
    visits = placed.withColumn("cell", F.explode("cells"))
    crowds = visits.groupBy("group", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"), F.count("*").alias("n"))
    visits = visits.join(crowds.where("n > 1").drop("n"), ["group", "cell"])
    visits = visits.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    visits = visits.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    visits = visits.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    parts = cut(join_cells(visits, least))
    links = parts.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    groups = connected_components(parts.select("id", "leader"), "id", "leader").withColumnRenamed("id", "first")
    classes = classes.join(links, "first", "left").join(groups, "first", "left")
    classes = classes.select(
        *keys,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
        F.lit(True).alias("usable"),
    )
    found = rows.select("id", *keys, "usable").join(classes, [*keys, "usable"], "left")
    found = found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return found.withColumn("kept", F.col(id_col) == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of one label."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
