"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed by source, language and topic.  The table of these
cells is scaled to each dimension's target shares in turn until all hold, and
documents are then drawn with probabilities in proportion to their cell's
factor.  Everything is DataFrame work; only the table of cells is iterated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.lineage import cut
from tessera.operators.sizing import broadcast_if_small
from tessera.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")

# Cells that one task scales faster than a shuffle would spread them.
SMALL_TABLE = 100_000


def gathered(cells: DataFrame) -> DataFrame:
    """Store the cells; a small table goes to one partition, where windows and joins need no shuffle."""
    cells = cut(cells)
    return cells.coalesce(1) if cells.count() <= SMALL_TABLE else cells


def stated_shares(cells: DataFrame, dim: str, shares: dict[str | None, float]) -> DataFrame:
    """Add ``target_<dim>`` from given shares, scaled to sum to 1 over the values that have tokens; others get 0."""
    held = {r[0] for r in cells.where("tokens > 0").select(dim).distinct().collect()} if shares else set()
    total = sum(share for value, share in shares.items() if value in held) or 1.0
    target = F.lit(0.0)
    for value, share in shares.items():
        target = F.when(F.col(dim).eqNullSafe(F.lit(value)), share / total).otherwise(target)
    return cells.withColumn(f"target_{dim}", target)


def tempered_shares(cells: DataFrame, dims: tuple[str, ...], exponent: float) -> DataFrame:
    """Add ``target_<dim>`` for each dimension: its values' token shares to the power of ``exponent``, summing to 1."""
    for dim in dims:
        totals = cells.groupBy(dim).agg(F.sum("tokens").alias("total")).withColumn("power", F.pow("total", F.lit(exponent)))
        totals = totals.where("total > 0")
        powers = totals.agg(F.sum("power")).first()[0] or 1.0
        totals = totals.select(F.col(dim).alias("value"), (F.col("power") / powers).alias(f"target_{dim}"))
        cells = cells.join(totals, cells[dim].eqNullSafe(totals["value"]), "left").drop("value")
    return cells


def rake(cells: DataFrame, dims: tuple[str, ...], max_rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Scale ``tokens`` to the shares in ``target_<dim>``; adds ``weight``, each cell's share of the mixture.

    Where ``cells`` has a column ``most``, no weight exceeds it, and the other
    cells make up for those that reach it.  Stops when the shares of the first
    dimension, scaled longest ago, are off by no more than ``tolerance`` in all,
    or after ``max_rounds`` when the targets can't all be met.  Cells without
    tokens have weight 0.
    """
    most = F.col("most") if "most" in cells.columns else F.lit(float("inf"))
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_rounds):
        for dim in dims:
            held = F.sum("weight").over(Window.partitionBy(dim))
            cells = cells.withColumn("weight", F.when(F.col("weight") > 0, F.least(F.col("weight") * F.col(f"target_{dim}") / held, most)).otherwise(0.0))
        cells = gathered(cells)
        sums = cells.where("weight > 0").groupBy(dims[0]).agg(F.sum("weight").alias("is"), F.first(f"target_{dims[0]}").alias("aim"))
        off = sums.agg(F.sum(F.abs(F.col("is") - F.col("aim")))).first()[0]
        if off is None or off <= tolerance:
            break
    return cells


def mix_documents(
    docs: DataFrame,
    tokens: Column,
    dims: tuple[str, ...] = DIMENSIONS,
    id_col: str = "doc_id",
    exponent: float = 0.9,
    scarce: float = 0.05,
    targets: dict[str, dict[str | None, float]] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Add ``n_tokens``, ``probability`` and ``sampled`` to the documents, so that the sampled ones meet the targets.

    ``targets`` states shares by dimension and value.  Other dimensions aim at
    the token shares of their values to the power of ``exponent``, which lifts
    small values and damps a dominant one.  No document is repeated.  The mixture
    is made so large that the scarcest cells, holding up to ``scarce`` of all
    tokens, would need repeating; they are taken whole, and the weights are
    fitted again so that other cells with the same values fill the gap.  A null is a
    value of its own.  Documents without tokens weigh nothing and are kept.
    Rows with one id are drawn alike.  Columns of these names are replaced.
    """
    docs = docs.withColumn("n_tokens", F.coalesce(tokens, F.lit(0)).cast("long"))
    cells = docs.groupBy(*dims).agg(F.sum("n_tokens").alias("tokens"))
    cells = gathered(cells)
    for dim in dims:
        stated = (targets or {}).get(dim)
        cells = stated_shares(cells, dim, stated) if stated else tempered_shares(cells, (dim,), exponent)
    cells = rake(cells, dims).where("tokens > 0")
    full = cells.agg(F.expr(f"percentile(weight / tokens, {1 - scarce}, tokens)")).first()[0] or 1.0
    cells = rake(cells.drop("weight").withColumn("most", F.col("tokens") * F.lit(full)), dims)
    chances = cells.select(*(F.col(dim).alias(f"_cell_{dim}") for dim in dims), F.least(F.lit(1.0), F.col("weight") / F.col("most")).alias("_chance"))
    same = [docs[dim].eqNullSafe(chances[f"_cell_{dim}"]) for dim in dims]
    docs = docs.join(broadcast_if_small(chances), same, "left").drop(*(f"_cell_{dim}" for dim in dims))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    probability = F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.coalesce("_chance", F.lit(1.0)))
    return docs.withColumn("probability", probability).withColumn("sampled", draw < F.col("probability")).drop("_chance")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def text_topic(text: Column) -> Column:
    """What a text is mostly about, by its form: tables, contact data, licence terms, code or prose."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(F.contains(F.lower(text), F.lit("licen")), "licence")
        .when(F.contains(text, F.lit("{")) | F.contains(text, F.lit("();")), "code")
        .otherwise("prose")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its cell, its probability in the mixture and whether it was drawn."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_documents(docs.withColumn("topic", text_topic(F.col("text"))), count_words(F.col("text")))
    return mixed.select("doc_id", *DIMENSIONS, "n_tokens", "probability", "sampled")
