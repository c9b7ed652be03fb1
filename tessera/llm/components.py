"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import cut


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every integer id that a link joins to another.

    Each round merges every node into the neighbour whose hash is least and
    keeps the links between what remains, so even long chains shrink by a
    constant factor.  Self-links and nulls are ignored.

    All joins are merge joins.  Broadcasts of each round's nodes would pass
    through the driver, whose memory then limits the size of the graph.
    """
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a != b")
    # The hash of a 64-bit integer is one to one, so it can stand for the node.
    links = cut(links.select("a", F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"), "b"))
    nodes = links.select(F.col("a").alias("id"), F.col("u").alias("node"))
    labels = nodes.union(links.select("b", "v")).distinct().withColumn("label", F.col("node")).drop("node")
    rest = links.select("u", "v").distinct()
    while not rest.isEmpty():
        ends = rest.union(rest.select("v", "u"))
        into = ends.groupBy("u").agg(F.min("v").alias("least"))
        into = cut(into.select(F.col("u").alias("node"), F.least("u", "least").alias("into")))
        labels = labels.join(into.hint("merge"), F.col("label") == F.col("node"), "left")
        labels = cut(labels.select("id", F.coalesce("into", "label").alias("label")))
        rest = rest.join(into.hint("merge"), F.col("u") == F.col("node")).select(F.col("into").alias("u"), "v")
        rest = rest.join(into.hint("merge"), F.col("v") == F.col("node")).select("u", F.col("into").alias("v"))
        rest = cut(rest.where("u != v").distinct())
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest.hint("merge"), "label").select("id", "component")
