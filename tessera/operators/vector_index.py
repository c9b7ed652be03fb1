"""A stored index of vectors by cluster, of which a lookup reads only the clusters nearest to its queries.

Layout under the index folder:

* ``centres/`` - one row per cluster: ``cluster, centre, members, probes``.
* ``members/cluster=<c>/`` - the ``key, vector, norm`` of each cluster.

How many clusters a query needs depends on how sharply the vectors cluster, not
on how many there are.  So the build looks up a sample of members exactly,
notes in which of their nearest clusters the true neighbours lie, and stores the
smallest number of clusters (``probes``) that gives the wanted recall.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_interval
from tessera.operators.neighbours import BLOCK_ROWS, cosine_top_k, score_groups, unit_rows

#: Clusters are folders, so their number is bounded; the driver holds one centre for each.
MAX_CLUSTERS = 1000
#: About so many vectors are used to place the centres; all are indexed.
FIT_ROWS = 200_000
#: About so many members are looked up exactly to choose the number of clusters to read.
RECALL_ROWS = 200


def _drawn(rows: DataFrame, n: int, of: int, seed: int) -> DataFrame:
    return rows.where(unit_interval(seed, "key") < n / max(of, 1))


def build_vector_index(vectors: DataFrame, folder: str, key: str = "word", vec: str = "vector",
                       clusters: int | None = None, recall: float = 0.95, k: int = 10, seed: int = 7) -> str:
    """Writes the index of all non-zero vectors to ``folder``, which must be new, and returns it.

    ``clusters`` defaults to the square root of the number of vectors.
    ``recall`` is the wanted part of the ``k`` true neighbours, on average.
    """
    spark = vectors.sparkSession
    rows = unit_rows(vectors, key, vec)
    n = rows.count()
    if not n:
        spark.createDataFrame([], "cluster int, centre array<double>, members long, probes int").write.parquet(f"{folder}/centres")
        return folder
    clusters = min(clusters or round(math.sqrt(n)), MAX_CLUSTERS, n)
    features = rows.withColumn("features", array_to_vector("vector"))
    fitted = KMeans(k=max(clusters, 2), seed=seed, maxIter=30, distanceMeasure="cosine").fit(_drawn(features, FIT_ROWS, n, seed))
    placed = fitted.transform(features).select("key", "vector", "norm", F.col("prediction").alias("cluster"))
    placed.repartition("cluster").write.partitionBy("cluster").parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(fitted.clusterCenters())], "cluster int, centre array<double>")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members"))
    centres = centres.join(F.broadcast(sizes), "cluster")
    centres.withColumn("probes", F.lit(_probes_for(members, centres, recall, k, n, seed))).coalesce(1).write.parquet(f"{folder}/centres")
    return folder


def nearest_clusters(queries: DataFrame, centres: DataFrame, probes: int) -> DataFrame:
    """``query, place, cluster``: the clusters whose centres are nearest to each query."""
    named = centres.select(F.col("cluster").cast("string").alias("key"), F.col("centre").alias("vector"))
    near = cosine_top_k(queries, named, probes, query_key="key", cand_key="key", exclude_same=False)
    return near.select("query", F.col("rank").alias("place"), F.col("word").cast("int").alias("cluster"))


def _probes_for(members: DataFrame, centres: DataFrame, recall: float, k: int, n: int, seed: int) -> int:
    sample = _drawn(members, RECALL_ROWS, n, seed + 1)
    true = cosine_top_k(sample, members, k, query_key="key", cand_key="key").select("query", F.col("word").alias("key"))
    held = true.join(members.select("key", "cluster"), "key")
    places = held.join(nearest_clusters(sample, centres, MAX_CLUSTERS), ["query", "cluster"])
    needed = places.groupBy("place").agg(F.count("*").alias("n")).orderBy("place").collect()
    total, found = sum(r["n"] for r in needed), 0
    for r in needed:
        found += r["n"]
        if found >= recall * total:
            return r["place"]
    return centres.count()


def search_vector_index(spark: SparkSession, folder: str, queries: DataFrame, k: int, query_key: str = "word",
                        vec: str = "vector", probes: int | None = None) -> DataFrame:
    """``query, rank, word, similarity``: near neighbours of each query among the members of its nearest clusters.

    Similarities are exact.  Only the folders of clusters that some query needs
    are read.  ``probes`` overrides the stored number of clusters per query.
    """
    centres = spark.read.parquet(f"{folder}/centres")
    stored = centres.first()
    if stored is None:
        return spark.createDataFrame([], "query string, rank int, word string, similarity double")
    q = unit_rows(queries, query_key, vec)
    routes = nearest_clusters(q, centres, probes or stored["probes"])
    wanted = [r["cluster"] for r in routes.select("cluster").distinct().collect()]  # at most one row per cluster
    members = spark.read.parquet(f"{folder}/members").where(F.col("cluster").isin(wanted))
    # A large cluster is scored in several blocks, each of which its queries visit.
    blocks = F.ceil(F.col("members") / F.lit(BLOCK_ROWS)).cast("int")
    sizes = F.broadcast(centres.select("cluster", blocks.alias("_blocks")))
    asked = routes.join(q, routes["query"] == q["key"]).join(sizes, "cluster").select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"), F.lit(0).alias("_role"), "key", "vector", "norm")
    held = members.join(sizes, "cluster").select(
        "cluster", F.pmod(F.xxhash64("key"), F.col("_blocks")).cast("int").alias("_block"), F.lit(1).alias("_role"), "key", "vector", "norm")
    scored = score_groups(asked.unionByName(held), ["cluster", "_block"], k)
    best = Window.partitionBy("query").orderBy(F.col("similarity").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "word", "similarity")
