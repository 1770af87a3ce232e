"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.joins import lookup_join
from seriescast.sources.parquet import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest id in its component) for every node connected to another node.

    ``node_pairs`` is an edge list with two columns of node ids. The number of iterations is logarithmic in the
    component size. A node's neighbours are only aggregated to their minimum, never collected, and each iteration's
    result is materialized to shared storage.
    """
    edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("node"),
        F.least(*node_pairs.columns).alias("root"),
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.union(edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return (
        lookup_join(edges, min_neighbours, "root")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        child_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("is_upper")).union(
        edges.select("root", F.lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_upper") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
