"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    nvl,
    posexplode,
    when,
)

from tillhouse.operators.joins import join_with_adaptive_skew
from tillhouse.operators.placement import materialize


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: each node has one root, and no root has its own root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return node_stats.filter("is_leaf = 1 AND n > 1").count() == 0


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_with_adaptive_skew(edges, min_roots, "root", "left")
    return joined.select("node", nvl("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_with_adaptive_skew(edges, _get_min_roots(edges), "node")
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum id in its component.

    Roots have no row of their own. Adjacency lists are never collected: minima use map-side partial
    aggregation, and adaptive query execution splits joins skewed by a hot root. Each iteration is
    materialized to shared storage, so losing an executor only recomputes part of one iteration.
    """
    node = greatest(*edge_list.columns)
    root = least(*edge_list.columns)
    edges = edge_list.filter(node != root).select(
        node.alias("node"), root.alias("root")
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
