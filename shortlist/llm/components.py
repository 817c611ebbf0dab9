"""Connected components of a graph of any size, by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import lookup_join
from shortlist.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``component``, the smallest reachable node.

    The smallest node itself has no row. Every iteration is checkpointed. High-degree nodes are only
    aggregated, or joined in a way that lets adaptive query execution split skewed partitions.
    """
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _with_min_neighbour(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    min_neighbour_df = neighbours_df.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least")
    )
    return lookup_join(edges_df, min_neighbour_df, "node", how="inner")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    with_min_df = _with_min_neighbour(reversed_df, _symmetrize_edges(edges_df))
    return with_min_df.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    with_min_df = _with_min_neighbour(edges_df, edges_df)
    return with_min_df.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(F.count("*").alias("n"), F.min("other").alias("least"))
    return (
        degrees_df.filter((F.col("least") < F.col("node")) & (F.col("n") > 1)).count()
        == 0
    )
