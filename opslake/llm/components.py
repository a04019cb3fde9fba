"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from opslake.llm.frames import stored
from opslake.operators.joins import salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges_df`` has two integer columns. The iteration count is logarithmic in component size.
    Neighbours are aggregated to their minimum and joins are salted, so no single task receives all
    the edges of a high-degree node.
    """
    endpoint_cols = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("root")
    edges_df = edges_df.select(*endpoint_cols)
    while True:
        edges_df = stored(edges_df.filter("node != root").distinct())
        node_roots_df = stored(_node_roots(edges_df))
        # The graph has converged to stars once every non-root node has exactly one edge.
        if node_roots_df.filter("edges > 1").isEmpty():
            return edges_df
        edges_df = _small_star(_large_star(edges_df, node_roots_df))


def _node_roots(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its minimum root (``lowest``) and degree (``edges``)."""
    endpoints_df = edges_df.union(edges_df.select("root", lit(None)))
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("edges")
    )
    return node_stats_df.filter("lowest is not null")


def _large_star(edges_df: DataFrame, node_roots_df: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to its smallest neighbour."""
    parents_df = node_roots_df.select(col("node").alias("root"), "lowest")
    joined_df = salted_join(edges_df, parents_df, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    endpoint = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges_df, min_roots_df, ["node"])
        .select(endpoint, "lowest")
        .toDF("node", "root")
    )
