"""Trace lineage from source files to the files and tables derived from them.

Most files have a single parent, so the graph consists mostly of trees. These are compressed first
by pointer jumping, in a number of iterations logarithmic in the longest chain. Only the
*junctions*, the nodes with multiple parents, are then traversed by breadth-first search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.payloads import as_string, as_string_array, with_parsed_json
from opslake.functions.text import empty_to_null, is_non_empty
from opslake.operators.joins import Lookup

TABLE_PREFIX = "table:"


def extract_lineage_edges(entries: DataFrame) -> DataFrame:
    """Return distinct ``parent``/``child`` edges of successful extractions, conversions and loads."""
    details = col("members")
    is_extraction, is_conversion, is_load = (
        col("operation") == name
        for name in ("extract_zip", "excel_to_csv", "upload_to_rds")
    )
    table = concat(lit(TABLE_PREFIX), empty_to_null(as_string(details["table_name"])))
    source_field = (
        when(is_extraction, "zip_key")
        .when(is_conversion, "excel_key")
        .otherwise("csv_key")
    )
    outputs = (
        when(is_extraction, as_string_array(details["extracted_files"]))
        .when(is_conversion, array(as_string(details["csv_key"])))
        .otherwise(array(table))
    )
    successful = entries.filter(col("outcome") == "success").filter(
        is_extraction | is_conversion | is_load
    )
    edges = with_parsed_json(successful, "members", col("details")).select(
        as_string(details[source_field]).alias("parent"),
        explode(outputs).alias("child"),
    )
    parent, child = col("parent"), col("child")
    return edges.filter(
        is_non_empty(parent) & is_non_empty(child) & (parent != child)
    ).distinct()


def find_descendants(edges: DataFrame) -> DataFrame:
    """Return every ``descendant`` of each ``origin`` (root node), with the minimum ``hops``."""
    paths = _compress_paths(edges)
    from_origin = col("start_kind") == "origin"
    into_junction = col("is_junction")
    origin_paths = paths.filter(from_origin).withColumnRenamed("start", "origin")
    junction_paths = paths.filter(~from_origin)
    shortest_paths = _find_shortest_paths(
        origin_paths.filter(into_junction), junction_paths.filter(into_junction)
    )
    return (
        shortest_paths.union(
            origin_paths.filter(~into_junction).select(*shortest_paths.columns)
        )
        .union(_extend(shortest_paths, junction_paths.filter(~into_junction)))
        .withColumnRenamed("child", "descendant")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Extend each edge back to ``start``, the nearest origin or junction, counting the ``hops``.

    A path is *open* while its start node has exactly one parent. Each iteration prepends the one
    path that ends at that node, which doubles its length.
    """
    edges = checkpoint(edges)
    num_partitions = max(edges.rdd.getNumPartitions(), 1)
    child_nodes = Lookup(
        edges.groupBy("child").agg((count("*") > 1).alias("is_junction"))
    )
    node_kind = when(col("is_junction").isNull(), "origin").when(
        col("is_junction"), "junction"
    )
    by_parent = edges.select(col("parent").alias("child"), struct("*").alias("link"))
    paths = child_nodes.onto(by_parent, ["child"], "left").select(
        col("link.parent").alias("start"),
        node_kind.alias("start_kind"),
        "link.child",
        lit(1).alias("hops"),
    )
    is_open = col("start_kind").isNull()
    paths = Lookup(child_nodes.onto(paths, ["child"]), open=count_if(is_open))
    # Paths on a cycle with no incoming edge stay open, so stop once the open count is unchanged.
    previous_open_count = None
    while paths.figures["open"] not in (0, None, previous_open_count):
        previous_open_count = paths.figures["open"]
        open_paths = paths.rows.filter(is_open).select(
            col("start").alias("child"),
            struct("child", "hops", "is_junction").alias("tail"),
        )
        extended = paths.onto(open_paths, ["child"]).select(
            "start",
            "start_kind",
            "tail.child",
            "tail.is_junction",
            (col("hops") + col("tail.hops")).alias("hops"),
        )
        next_paths = (
            paths.rows.filter(~is_open).unionByName(extended).coalesce(num_partitions)
        )
        paths = Lookup(next_paths, open=count_if(is_open))
    return paths.rows.filter(~is_open)


def _find_shortest_paths(initial_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Find shortest paths from the origins by extending improved paths until convergence.

    An origin with no path left to extend has converged and is excluded from later iterations.
    """
    is_new, converged = col("is_new"), []
    candidates = initial_paths.select(
        "origin", "child", "hops", lit(True).alias("is_new")
    )
    while True:
        min_hops = candidates.groupBy("origin", "child").agg(
            F.min(struct("hops", is_new)).alias("best")
        )
        shortest_paths = checkpoint(min_hops.select("origin", "child", "best.*"))
        frontier = checkpoint(_extend(shortest_paths.filter(is_new), edges))
        active_origins = Lookup(frontier.select("origin").distinct())
        converged.append(
            active_origins.onto(shortest_paths, ["origin"], "left_anti").drop("is_new")
        )
        if active_origins.is_empty:
            return reduce(DataFrame.union, converged)
        active_paths = active_origins.onto(shortest_paths, ["origin"], "left_semi")
        candidates = active_paths.withColumn("is_new", lit(False)).union(
            frontier.selectExpr("*", "true")
        )


def _extend(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend ``paths`` by one edge. Both sides are plain scans, so AQE can split skew in either."""
    endpoints = paths.select(
        "origin", col("child").alias("start"), col("hops").alias("so_far")
    )
    return endpoints.join(edges.hint("merge"), "start").select(
        "origin", "child", (col("so_far") + col("hops")).alias("hops")
    )
