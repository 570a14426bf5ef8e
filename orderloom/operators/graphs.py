"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is materialized to scratch storage, so plans stay small and losing an executor costs
at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderloom.operators.joins import join_dimension
from orderloom.sources.scratch import materialize


def resolve_roots(pointers_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following ``target`` to a self-referencing node.

    The input must have one row per node, and every target must be a node. Pointer jumping doubles
    the distance covered in each iteration. As long as any unresolved node has a root, each iteration
    resolves at least one node, so once progress stops the remaining nodes are in or lead into cycles.

    Returns:
        ``node``, ``root`` and ``hops``. The last two are null for nodes in or leading into a cycle.
    """
    is_root = col("node") == col("target")
    is_resolved = col("finished")
    state_df = pointers_df.select(
        "node",
        "target",
        (~is_root).cast("bigint").alias("hops"),
        is_root.alias("finished"),
    )
    resolved_df = state_df.limit(0)
    prev_unresolved_count = None
    while True:
        state_df = materialize(state_df, "pointers")
        unresolved_count = state_df.filter(~is_resolved).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        jumped_df = _jump_pointers(
            state_df.filter(~is_resolved), resolved_df.union(state_df)
        )
        state_df, resolved_df, prev_unresolved_count = (
            jumped_df,
            resolved_df.union(state_df.filter(is_resolved)),
            unresolved_count,
        )
    return resolved_df.union(state_df).select(
        "node",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _jump_pointers(unresolved_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    targets_df = all_nodes_df.toDF(
        "target", "onward_target", "onward_hops", "onward_finished"
    )
    hops = col("hops") + col("onward_hops")
    jumped_df = join_dimension(unresolved_df, targets_df, ["target"], "inner").select(
        "node", "onward_target", hops, "onward_finished"
    )
    return jumped_df.toDF(*unresolved_df.columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the minimum node in its component.

    Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which never increase the number of edges.

    Returns:
        ``node`` and ``component``. The minimum node of each component has no row of its own.
    """
    oriented_df = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_df = materialize(
        oriented_df.filter(col("high") != col("low")).distinct(), "components"
    )
    while not _is_star_forest(oriented_df):
        oriented_df = materialize(
            _small_star(materialize(_large_star(oriented_df), "components")),
            "components",
        )
    return oriented_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_dimension(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = join_dimension(
        edges_df, _min_neighbours(edges_df, "high"), ["high"], "inner"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
