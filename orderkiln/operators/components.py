"""Connected components for records that are transitively linked by shared values.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of edges never grows, and the number of iterations grows
roughly logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.lookup import join_lookup
from orderkiln.runtime.scratch import SizedDataFrame, materialize, materialize_with_size


def components_by_shared_key(memberships_df: DataFrame) -> DataFrame:
    """Find the components formed by linking each `node` to all others that share a `key` with it.

    Nodes are linked only to the minimum node of each key, so n nodes need n - 1 edges instead of
    all pairs. Returns `node` and `component` for nodes with at least one edge.
    """
    memberships_df = materialize(memberships_df.select("key", "node"))
    node_ranges_df = memberships_df.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared_keys_df = node_ranges_df.where(F.col("low") != F.col("high")).drop("high")
    edges_df = join_lookup(memberships_df, shared_keys_df, ["key"]).where(
        F.col("node") != F.col("low")
    )
    return connected_components(edges_df.select(F.col("node").alias("high"), "low"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its minimum reachable node as `component`. Edges must have `high` > `low`."""
    stars_df, remaining_edges = _split_star_components(
        materialize_with_size(edges_df.distinct())
    )
    while not _find_junction_nodes(remaining_edges.rows).isEmpty():
        remaining_edges = materialize_with_size(
            _small_star(materialize_with_size(_large_star(remaining_edges)))
        )
    node = F.explode(F.array("high", "low")).alias("node")
    return (
        stars_df.unionByName(remaining_edges.rows)
        .select(node, F.col("low").alias("component"))
        .distinct()
    )


def _split_star_components(edges: SizedDataFrame) -> tuple[DataFrame, SizedDataFrame]:
    """Split the edges into those of components that are already stars (the common case) and the rest."""
    junctions = materialize_with_size(_find_junction_nodes(edges.rows).toDF("high"))
    lower_neighbours_df = join_lookup(
        edges.rows, junctions, ["high"], "left_semi"
    ).select("low")
    non_star_nodes = materialize_with_size(
        lower_neighbours_df.union(junctions.rows).distinct()
    )
    stars_df, non_stars_df = (
        join_lookup(edges.rows, non_star_nodes, ["low"], how)
        for how in ("left_anti", "left_semi")
    )
    return stars_df, materialize_with_size(non_stars_df)


def _with_lowest_neighbour(edges: SizedDataFrame, endpoint_col: str) -> DataFrame:
    """Add `lowest`, the minimum lower neighbour of the endpoint. The lookup is a subset of the edges."""
    min_neighbours_df = edges.rows.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(
        edges.rows,
        SizedDataFrame(min_neighbours_df, edges.size_bytes),
        [endpoint_col],
        "left",
    )


def _large_star(edges: SizedDataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum lower neighbour, if it has one."""
    joined_df = _with_lowest_neighbour(edges, "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: SizedDataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other lower neighbours to that minimum."""
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_lowest_neighbour(edges, "high")
    return joined_df.select(
        source.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _find_junction_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes with a lower neighbour and degree > 1. If there are none, every component is a star."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("edges")
    )
    return degrees_df.where((F.col("has_lower") == 1) & (F.col("edges") > 1)).select(
        "node"
    )
