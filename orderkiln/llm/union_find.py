"""Connected components by distributed union-find, using DataFrame operations.

Each iteration attaches every root to its smallest lower-id neighbour (union), compresses paths by
pointer jumping (find) and rewrites the remaining edges to connect roots. Two iterations at least halve
the number of roots that still have edges. Large components are pre-aggregated in the union step, and
both sides of every join are materialised, so adaptive execution can split a hot root's skewed partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.tables import materialise, materialise_and_count


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root `id` to its `root`, the smallest id in its component."""
    edges, n_edges = materialise_and_count(_normalise_edges(edge_list))
    forest = edges.toDF("id", "root").limit(0)
    while n_edges:
        parent_pointers = edges.groupBy("high").agg(F.min("low"))
        forest = _compress_paths(materialise(forest.union(parent_pointers)))
        edges, n_edges = materialise_and_count(
            _normalise_edges(
                _replace_endpoint_with_root(
                    _replace_endpoint_with_root(edges, forest, "high"), forest, "low"
                )
            )
        )
    return forest


def _normalise_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    return edges.where(F.col("high") != F.col("low"))


def _replace_endpoint_with_root(
    edges: DataFrame, forest: DataFrame, endpoint: str
) -> DataFrame:
    return (
        edges.join(forest.toDF(endpoint, "root"), endpoint, "left")
        .withColumn(endpoint, F.coalesce("root", endpoint))
        .drop("root")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every node points to a root."""
    while True:
        with_grandparents = forest.join(forest.toDF("root", "above"), "root", "left")
        with_grandparents, n_updated = materialise_and_count(
            with_grandparents, F.col("above").isNotNull()
        )
        forest = with_grandparents.select(
            "id", F.coalesce("above", "root").alias("root")
        )
        if not n_updated:
            return forest
