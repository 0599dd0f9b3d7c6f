"""Pairwise comparison of rows that share a join key, with handling for heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.columns import hash_bucket
from orderkiln.llm.tables import materialise
from orderkiln.operators.lookup import disable_broadcast

TILE_SIZE = 512
# Caps the size of the broadcast table of tiled keys. Keys beyond the limit are joined without tiling.
MAX_TILED_KEYS = 200_000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    condition: Column,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Inner join two DataFrames, aliased `a` and `b`, on a key and a condition. Both need an `id` column.

    Skewed keys are salted into a grid of tiles, each with about `side` rows from each input, to
    spread their comparisons across the cluster. The condition is evaluated inside the join, so
    only matching pairs are ever emitted as rows.
    """
    all_keys = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    grid_sizes = all_keys.groupBy(join_key).agg(
        F.ceil(F.count_if("is_left") / side).alias("rows"),
        F.ceil(F.count_if(~F.col("is_left")) / side).alias("columns"),
    )
    n_tiles = F.col("rows") * F.col("columns")
    grid_sizes = F.broadcast(
        materialise(
            grid_sizes.where(n_tiles > 1).orderBy(n_tiles.desc()).limit(MAX_TILED_KEYS)
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(grid_sizes, join_key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(salt_col, hash_bucket(F.col(salt_col), "id"))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    same_tile = [
        F.col(f"a.{name}") == F.col(f"b.{name}")
        for name in (join_key, "rows", "columns")
    ]
    a = salt_and_replicate(left, "rows", "columns").alias("a")
    b = salt_and_replicate(right, "columns", "rows").alias("b")
    return a.join(disable_broadcast(b), [*same_tile, condition])
