"""Skew-aware joins against a lookup table with one row per join key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.runtime.scratch import SizedDataFrame, materialize_with_size
from orderkiln.runtime.session import get_conf_bytes

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 10_000


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to a join side that grows with the data.

    Spark estimates sizes from compressed files and can be off by a factor of ten or more. A
    sort-merge join spills to disk where a broadcast would run out of memory.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of an unskewed join and broadcast it only if it fits the threshold."""
    materialized_df, size_bytes = materialize_with_size(df)
    return (
        F.broadcast(materialized_df)
        if size_bytes <= _get_broadcast_threshold(df)
        else disable_broadcast(materialized_df)
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    The lookup is broadcast if it fits the session's broadcast threshold. Its size is measured unless
    it already has a size bound within the threshold. For a larger lookup, only the hot-key rows are
    broadcast and the rest use a shuffle join. Both strategies give the same result as a plain join.
    """
    join_keys = list(join_keys)
    threshold = _get_broadcast_threshold(df)
    lookup_df, size_bytes = (
        lookup if isinstance(lookup, SizedDataFrame) else (lookup, math.inf)
    )
    if size_bytes > threshold:
        lookup_df, size_bytes = materialize_with_size(lookup_df)
    if size_bytes <= threshold:
        return df.join(F.broadcast(lookup_df), join_keys, how)

    hot_keys = materialize_with_size(_find_hot_keys(df, join_keys))
    if not hot_keys.size_bytes:
        return df.join(disable_broadcast(lookup_df), join_keys, how)
    hot_keys_df = F.broadcast(hot_keys.rows)
    is_hot = F.struct(*join_keys) == F.col("_hot")
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, is_hot, "left_anti").join(
            disable_broadcast(lookup_df), join_keys, how
        )
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    counts_df = df.groupBy(*join_keys).count()
    total_rows = counts_df.agg(F.sum("count")).scalar()
    return counts_df.where(F.col("count") * MAX_HOT_KEYS >= total_rows).select(
        F.struct(*join_keys).alias("_hot")
    )
