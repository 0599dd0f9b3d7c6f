"""Skew-resistant deduplication that keeps the first row for each key.

A window would sort all rows of a key in one task, and the placeholder id alone accounts for a
large share of an export. Instead, an aggregation finds each key's first position, reducing a hot
key to one row per task before the shuffle. The result is joined back on position, which is
unique, so neither shuffle is skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.bitsets import flag_positions
from orderkiln.operators.lookup import disable_broadcast

IS_DUPLICATE = "_is_repeat"


def get_first_positions(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return the minimum `position` and the duplicate count for each key. Null keys compare equal."""
    first_positions_df = df.groupBy(*keys).agg(
        F.min(position).alias(position), (F.count("*") - 1).alias("copies_dropped")
    )
    return disable_broadcast(first_positions_df.select(position, "copies_dropped"))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = ("order_id",), position: str = "row_id"
) -> DataFrame:
    """Keep the first row per key, ordered by the unique column `position`, and add `copies_dropped`."""
    return df.join(get_first_positions(df, keys, position), position)


def flag_duplicates_by_join(
    df: DataFrame, first_positions_df: DataFrame, position: str
) -> DataFrame:
    """Add `IS_DUPLICATE`, true for every row whose position is not in `first_positions_df`."""
    joined_df = df.join(
        first_positions_df.select(position, F.lit(False).alias(IS_DUPLICATE)),
        position,
        "left",
    )
    return joined_df.withColumn(IS_DUPLICATE, F.col(IS_DUPLICATE).isNull())


def flag_duplicates_by_bitset(
    df: DataFrame, first_positions_df: DataFrame, position: str
) -> DataFrame:
    """Like `flag_duplicates_by_join`, but without shuffling `df`. The positions must fit in a bitset."""
    return flag_positions(df, first_positions_df, position, IS_DUPLICATE).withColumn(
        IS_DUPLICATE, ~F.col(IS_DUPLICATE)
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str] = ("order_id",), position: str = "row_id"
) -> DataFrame:
    """Add `IS_DUPLICATE`, true where an earlier row has the same key. No-op if a key column is missing."""
    if not set(keys) <= set(df.columns):
        return df
    return flag_duplicates_by_join(
        df, get_first_positions(df, keys, position), position
    )
