"""Per-group order statistics that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.operators.ordered import OrderedGroups, group_total, running_total


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    count_column: str,
) -> DataFrame:
    """Return each group's non-null count n as `count_column`, plus one column per percentile.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p * n / 100), with no
    interpolation. Equal values are counted before the shuffle, so only distinct values are sorted.
    """
    histogram_df = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = OrderedGroups.of(
        histogram_df, keys, [value_column]
    ).with_columns(_up_to=running_total("_rows"), _all=group_total("_rows"))
    percentile_columns = [
        F.min(
            F.when(
                F.col("_up_to") * 100 >= F.col("_all") * percentile, F.col(value_column)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.rows.groupBy(*keys).agg(
        F.sum("_rows").alias(count_column), *percentile_columns
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only each
    task's top rows per group before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_column) <= limit)
