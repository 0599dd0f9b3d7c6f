"""Approximate aggregations using fixed-size, mergeable sketches.

Only the sketches are shuffled, but every task produces one per group, and a large table has
hundreds of thousands of tasks. To avoid merging them all in a single task, aggregation runs in
two stages or, where Spark does not support that, the task count is capped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderkiln.schemas import DATE, LONG, SOURCE, Columns

MONTHLY_ID_SKETCHES: Columns = {
    "arrival_month": DATE,
    "rows_read": LONG,
    "id_sketch": BinaryType(),
}

# 2 ** 14 registers take 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_BUCKETS = 256
_MAX_QUANTILE_TASKS = 16_384


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS


def monthly_id_sketches(feed: DataFrame) -> DataFrame:
    """Return the count and a HyperLogLog sketch of non-null order ids per arrival month."""
    month = F.trunc(F.col("arrived_at").cast(DATE), "month").alias("arrival_month")
    return (
        feed.where(F.col("order_id").isNotNull())
        .groupBy(month, _merge_bucket())
        .agg(
            F.count("*").alias("rows_read"),
            F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("id_sketch"),
        )
        .groupBy("arrival_month")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.hll_union_agg("id_sketch").alias("id_sketch"),
        )
    )


def distinct_orders_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into row counts and estimated distinct ids per month, year and 'all'."""
    periods = F.array(
        F.date_format("arrival_month", "yyyy-MM"),
        F.date_format("arrival_month", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("arrival_period", F.explode(periods))
        .groupBy("arrival_period")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("id_sketch")), F.sum("rows_read")
            ).alias("distinct_orders"),
        )
    )


def order_value_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order revenue quantiles per country and year. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = (
        silver.where(F.col("revenue_usd").isNotNull())
        .coalesce(_MAX_QUANTILE_TASKS)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "revenue_usd", probabilities, round(1 / rank_error)
            ).alias("quantiles"),
        )
    )
    quantile_columns = {
        f"p{percentile}_usd": F.col("quantiles")[i]
        for i, percentile in enumerate(percentiles)
    }
    return aggregated.withColumns(quantile_columns).drop("quantiles")


def frequent_values(
    feed: DataFrame, columns: Sequence[str] = tuple(SOURCE), min_share: float = 0.01
) -> DataFrame:
    """Return every value that appears in at least `min_share` of rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. With
    16 / `min_share` counters the error is under a quarter of `min_share`, so a threshold of
    0.75 * `min_share` satisfies both bounds.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {num_counters})").alias(name)
        for name in columns
    ]
    candidates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        feed.groupBy(_merge_bucket())
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), candidates.alias("candidates"))
        .select("rows", "column_name", F.inline("candidates"))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("rows") * (0.75 * min_share))
        )
        .selectExpr("column_name", "item AS frequent_value", "count AS estimated_rows")
    )
