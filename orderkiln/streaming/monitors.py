"""Streaming order metrics: weekly sales and daily validation failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from orderkiln.functions.dates import week_start
from orderkiln.functions.measures import ratio, sum_or_zero
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.rules import ROW_LEVEL_RULES
from orderkiln.operators.validation import (
    REASON_COLUMN,
    first_failed_rule,
    reason_for_rule,
)
from orderkiln.schemas import DATE, LONG, TEXT, TOTAL_MONEY, Columns
from orderkiln.sources.lake import Lake
from orderkiln.sources.parquet import ParquetTable
from orderkiln.sources.releases import ReleaseStore
from orderkiln.streaming.merged_table import MergedTable
from orderkiln.streaming.runner import start_foreach_batch
from orderkiln.streaming.tagging import start_tagged_stream

_WEEKLY_KEYS: Columns = {"week_start": DATE, "sales_channel": TEXT}
_WEEKLY_METRICS: Columns = {
    "on_time_orders": LONG,
    "on_time_revenue_usd": TOTAL_MONEY,
    "late_orders": LONG,
    "late_revenue_usd": TOTAL_MONEY,
}
FAULT_RATES: Columns = {
    "arrival_day": DATE,
    "rows_read": LONG,
    "faulty_rows": LONG,
    "fault_rate": DoubleType(),
    "top_reason": TEXT,
    "alert": BooleanType(),
}


def weekly_sales_table(lake: Lake) -> MergedTable:
    """Return the table of on-time and late order counts and revenue by order week and sales channel."""

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WEEKLY_KEYS).agg(
            *[
                sum_or_zero(name).cast(data_type).alias(name)
                for name, data_type in _WEEKLY_METRICS.items()
            ]
        )

    return MergedTable(
        ReleaseStore(lake.spark, f"{lake.root}/weekly_sales"),
        _WEEKLY_KEYS | _WEEKLY_METRICS,
        sum_metrics,
    )


def maintain_weekly_sales(
    orders: DataFrame, lake: Lake, every: str | None = None, late_after_days: int = 45
) -> StreamingQuery:
    """Aggregate valid, dated orders into `weekly_sales_table`. Late orders are counted separately, never dropped."""

    def merge_batch(tagged_df: DataFrame, batch_id: int) -> None:
        dated_df = enrich(tagged_df.where(F.col(REASON_COLUMN).isNull())).where(
            F.col("order_date").isNotNull()
        )
        is_late = (
            F.datediff(F.col("arrived_at").cast(DATE), "order_date") > late_after_days
        )
        metrics = [
            F.when(condition, value).alias(f"{prefix}_{name}")
            for prefix, condition in (("on_time", ~is_late), ("late", is_late))
            for name, value in (
                ("orders", F.lit(1)),
                ("revenue_usd", F.col("revenue_usd")),
            )
        ]
        metrics_df = dated_df.select(
            week_start(F.col("order_date")).alias("week_start"),
            "sales_channel",
            *metrics,
        )
        weekly_sales_table(lake).merge(metrics_df, batch_id)

    required_columns = [
        "row_id",
        "arrived_at",
        "order_date",
        "sales_channel",
        *dict.fromkeys(rule.column for rule in ROW_LEVEL_RULES),
    ]
    return start_tagged_stream(
        orders.select(required_columns),
        merge_batch,
        lake.checkpoint("weekly_sales"),
        every,
    )


def fault_rates_table(lake: Lake) -> ParquetTable:
    """Return the table of total and invalid row counts per arrival day."""
    return lake.table("fault_rates", FAULT_RATES)


def maintain_fault_rates(
    orders: DataFrame,
    lake: Lake,
    every: str | None = None,
    alert_above_percent: int = 10,
) -> StreamingQuery:
    """Update `fault_rates_table` with each day's failure rate, most frequent reason and threshold alert.

    Duplicates do not count as failures. The state is one row per day, so each batch overwrites the table.
    """
    failed_rule = F.col("broken")
    counts_by_rule = F.col("by_rule")
    total_count = F.col("rows_read")
    invalid_count = F.col("faulty_rows")
    daily_counts = (
        orders.withColumn("broken", first_failed_rule(orders, ROW_LEVEL_RULES))
        .groupBy(F.col("arrived_at").cast(DATE).alias("arrival_day"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count(failed_rule).alias("faulty_rows"),
            F.array(
                *[
                    F.count_if(failed_rule == index + 1)
                    for index in range(len(ROW_LEVEL_RULES))
                ]
            ).alias("by_rule"),
        )
    )
    top_rule = F.array_position(counts_by_rule, F.array_max(counts_by_rule)).cast("int")
    daily_rates = daily_counts.withColumns(
        {
            "fault_rate": ratio(invalid_count, total_count),
            "top_reason": F.when(
                invalid_count > 0, reason_for_rule(top_rule, ROW_LEVEL_RULES)
            ),
            "alert": invalid_count * 100 > total_count * alert_above_percent,
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        fault_rates_table(lake).replace(batch_df)

    return start_foreach_batch(
        daily_rates, write_batch, lake.checkpoint("fault_rates"), every, "complete"
    )
