"""Gold revenue reconciliation: what cleaning removes and what a merge would change.

A feed has a unique `row_id` and the source columns as strings, with null for missing values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.measures import money_total, ratio, sum_or_zero
from orderkiln.operators import kpis
from orderkiln.operators.changes import compute_merge_changes
from orderkiln.operators.coercion import try_cast_column
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.rules import ORDER_RULES
from orderkiln.operators.validation import (
    REASON_COLUMN,
    filter_by_row_rules,
    tag_orders,
    filter_valid_rows,
)
from orderkiln.schemas import MONEY, PLACEHOLDER_ORDER_ID, SOURCE, TOTAL_MONEY


def revenue_bridge(feed: DataFrame) -> DataFrame:
    """Reconcile an export's reported revenue to its silver revenue, step by step.

    Each rule subtracts the reported revenue of the rows it rejects, and the last step adjusts for
    the recomputed amounts of valid rows. The final `balance_usd` equals total gold revenue.
    """
    with_reported_revenue = feed.withColumn(
        "claimed", try_cast_column(feed, "revenue_usd", MONEY)
    )
    totals_by_reason = (
        enrich(tag_orders(with_reported_revenue))
        .groupBy(REASON_COLUMN)
        .agg(money_total("claimed").alias("claimed"), money_total().alias("recomputed"))
    )
    reported = F.col("claimed")
    reason = F.col(REASON_COLUMN)
    steps = {
        "claimed": reported,
        **{
            rule.reason: F.when(reason == rule.reason, -reported)
            for rule in ORDER_RULES
        },
        "recomputed amounts": F.when(reason.isNull(), F.col("recomputed") - reported),
    }
    step_index = F.col("step_number")
    amounts_through_step = F.slice("amounts", 1, step_index + 1)
    balance = F.aggregate(
        amounts_through_step,
        F.lit(0).cast(TOTAL_MONEY),
        lambda acc, x: (acc + x).cast(TOTAL_MONEY),
    )
    return (
        totals_by_reason.agg(
            F.array(*map(money_total, steps.values())).alias("amounts")
        )
        .select("amounts", F.posexplode("amounts").alias("step_number", "amount_usd"))
        .select(
            step_index,
            F.get(F.lit(list(steps)), step_index).alias("label"),
            "amount_usd",
            balance.alias("balance_usd"),
        )
    )


def offline_till_losses(feed: DataFrame) -> DataFrame:
    """Summarize otherwise valid orders dropped for sharing the placeholder id, per year and country.

    Placeholder rows that match on every source column are deduplicated as one resent order.
    `lost_share` is lost revenue divided by the sum of lost and booked revenue.
    """
    placeholder_rows = feed.where(F.col("order_id") == PLACEHOLDER_ORDER_ID)
    deduplicated = placeholder_rows.groupBy(*SOURCE).agg(
        F.min("row_id").alias("row_id")
    )
    lost = filter_by_row_rules(deduplicated).where(
        F.col("row_id") > placeholder_rows.agg(F.min("row_id")).scalar()
    )
    booked = filter_valid_rows(feed).select(lost.columns)
    orders = enrich(
        lost.withColumn("lost", F.lit(True)).union(
            booked.withColumn("lost", F.lit(False))
        )
    )

    is_lost = F.col("lost")
    revenue = F.col("revenue_usd")
    totals = orders.groupBy("year", "country").agg(
        F.count_if(~is_lost).alias("booked_orders"),
        money_total(F.when(~is_lost, revenue)).alias("booked_revenue_usd"),
        F.count_if(is_lost).alias("lost_orders"),
        money_total(F.when(is_lost, revenue)).alias("lost_revenue_usd"),
    )
    lost_share = ratio(
        F.col("lost_revenue_usd"),
        F.col("lost_revenue_usd") + F.col("booked_revenue_usd"),
    )
    return totals.where(F.col("lost_orders") > 0).withColumn("lost_share", lost_share)


def merge_kpi_impact(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run the merge of a cleaned batch and return the order and revenue deltas per gold group."""
    baseline = kpis.aggregate_kpi_totals(silver).withColumn("is_change", F.lit(False))
    deltas = kpis.aggregate_kpi_totals(
        compute_merge_changes(silver, batch), sign="sign"
    ).withColumn("is_change", F.lit(True))
    is_change = F.col("is_change")
    orders = F.col("orders")
    revenue = F.col("revenue_sum")
    impact = (
        baseline.union(deltas)
        .where(~kpis.has_null_key())
        .groupBy("gold_table", kpis.group_key().alias("group_key"))
        .agg(
            sum_or_zero(F.when(~is_change, orders)).alias("orders_before"),
            sum_or_zero(F.when(is_change, orders)).alias("order_change"),
            money_total(F.when(~is_change, revenue)).alias("revenue_before_usd"),
            money_total(F.when(is_change, revenue)).alias("revenue_change_usd"),
        )
    )
    return impact.where("order_change <> 0 OR revenue_change_usd <> 0")
