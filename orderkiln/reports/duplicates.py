"""Duplicate order reports: conflicts, orders lost to deduplication, and duplicates across IDs.

A feed has a unique `row_id` and the source columns as strings, with null for missing values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.comparison import fingerprint, concat_flagged_names
from orderkiln.operators.components import components_by_shared_key
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.lookup import join_lookup, disable_broadcast
from orderkiln.operators.rules import ROW_LEVEL_RULES
from orderkiln.operators.validation import first_failed_rule, reason_for_rule
from orderkiln.runtime.scratch import materialize_with_size
from orderkiln.schemas import ORDER_DETAILS, PLACEHOLDER_ORDER_ID, SOURCE


def duplicate_order_conflicts(feed: DataFrame) -> DataFrame:
    """Return each duplicated order ID with its row, file and version counts and conflicting columns.

    Duplicate IDs are found using three narrow columns, and only their rows are compared in full.
    """
    rows_with_id = feed.where(F.col("order_id").isNotNull())
    id_counts = rows_with_id.groupBy("order_id").agg(
        F.count("*").alias("copy_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    duplicate_ids = materialize_with_size(id_counts.where(F.col("copy_count") > 1))
    versions = join_lookup(
        rows_with_id.select(*SOURCE), duplicate_ids, ["order_id"], "left_semi"
    ).distinct()
    conflict_flags = {
        name: F.expr(f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in ORDER_DETAILS
    }
    conflicts = versions.groupBy("order_id").agg(
        F.count("*").alias("version_count"),
        concat_flagged_names(conflict_flags).alias("differing_columns"),
    )
    return duplicate_ids.rows.join(disable_broadcast(conflicts), "order_id").select(
        "order_id",
        "copy_count",
        "file_count",
        "version_count",
        "first_row_id",
        "last_row_id",
        "differing_columns",
    )


def orders_lost_to_bad_first_copy(feed: DataFrame) -> DataFrame:
    """Return orders missing from silver because deduplication keeps an invalid first row over valid ones."""
    validated = enrich(
        feed.where(F.col("order_id").isNotNull()).withColumn(
            "broken", first_failed_rule(feed, ROW_LEVEL_RULES)
        )
    )
    valid_row_id = F.when(F.col("broken").isNull(), F.col("row_id"))
    orders = validated.groupBy("order_id").agg(
        F.min("row_id").alias("first_row_id"),
        reason_for_rule(F.min_by("broken", "row_id"), ROW_LEVEL_RULES).alias(
            "first_reason"
        ),
        F.count(valid_row_id).alias("sound_copies"),
        F.min(valid_row_id).alias("rescue_row_id"),
        F.min_by("revenue_usd", valid_row_id).alias("rescue_revenue_usd"),
    )
    return orders.where(F.col("rescue_row_id") > F.col("first_row_id"))


def linked_order_groups(feed: DataFrame) -> DataFrame:
    """Return connected components of order IDs, linked by rows that match on all other columns.

    Rows without a date or model are excluded because they are too incomplete to match reliably.
    The placeholder ID is excluded because it would link unrelated orders.
    """
    candidates = feed.dropna(subset=["order_date", "model_name"]).where(
        F.col("order_id") != PLACEHOLDER_ORDER_ID
    )
    components = components_by_shared_key(
        candidates.select(
            fingerprint(*ORDER_DETAILS).alias("key"), F.col("order_id").alias("node")
        )
    )
    components_with_size = join_lookup(
        components, components.groupBy("component").count(), ["component"]
    )
    return components_with_size.selectExpr(
        "node AS order_id", "component AS group_id", "count AS group_size"
    )
