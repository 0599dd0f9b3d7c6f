"""Queries that apply the cleaning and KPI operators to the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkiln.operators import (
    changes,
    coercion,
    constraints,
    dedup,
    enrichment,
    kpis,
    repair,
    rules,
    validation,
)
from orderkiln.operators.validation import REASON_COLUMN
from orderkiln.schemas import NUMBERS, SOURCE
from orderkiln.sources.dataset import RUN_TIME, read_feed, read_silver, read_table


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order id, keeping the first row unchanged along with its copy count."""
    feed_df = coercion.nullify_missing_tokens(
        read_table(spark, data_dir, "order_feed"), ["order_id"]
    )
    return dedup.dedup_keep_first(feed_df.select("row_id", *SOURCE))


def reject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a missing order id, brand or units sold."""
    return _select_rejected_rows(read_feed(spark, data_dir), rules.REQUIRED_VALUES)


def reject_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose units sold or base price cannot be parsed as a number."""
    return _select_rejected_rows(read_feed(spark, data_dir), rules.REQUIRED_NUMBERS)


def reject_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a discount below 0 or above 100 percent."""
    return _select_rejected_rows(read_feed(spark, data_dir), (rules.DISCOUNT_RANGE,))


def _select_rejected_rows(
    feed_df: DataFrame, rule_set: tuple[rules.Rule, ...]
) -> DataFrame:
    rejected_df = validation.tag_rejected(feed_df, rule_set).where(
        F.col(REASON_COLUMN).isNotNull()
    )
    return rejected_df.select(
        "row_id", *[rule.column for rule in rule_set], REASON_COLUMN
    )


def tag_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each feed row with its first row-level rule violation, if any."""
    return validation.tag_rejected(read_feed(spark, data_dir)).select(
        "row_id", "order_id", REASON_COLUMN
    )


def union_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations for each feed row, not just the first."""
    return validation.union_rejected(read_feed(spark, data_dir))


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that are read, removed by each rule, rejected and valid."""
    return validation.run_row_counts(read_feed(spark, data_dir))


def dead_letter_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format rejected rows from typed bronze as dead letters: source text, reason and timestamp."""
    rejected_df = validation.validate_split(
        read_table(spark, data_dir, "bronze_orders"), RUN_TIME
    ).rejected
    return repair.dead_letter_projection(rejected_df)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's order date. Unparseable values become null."""
    return coercion.coerce_date(read_table(spark, data_dir, "order_feed")).select(
        "row_id", "order_date"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's seven numeric columns. Unparseable values become null."""
    return coercion.coerce_numeric(read_table(spark, data_dir, "order_feed")).select(
        "row_id", *NUMBERS
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's order date and seven numeric columns. Unparseable values become null."""
    typed_df = coercion.coerce_numeric(
        coercion.coerce_date(read_table(spark, data_dir, "order_feed"))
    )
    return typed_df.select("row_id", "order_date", *NUMBERS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze discounts and units, with missing values filled with 0."""
    filled_df = enrichment.fill_defaults(read_table(spark, data_dir, "bronze_orders"))
    return filled_df.select("row_id", *enrichment.DEFAULTS)


def final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the final unit price for each bronze row."""
    priced_df = enrichment.final_price(_read_typed_bronze(spark, data_dir))
    return enrichment.round_amounts(priced_df).select(
        "row_id", "base_price_usd", "discount_percent", "final_price_usd"
    )


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the revenue for each bronze row."""
    priced_df = enrichment.revenue(
        enrichment.final_price(_read_typed_bronze(spark, data_dir))
    )
    return enrichment.round_amounts(priced_df).select(
        "row_id", "units_sold", "revenue_usd"
    )


def discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-unit discount in dollars for each bronze row."""
    priced_df = enrichment.discount_amount(_read_typed_bronze(spark, data_dir))
    return enrichment.round_amounts(priced_df).select("row_id", "discount_amount")


def _read_typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.coerce_order_types(read_table(spark, data_dir, "bronze_orders"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month name and weekday name for each bronze row."""
    return enrichment.calendar_features(
        read_table(spark, data_dir, "bronze_orders").select("row_id", "order_date")
    )


def camel_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with the camelCase column names used in storage."""
    return enrichment.camel_case_columns(read_silver(spark, data_dir))


def drop_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze without its ingestion timestamp."""
    return enrichment.drop_audit_columns(read_table(spark, data_dir, "bronze_orders"))


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingestion timestamp to each feed row."""
    feed_df = read_table(spark, data_dir, "order_feed").select(
        "row_id", "file_name", "arrived_at"
    )
    return enrichment.add_audit_timestamp(feed_df, "ingestion_timestamp", RUN_TIME)


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver type casts, pricing and calendar features to every feed row."""
    return enrichment.transform_silver(
        read_feed(spark, data_dir).drop("file_name", "arrived_at")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate order ids in bronze, silver and the warehouse copy."""
    violation_dfs = [
        constraints.find_key_violations(
            read_table(spark, data_dir, name), ["order_id"]
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("bronze_orders", "silver_orders", "warehouse_orders")
    ]
    return reduce(DataFrame.union, violation_dfs)


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units, order count and mean rating per brand."""
    return kpis.brand_performance(read_silver(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and order count per year and month."""
    return kpis.monthly_sales(read_silver(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count and mean units per order for each sales channel."""
    return kpis.channel_performance(read_silver(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order count per country, sorted by descending revenue."""
    return kpis.country_performance(read_silver(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of total revenue, units, order count and mean rating."""
    return kpis.overall_metrics(read_silver(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPI measures by brand, year, channel and country, with every subtotal."""
    return kpis.kpi_cube(read_silver(spark, data_dir))


def export_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and compute its brand KPIs without writing any tables."""
    return kpis.brand_performance(
        enrichment.enrich(validation.filter_valid_rows(read_feed(spark, data_dir)))
    )


def silver_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that a full reload from bronze would insert, delete or update in silver."""
    reloaded_df = enrichment.enrich(
        validation.filter_valid_rows(read_table(spark, data_dir, "bronze_orders"))
    )
    return changes.compute_reload_diff(read_silver(spark, data_dir), reloaded_df)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing, extra, duplicated or mismatched in the warehouse copy."""
    return changes.reconcile(
        read_silver(spark, data_dir), read_table(spark, data_dir, "warehouse_orders")
    )
