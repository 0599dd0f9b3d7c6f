"""Enrich orders with the derived silver columns.

No step shuffles or drops rows. A step is skipped when a required column is missing, and unknown
columns pass through.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.dates import month_name, utc_timestamp_literal, weekday_name
from orderkiln.functions.naming import camel_case, snake_case
from orderkiln.functions.pricing import to_money, apply_discount, percent_of
from orderkiln.operators.coercion import coerce_date, coerce_numeric
from orderkiln.schemas import PERCENT, SILVER

DEFAULTS = {"discount_percent": 0, "units_sold": 0}
AMOUNT_COLUMNS = ("final_price_usd", "revenue_usd", "discount_amount")


def _has_columns(rows: DataFrame, *names: str) -> bool:
    return set(names) <= set(rows.columns)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, int] = DEFAULTS) -> DataFrame:
    """Fill numeric nulls from `defaults`. By default, a null discount or unit count becomes zero."""
    return rows.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(rows.schema[name].dataType))
            for name, value in defaults.items()
            if _has_columns(rows, name)
        }
    )


def coerce_order_types(rows: DataFrame) -> DataFrame:
    """Parse the date and numeric columns and fill defaults, preparing orders for exact arithmetic.

    The discount is downcast after the fill, so a value that overflows becomes null and propagates
    to the derived amounts instead of being treated as a zero discount.
    """
    filled_df = fill_defaults(coerce_numeric(coerce_date(rows)))
    return coerce_numeric(filled_df, {"discount_percent": PERCENT})


def final_price(rows: DataFrame) -> DataFrame:
    """Recompute the final price as the list price minus the discount, unrounded."""
    if not _has_columns(rows, "base_price_usd", "discount_percent"):
        return rows
    return rows.withColumn(
        "final_price_usd",
        apply_discount(F.col("base_price_usd"), F.col("discount_percent")),
    )


def revenue(rows: DataFrame) -> DataFrame:
    """Recompute revenue as the final price times the units sold, unrounded."""
    if not _has_columns(rows, "final_price_usd", "units_sold"):
        return rows
    return rows.withColumn(
        "revenue_usd", F.col("final_price_usd") * F.col("units_sold")
    )


def discount_amount(rows: DataFrame) -> DataFrame:
    """Add the discount per unit in dollars, unrounded."""
    if not _has_columns(rows, "base_price_usd", "discount_percent"):
        return rows
    return rows.withColumn(
        "discount_amount",
        percent_of(F.col("base_price_usd"), F.col("discount_percent")),
    )


def round_amounts(rows: DataFrame) -> DataFrame:
    """Round the derived amounts to their storage type. Values that overflow become null."""
    return rows.withColumns(
        {
            name: to_money(F.col(name))
            for name in AMOUNT_COLUMNS
            if _has_columns(rows, name)
        }
    )


def calendar_features(rows: DataFrame, name: str = "order_date") -> DataFrame:
    """Add the `year`, the `month` name and the `day_of_week` name of a date."""
    if not _has_columns(rows, name):
        return rows
    date = F.col(name)
    return rows.withColumns(
        {
            "year": F.year(date),
            "month": month_name(date),
            "day_of_week": weekday_name(date),
        }
    )


def enrich(rows: DataFrame) -> DataFrame:
    """Coerce column types and derive the price, revenue and calendar columns of orders."""
    return (
        coerce_order_types(rows)
        .transform(calendar_features)
        .transform(final_price)
        .transform(revenue)
        .transform(discount_amount)
        .transform(round_amounts)
    )


def camel_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to camelCase, the convention of the stored silver table."""
    return rows.toDF(*map(camel_case, rows.columns))


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, the convention the operators expect."""
    return rows.toDF(*map(snake_case, rows.columns))


def transform_silver(rows: DataFrame) -> DataFrame:
    """Apply `enrich` and rename the columns to match the stored silver table."""
    return camel_case_columns(enrich(rows))


def add_audit_timestamp(
    rows: DataFrame, name: str, run_timestamp: datetime
) -> DataFrame:
    """Add the run timestamp as a literal column, so it stays the same across task retries."""
    return rows.withColumn(name, utc_timestamp_literal(run_timestamp))


def drop_audit_columns(rows: DataFrame) -> DataFrame:
    """Drop the bronze ingestion timestamp, whether named in snake_case or camelCase."""
    return rows.drop("ingestion_timestamp", camel_case("ingestion_timestamp"))


def build_silver_rows(
    valid_df: DataFrame, validated_at: datetime, keep: Iterable[str] = ()
) -> DataFrame:
    """Enrich valid orders, add the validation timestamp, and select the silver columns plus those in `keep`."""
    enriched_df = add_audit_timestamp(
        enrich(drop_audit_columns(valid_df)), "validation_timestamp", validated_at
    )
    return enriched_df.selectExpr(*SILVER, *keep)
