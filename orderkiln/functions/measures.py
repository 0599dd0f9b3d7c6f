"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderkiln.schemas import TOTAL_MONEY


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, treating nulls as zero."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(amount: Column | str = "revenue_usd") -> Column:
    """Sum monetary amounts, treating nulls as zero, and cast to the type used for published totals."""
    return sum_or_zero(amount).cast(TOTAL_MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null unless `denominator` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def exact_mean(total: Column, count: Column) -> Column:
    """Return `total / count` as a decimal with enough scale to round the same way as the exact mean."""
    return F.when(count > 0, total / count.cast("decimal(19,0)"))
