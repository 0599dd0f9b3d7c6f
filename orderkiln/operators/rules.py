"""Declarative data quality rules for orders.

Rules treat only null as missing, so raw text must pass through `nullify_missing_tokens` first.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.coercion import try_cast_column
from orderkiln.operators.dedup import IS_DUPLICATE
from orderkiln.schemas import NUMBERS


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows for which `broken` is true. It is skipped if `column` is absent."""

    reason: str
    column: str
    broken: Callable[[DataFrame], Column]

    def only_where(self, condition: Column) -> "Rule":
        """Return a copy of this rule that applies only to rows matching `condition`."""
        return Rule(self.reason, self.column, lambda df: condition & self.broken(df))


def reject_repeats(column: str) -> Rule:
    """Reject rows that `flag_duplicates` has flagged as later occurrences of their key."""
    return Rule(f"duplicate {column}", column, lambda df: F.col(IS_DUPLICATE))


def reject_missing(column: str) -> Rule:
    """Reject missing values."""
    return Rule(f"missing {column}", column, lambda df: F.col(column).isNull())


def reject_non_numeric(column: str, missing_too: bool = True) -> Rule:
    """Reject values that cannot be cast to the column's numeric type, and nulls if `missing_too`."""

    def is_invalid(df: DataFrame) -> Column:
        cast_is_null = try_cast_column(df, column, NUMBERS[column]).isNull()
        return cast_is_null if missing_too else F.col(column).isNotNull() & cast_is_null

    return Rule(f"non-numeric value in {column}", column, is_invalid)


def reject_out_of_range(column: str, low: int, high: int) -> Rule:
    """Reject numbers outside the inclusive range `low` to `high`. Null and non-numeric values pass.

    Checks the distance from the midpoint, because Spark would otherwise parse the string once per bound.
    """
    midpoint = (low + high) / 2
    half_width = (high - low) / 2
    return Rule(
        f"invalid {column} (outside {low}-{high})",
        column,
        lambda df: F.abs(
            try_cast_column(df, column, NUMBERS[column]).cast("double") - midpoint
        )
        > half_width,
    )


DUPLICATE = reject_repeats("order_id")
REQUIRED_VALUES = (
    reject_missing("order_id"),
    reject_missing("brand"),
    reject_missing("units_sold"),
)
REQUIRED_NUMBERS = (
    reject_non_numeric("units_sold", missing_too=False),
    reject_non_numeric("base_price_usd"),
)
DISCOUNT_RANGE = reject_out_of_range("discount_percent", 0, 100)

# Row-level rules check only a row's own values, so a duplicate can still pass them.
ROW_LEVEL_RULES = (*REQUIRED_VALUES, *REQUIRED_NUMBERS, DISCOUNT_RANGE)
ORDER_RULES = (DUPLICATE, *ROW_LEVEL_RULES)
