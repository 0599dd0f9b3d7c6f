"""Exact price arithmetic.

Inputs must have their declared decimal types, so that no product exceeds 38 digits of precision.
Intermediate results are unrounded, so each final amount is rounded only once, by `to_money`.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderkiln.schemas import MONEY


def percent_of(amount: Column, percent: Column) -> Column:
    """Return the given percentage of an amount. Multiplying by 0.01 avoids the precision loss of division."""
    return amount * percent * F.lit(Decimal("0.01"))


def apply_discount(price: Column, percent: Column) -> Column:
    """Return the price after a percentage discount."""
    return percent_of(price, F.lit(Decimal(100)) - percent)


def to_money(amount: Column) -> Column:
    """Round half away from zero to four decimal places. Return null on overflow."""
    return amount.try_cast(MONEY)
