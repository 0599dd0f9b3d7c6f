"""Regress units per order on discount, controlling for list price."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIT_SCHEMA = "intercept double, units_per_discount_point double, units_per_usd double, r_squared double"

# Sums are named after their variables: d is the discount, p the price and u the units.
_VARIABLES = {
    "d": "discount_percent",
    "p": "base_price_usd",
    "u": "cast(units_sold AS decimal(10,0))",
}


def discount_response_fit(silver_df: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a least-squares regression of units on discount and list price per brand, excluding returns.

    Spark aggregates each brand to nine exact sums. The normal equations are solved in rational
    arithmetic, which detects a singular system exactly; the fit columns are then null.
    """
    terms = {name: F.expr(sql) for name, sql in _VARIABLES.items()}
    terms |= {
        a + b: terms[a] * terms[b]
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    }
    sums = F.struct(
        *[F.sum(term.cast("decimal(38,8)")).alias(name) for name, term in terms.items()]
    )
    return (
        silver_df.dropna(subset=["brand", "discount_percent"])
        .where("base_price_usd > 0 AND units_sold > 0")
        .groupBy("brand")
        .agg(F.count("*").alias("order_count"), sums.alias("sums"))
        .where(F.col("order_count") >= min_orders)
        .withColumn("fit", _solve_normal_equations("order_count", "sums"))
        .select("brand", "order_count", "fit.*")
    )


def _solve_normal_equations(count_col: str, sums_col: str) -> Column:
    @F.udf(_FIT_SCHEMA, useArrow=True)
    def solve(n, row):
        sums = {name: Fraction(value) for name, value in row.asDict().items()}
        pairs = combinations_with_replacement("dpu", 2)
        dd, dp, du, pp, pu, uu = (sums[a + b] - sums[a] * sums[b] / n for a, b in pairs)
        if not (determinant := dd * pp - dp * dp):
            return None
        discount_coef = (du * pp - pu * dp) / determinant
        price_coef = (pu * dd - du * dp) / determinant
        intercept = (sums["u"] - discount_coef * sums["d"] - price_coef * sums["p"]) / n
        r_squared = float((discount_coef * du + price_coef * pu) / uu) if uu else None
        return float(intercept), float(discount_coef), float(price_coef), r_squared

    return solve(count_col, sums_col)
