"""Recommend the discount with the highest expected revenue for each offer (model, channel and country).

Units per order are assumed to be linear in the discount. Most offers have too few orders for an
independent fit, so estimates are partially pooled: an offer is shrunk towards its model, a model
towards its brand, and a brand towards the global fit. Sales data cannot show which orders a
discount attracted, so recommendations are biased towards low discounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.measures import ratio, sum_or_zero
from orderkiln.operators.lookup import join_lookup
from orderkiln.runtime.scratch import SizedDataFrame, materialize_with_size
from orderkiln.schemas import PERCENT

MODEL_KEYS = ["brand", "model_name"]
OFFER_KEYS = [*MODEL_KEYS, "sales_channel", "country"]

# Per-order expressions whose means determine the linear fit and the typical price.
_MOMENTS = {
    "discount": "double(discount_percent)",
    "units": "double(units_sold)",
    "discount_squared": "double(discount_percent) * discount_percent",
    "discount_units": "double(discount_percent) * units_sold",
    "log_price": "ln(base_price_usd)",
}
_VARIANCE_EPSILON = 1e-6


def discount_recommendation(
    silver_df: DataFrame,
    candidate_discounts: Sequence[int] = (0, 5, 10, 15, 20, 25, 30),
    bulk_threshold: int = 10,
    prior_orders: int = 1000,
) -> DataFrame:
    """Return each offer's current discount and the best of `candidate_discounts`, the lowest on a tie.

    The fit excludes returns, free orders and orders without a positive price. An order exceeding
    `bulk_threshold` units by a factor of n has weight 1 / n, so bulk orders count but a single one
    cannot dominate the fit. At each level, the prior has the weight of `prior_orders` orders.
    """
    mean = F.col("mean")
    slope = F.col("units_per_discount_point")
    variance = mean["discount_squared"] - mean["discount"] * mean["discount"]
    covariance = mean["discount_units"] - mean["discount"] * mean["units"]
    fits_df = _with_pooled_means(
        _aggregate_offers(silver_df, bulk_threshold), prior_orders
    ).withColumns(
        {
            "units_per_discount_point": F.when(
                variance > _VARIANCE_EPSILON, covariance / variance
            ).otherwise(0.0),
            "current_discount_percent": F.coalesce(
                _unpooled_mean("discount"), mean["discount"]
            ),
        }
    )

    def estimate_revenue(percent: Column) -> Column:
        units = F.greatest(
            mean["units"] + slope * (percent - mean["discount"]), F.lit(0.0)
        )
        return F.col("typical_price_usd") * (1 - percent / 100) * units

    sort_keys = F.transform(
        F.lit(list(candidate_discounts)),
        lambda x: F.struct(-estimate_revenue(x), x.alias("percent")),
    )
    return fits_df.withColumn("best", F.array_min(sort_keys)["percent"]).select(
        *OFFER_KEYS,
        "evidence_orders",
        "typical_price_usd",
        slope,
        "current_discount_percent",
        estimate_revenue(F.col("current_discount_percent")).alias(
            "current_revenue_per_order_usd"
        ),
        F.col("best").cast(PERCENT).alias("recommended_discount_percent"),
        estimate_revenue(F.col("best")).alias("expected_revenue_per_order_usd"),
    )


def _aggregate_offers(silver_df: DataFrame, bulk_threshold: int) -> DataFrame:
    is_eligible = F.expr(
        "units_sold > 0 AND base_price_usd > 0 AND discount_percent >= 0 AND discount_percent < 100"
    )
    weight = bulk_threshold / F.greatest("units_sold", F.lit(bulk_threshold))
    terms = {"weight": weight} | {
        name: weight * F.expr(sql) for name, sql in _MOMENTS.items()
    }
    sums = [
        sum_or_zero(F.when(is_eligible, term)).alias(name)
        for name, term in terms.items()
    ]
    return (
        silver_df.dropna(subset=OFFER_KEYS)
        .groupBy(OFFER_KEYS)
        .agg(F.count_if(is_eligible).alias("evidence_orders"), *sums)
    )


def _unpooled_mean(name: str) -> Column:
    return ratio(F.col(name), F.col("weight"))


def _with_pooled_means(offer_sums_df: DataFrame, prior_orders: int) -> DataFrame:
    """Add `mean`, each offer's moments shrunk towards its parent levels, and its model's typical price."""
    # Brands and models are rollups of the offers, so the size of the offers is an upper bound for both.
    offers_df, size_bytes = materialize_with_size(offer_sums_df)
    totals = [F.sum(name).alias(name) for name in ("weight", *_MOMENTS)]
    weight = F.col("weight") + prior_orders
    pooled_means = F.struct(
        *[
            ((F.col(name) + F.col("prior")[name] * prior_orders) / weight).alias(name)
            for name in _MOMENTS
        ]
    )
    price = F.exp(F.coalesce(_unpooled_mean("log_price"), "prior.log_price")).alias(
        "typical_price_usd"
    )

    global_means_df = offers_df.agg(*totals).select(
        F.struct(*[_unpooled_mean(name).alias(name) for name in _MOMENTS])
    )
    brands_df = (
        offers_df.groupBy("brand")
        .agg(*totals)
        .withColumn("prior", global_means_df.scalar())
    )
    brand_priors = SizedDataFrame(
        brands_df.select("brand", pooled_means.alias("prior")), size_bytes
    )
    models_df = join_lookup(
        offers_df.groupBy(MODEL_KEYS).agg(*totals), brand_priors, ["brand"]
    )
    model_priors = SizedDataFrame(
        models_df.select(*MODEL_KEYS, price, pooled_means.alias("prior")), size_bytes
    )
    return join_lookup(offers_df, model_priors, MODEL_KEYS).withColumn(
        "mean", pooled_means
    )
