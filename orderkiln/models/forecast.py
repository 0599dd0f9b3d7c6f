"""Forecast monthly orders as a per-brand linear trend times a seasonal index pooled across brands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.functions.dates import month_index
from orderkiln.functions.measures import ratio
from orderkiln.runtime.scratch import materialize

_VARIANCE_EPSILON = 1e-6


def brand_orders_forecast(
    silver: DataFrame, year: int, min_months: int = 24, half_life: int = 60
) -> DataFrame:
    """Return forecast and actual orders per brand for each month of `year`, fitted on earlier years only.

    Brands need orders in at least `min_months` earlier months. The seasonal index is pooled because a
    single brand's monthly counts are too noisy: it is the ratio of all brands' orders to their linear
    trends. Each brand's trend is then refitted on deseasonalised orders. The full history is used,
    with exponentially decaying weights that halve every `half_life` months.
    """
    forecast_start = year * 12
    month_offset = F.col("month") - forecast_start
    orders = F.col("orders")
    is_historical = month_offset < 0
    weight = F.pow(F.lit(2.0), month_offset / half_life)
    monthly_orders = materialize(
        _build_dense_monthly_orders(silver, forecast_start, min_months)
    )

    def fit_trend(values: Column) -> Column:
        brand_window = Window.partitionBy("brand")
        sample_weight = F.when(is_historical & values.isNotNull(), weight)

        def weighted_mean(column: Column) -> Column:
            return ratio(
                F.sum(sample_weight * column).over(brand_window),
                F.sum(sample_weight).over(brand_window),
            )

        variance = weighted_mean(month_offset**2) - weighted_mean(month_offset) ** 2
        slope = F.when(
            variance > _VARIANCE_EPSILON,
            (
                weighted_mean(month_offset * values)
                - weighted_mean(month_offset) * weighted_mean(values)
            )
            / variance,
        )
        return F.greatest(
            weighted_mean(values)
            + F.zeroifnull(slope) * (month_offset - weighted_mean(month_offset)),
            F.lit(0.0),
        )

    seasonality_df = (
        monthly_orders.withColumn("trend", fit_trend(orders))
        .where(is_historical)
        .groupBy("month_of_year")
        .agg(
            ratio(F.sum(weight * orders), F.sum(weight * F.col("trend"))).alias(
                "season"
            )
        )
    )
    seasonal_index = F.coalesce("season", F.lit(1.0))
    return (
        monthly_orders.join(F.broadcast(seasonality_df), "month_of_year", "left")
        .withColumn(
            "forecast_orders", fit_trend(ratio(orders, seasonal_index)) * seasonal_index
        )
        .where(~is_historical)
        .select(
            "brand",
            F.make_date(F.lit(year), "month_of_year", F.lit(1)).alias("month_start"),
            orders.alias("actual_orders"),
            "forecast_orders",
        )
    )


def _build_dense_monthly_orders(
    silver: DataFrame, forecast_start: int, min_months: int
) -> DataFrame:
    """Count orders per eligible brand and month through the end of the forecast year, zero-filling gaps."""
    month = F.col("month")
    monthly_counts = (
        silver.dropna(subset=["brand", "order_date"])
        .groupBy("brand", month_index(F.col("order_date")).alias("month"))
        .count()
    )
    # Each brand's map stays small: one entry per calendar month, regardless of order volume.
    brand_history = monthly_counts.groupBy("brand").agg(
        F.count_if(month < forecast_start).alias("active_months"),
        F.min(month).alias("since"),
        F.map_from_entries(F.collect_list(F.struct(month, "count"))).alias("by_month"),
    )
    return (
        brand_history.where(F.col("active_months") >= min_months)
        .withColumn("month", F.explode(F.sequence("since", F.lit(forecast_start + 11))))
        .select(
            "brand",
            month,
            (month % 12 + 1).alias("month_of_year"),
            F.coalesce(F.try_element_at("by_month", month), F.lit(0)).alias("orders"),
        )
    )
