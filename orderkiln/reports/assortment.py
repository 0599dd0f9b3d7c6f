"""Sales reports by brand, model, size, discount, payment method and order value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.functions.measures import money_total, ratio, sum_or_zero
from orderkiln.operators.lookup import join_lookup
from orderkiln.operators.ordered import OrderedGroups, group_total, running_total
from orderkiln.operators.ranking import exact_percentiles, top_n_per_group
from orderkiln.schemas import DOCUMENTED_VALUES

MODEL = ["brand", "model_name"]
DISCOUNT_BAND_LIMITS = (10, 20, 30)
ABC_LIMITS_PERCENT = {"A": 80, "B": 95}


def brand_market_share(silver: DataFrame) -> DataFrame:
    """Return each brand's revenue share, rank and prior-year share per country and year."""
    keys = ["country", "year", "brand"]
    brand_totals = (
        silver.dropna(subset=keys)
        .groupBy(keys)
        .agg(money_total().alias("total_revenue_usd"))
    )
    revenue = F.col("total_revenue_usd")
    market_window = Window.partitionBy("country", "year")
    prior_year_window = (
        Window.partitionBy("country", "brand")
        .orderBy(F.col("year").cast("long"))
        .rangeBetween(-1, -1)
    )
    return brand_totals.withColumns(
        {
            "revenue_share": ratio(revenue, F.sum(revenue).over(market_window)),
            "revenue_rank": F.rank().over(market_window.orderBy(revenue.desc())),
        }
    ).withColumn("previous_share", F.max("revenue_share").over(prior_year_window))


def top_models_by_country(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top models by revenue per country and year, breaking ties by brand and model name."""
    market_keys = ["country", "year"]
    aggregations = {
        "total_revenue_usd": money_total(),
        "total_units_sold": sum_or_zero("units_sold"),
        "total_orders": F.count("*"),
    }
    model_totals = (
        silver.dropna(subset=market_keys + MODEL)
        .groupBy(market_keys + MODEL)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    top_models = top_n_per_group(
        model_totals,
        market_keys,
        [F.desc("total_revenue_usd"), *MODEL],
        limit,
        "model_rank",
    )
    return top_models.select(*market_keys, "model_rank", *MODEL, *aggregations)


def model_abc_classes(silver: DataFrame) -> DataFrame:
    """Rank models with positive revenue in descending order and assign ABC classes.

    A model's class depends on the cumulative revenue share of the models ranked above it.
    """
    revenue = F.col("total_revenue_usd")
    cumulative = F.col("so_far")
    total = F.col("total")
    model_totals = (
        silver.dropna(subset=MODEL)
        .groupBy(MODEL)
        .agg(money_total().alias("total_revenue_usd"))
    )
    ranked = OrderedGroups.of(
        model_totals.where(revenue > 0).withColumn("falling", -revenue),
        [],
        ["falling", *MODEL],
    ).with_columns(
        model_rank=running_total(F.lit(1)),
        so_far=running_total(revenue),
        total=group_total(revenue),
    )
    classes = [
        F.when((cumulative - revenue) * 100 < total * limit, name)
        for name, limit in ABC_LIMITS_PERCENT.items()
    ]
    return ranked.rows.select(
        *MODEL,
        revenue,
        "model_rank",
        ratio(cumulative, total).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def discount_band_performance(silver: DataFrame) -> DataFrame:
    """Return sales totals and the total discount amount per brand and discount band."""
    discount = F.coalesce("discount_percent", F.lit(0))
    band = F.when(discount == 0, "none")
    for limit in DISCOUNT_BAND_LIMITS:
        band = band.when(discount.between(0, limit), f"up to {limit}")
    band_totals = silver.groupBy(
        "brand", band.otherwise("other").alias("discount_band")
    ).agg(
        F.count("*").alias("total_orders"),
        sum_or_zero("units_sold").alias("total_units_sold"),
        money_total().alias("total_revenue_usd"),
        sum_or_zero(F.col("discount_amount") * F.col("units_sold"))
        .cast("decimal(38,4)")
        .alias("discount_given_usd"),
    )
    brand_order_count = F.sum("total_orders").over(Window.partitionBy("brand"))
    return band_totals.withColumn(
        "order_share", F.col("total_orders") / brand_order_count
    )


def size_curve(silver: DataFrame) -> DataFrame:
    """Return each shoe size's share of units per brand, category and gender, excluding returns."""
    keys = ["brand", "category", "gender"]
    size_totals = (
        silver.where(F.col("size").isNotNull() & (F.col("units_sold") > 0))
        .groupBy(*keys, "size")
        .agg(F.sum("units_sold").alias("total_units_sold"))
    )
    units = F.col("total_units_sold")
    window = Window.partitionBy(keys)
    return size_totals.withColumns(
        {
            "unit_share": units / F.sum(units).over(window),
            "cumulative_share": F.sum(units).over(window.orderBy("size"))
            / F.sum(units).over(window),
            "is_top_size": F.row_number().over(window.orderBy(units.desc(), "size"))
            == 1,
        }
    )


def payment_mix_by_segment(silver: DataFrame) -> DataFrame:
    """Pivot order counts by payment method for each country, channel and income level."""
    method = F.col("payment_method")
    known_methods = DOCUMENTED_VALUES["payment_method"]
    return silver.groupBy("country", "sales_channel", "customer_income_level").agg(
        *[
            F.count_if(method == name).alias(f"{name.lower().replace(' ', '_')}_orders")
            for name in known_methods
        ],
        (F.count("*") - F.count_if(method.isin(*known_methods))).alias("other_orders"),
        F.count("*").alias("total_orders"),
        money_total().alias("total_revenue_usd"),
    )


def order_value_percentiles(
    silver: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return exact percentiles of order revenue per brand, without interpolation."""
    percentile_columns = {
        f"p{percentile}_usd": percentile for percentile in percentiles
    }
    return exact_percentiles(
        silver, ["brand"], "revenue_usd", percentile_columns, "order_count"
    )


def list_price_outliers(
    silver: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Return orders whose list price is more than `factor` times above or below the model's yearly median."""
    keys = [*MODEL, "year"]
    price = F.col("base_price_usd")
    median = F.col("median_price_usd")
    order_prices = silver.select("order_id", *keys, price).dropna(
        subset=[*keys, "base_price_usd"]
    )
    medians = exact_percentiles(
        order_prices, keys, "base_price_usd", {"median_price_usd": 50}, "group_orders"
    )
    baselines = medians.where((F.col("group_orders") >= min_orders) & (median > 0))
    return (
        join_lookup(order_prices, baselines, keys)
        .where((price > median * factor) | (price * factor < median))
        .select(
            *order_prices.columns,
            median,
            "group_orders",
            ratio(price, median).alias("price_ratio"),
        )
    )
