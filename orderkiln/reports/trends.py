"""Sales trends. Windows run over daily, monthly or yearly aggregates, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.functions.dates import month_index
from orderkiln.functions.measures import money_total, ratio
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.validation import filter_valid_rows
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import DATE, TOTAL_MONEY


def monthly_brand_growth(silver: DataFrame) -> DataFrame:
    """Return monthly and year-to-date revenue per brand, with month-over-month and year-over-year growth.

    Growth is null unless the exact calendar month being compared against had positive revenue.
    """
    monthly_totals = (
        silver.dropna(subset="order_date")
        .groupBy("brand", F.trunc("order_date", "month").alias("month_start"))
        .agg(money_total().alias("total_revenue_usd"))
    )
    revenue = F.col("total_revenue_usd")
    brand_window = Window.partitionBy("brand").orderBy("month_number")
    ytd_window = Window.partitionBy("brand", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = (
            F.sum(revenue)
            .over(brand_window.rangeBetween(-lag_months, -lag_months))
            .cast(TOTAL_MONEY)
        )
        return ratio(revenue - prior_revenue, prior_revenue)

    with_growth = monthly_totals.withColumn(
        "month_number", month_index(F.col("month_start"))
    ).withColumns({"mom_growth": compute_growth(1), "yoy_growth": compute_growth(12)})
    ytd_revenue = (
        F.sum(revenue).over(ytd_window).cast(TOTAL_MONEY).alias("ytd_revenue_usd")
    )
    return with_growth.select(
        *monthly_totals.columns, ytd_revenue, "mom_growth", "yoy_growth"
    )


def rolling_brand_revenue(silver: DataFrame) -> DataFrame:
    """Return daily orders and revenue per brand and country, with rolling totals over 7 and 28 calendar days."""
    daily_totals = (
        silver.dropna(subset="order_date")
        .groupBy("brand", "country", "order_date")
        .agg(F.count("*").alias("day_orders"), money_total().alias("day_revenue_usd"))
    )
    window = Window.partitionBy("brand", "country").orderBy("day")

    def rolling_sum(column: str, window_days: int) -> Column:
        return F.sum(column).over(window.rangeBetween(1 - window_days, 0))

    return daily_totals.withColumn("day", F.unix_date("order_date")).select(
        *daily_totals.columns,
        rolling_sum("day_revenue_usd", 7).cast(TOTAL_MONEY).alias("revenue_7d_usd"),
        rolling_sum("day_revenue_usd", 28).cast(TOTAL_MONEY).alias("revenue_28d_usd"),
        rolling_sum("day_orders", 28).alias("orders_28d"),
    )


def weekday_channel_pattern(silver: DataFrame) -> DataFrame:
    """Return orders and revenue per sales channel and day of week."""
    weekday_totals = (
        silver.dropna(subset=["order_date", "day_of_week"])
        .groupBy("sales_channel", "day_of_week")
        .agg(
            F.count("*").alias("total_orders"),
            money_total().alias("total_revenue_usd"),
            F.count_distinct("order_date").alias("trading_days"),
        )
    )
    channel_orders = F.sum("total_orders").over(Window.partitionBy("sales_channel"))
    return weekday_totals.withColumns(
        {
            "revenue_per_day": ratio(F.col("total_revenue_usd"), F.col("trading_days")),
            "order_share": ratio(F.col("total_orders"), channel_orders),
        }
    )


def daily_order_anomalies(
    silver: DataFrame, weeks: int = 8, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Classify daily orders per country as 'spike', 'drop' or 'normal' against the same weekday in prior weeks.

    To detect outages, a day with no orders is included if the same weekday of the previous week
    had orders. Days before a country has a full lookback window are excluded.
    """
    counts = materialize(
        silver.dropna(subset=["country", "order_date"])
        .groupBy("country", F.unix_date("order_date").alias("day"))
        .agg(F.count("*").alias("total_orders"))
    )
    day = F.col("day")
    orders = F.col("total_orders")
    prior_orders = F.col("history")
    next_week_zeros = counts.select("country", day + 7, F.lit(0))
    filled_counts = (
        counts.union(next_week_zeros)
        .groupBy("country", "day")
        .agg(F.sum(orders).alias("total_orders"))
    )
    weekday_window = (
        Window.partitionBy("country", F.pmod(day, F.lit(7)))
        .orderBy(day)
        .rangeBetween(-7 * weeks, -7)
    )
    status = (
        F.when(
            (orders >= min_orders) & (orders * weeks > prior_orders * factor), "spike"
        )
        .when(
            (prior_orders >= min_orders * weeks)
            & (prior_orders > orders * weeks * factor),
            "drop",
        )
        .otherwise("normal")
    )
    return (
        filled_counts.where(day <= counts.agg(F.max(day)).scalar())
        .withColumn("first_day", F.min(day).over(Window.partitionBy("country")))
        .withColumn("history", F.coalesce(F.sum(orders).over(weekday_window), F.lit(0)))
        .where(day >= F.col("first_day") + 7 * weeks)
        .select(
            "country",
            F.date_from_unix_date(day).alias("order_date"),
            orders,
            (prior_orders / weeks).alias("expected_orders"),
            status.alias("status"),
        )
    )


def late_order_restatements(feed: DataFrame) -> DataFrame:
    """Return the orders and revenue each arrival month added to each order month, with cumulative completeness."""
    monthly_arrivals = (
        enrich(filter_valid_rows(feed))
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            F.trunc(F.col("arrived_at").cast(DATE), "month").alias("arrival_month"),
        )
        .agg(
            F.count("*").alias("added_orders"), money_total().alias("added_revenue_usd")
        )
        .where(F.col("order_month").isNotNull())
    )
    month_window = Window.partitionBy("order_month")
    cumulative_window = month_window.orderBy("arrival_month")
    return monthly_arrivals.select(
        "order_month",
        "arrival_month",
        (month_index(F.col("arrival_month")) - month_index(F.col("order_month"))).alias(
            "lag_months"
        ),
        "added_orders",
        "added_revenue_usd",
        F.sum("added_revenue_usd")
        .over(cumulative_window)
        .cast(TOTAL_MONEY)
        .alias("known_revenue_usd"),
        (
            F.sum("added_orders").over(cumulative_window)
            / F.sum("added_orders").over(month_window)
        ).alias("known_share"),
    )
