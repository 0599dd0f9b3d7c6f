"""Tests that validate the models against holdout data, NumPy, and orders with known results."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderkiln.models.forecast import brand_orders_forecast
from orderkiln.models.imputation import impute_channels, predict_ratings
from orderkiln.models.recommendation import discount_recommendation
from orderkiln.models.response import discount_response_fit
from orderkiln.models.segments import FEATURE_COLUMNS, model_segments
from orderkiln.schemas import SILVER
from orderkiln.sources.dataset import read_silver
from tests.orders import order, silver
from tests.support import make_df, collect_sorted

CUTOFF = date(2025, 1, 1)


@pytest.fixture
def orders(spark, medium_data):
    return read_silver(spark, medium_data)


def make_sales(spark, rows):
    """Build orders from (brand, discount, price, units) tuples, with a fixed model name, channel and country."""
    offer = {"model_name": "Racer", "sales_channel": "Online", "country": "Avalon"}
    columns = ("brand", "discount_percent", "base_price_usd", "units_sold")
    return make_df(
        spark,
        SILVER,
        [
            offer | dict(zip(columns, (b, Decimal(d), Decimal(p), u)))
            for b, d, p, u in rows
        ],
    )


def overwrite_holdout_column(orders, column, value):
    is_holdout = (F.col("order_date") >= CUTOFF) & F.col(column).isNotNull()
    return orders.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(orders):
    forecast = collect_sorted(brand_orders_forecast(orders, 2025))
    monthly_counts = {
        (b, m): n
        for b, m, n in orders.groupBy("brand", F.trunc("order_date", "month"))
        .count()
        .collect()
    }
    assert len(forecast) == 16 * 12
    assert all(
        actual == monthly_counts.get((brand, month), 0) and predicted >= 0
        for brand, month, actual, predicted in forecast
    )
    baseline_error = sum(
        abs(actual - monthly_counts.get((brand, month.replace(year=2024)), 0))
        for brand, month, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
        <= 0.85 * baseline_error
    )
    train_only_forecast = collect_sorted(
        brand_orders_forecast(orders.where(F.col("order_date") < CUTOFF), 2025)
    )
    assert [row[3] for row in train_only_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_forecast_is_zero_for_inactive_brand(spark):
    history = [
        order("A", order_date=f"01/{month}/{year}")
        for year in (2010, 2011)
        for month in range(1, 13)
    ]
    short_history = [record | {"brand": "Young"} for record in history[1:]]
    forecast = brand_orders_forecast(silver(spark, *history, *short_history), 2025)
    assert collect_sorted(forecast) == [
        ("Alpha", date(2025, month, 1), 0, 0.0) for month in range(1, 13)
    ]


def test_discount_response_fit_matches_numpy_lstsq(orders):
    valid_pdf = (
        orders.where("base_price_usd > 0 AND units_sold > 0")
        .dropna(subset="discount_percent")
        .toPandas()
    )
    expected = []
    for brand, group in valid_pdf.groupby("brand"):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.discount_percent, group.base_price_usd]
            ).astype(float)
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group.units_sold)
            expected.append(
                (
                    brand,
                    len(group),
                    *coefficients,
                    1 - rss / (group.units_sold.var(ddof=0) * len(group)),
                )
            )
    assert collect_sorted(discount_response_fit(orders)) == [
        pytest.approx(row) for row in expected
    ]


def test_degenerate_fit_returns_nulls(spark):
    rows = [("constant price", n, "19.99", 1 + n % 3) for n in range(30)]
    rows += [
        ("collinear", n, Decimal("0.1") * n + 10**10, 1 + n % 3) for n in range(30)
    ]
    rows += [("constant units", n, 1 + n * n, 2) for n in range(30)]
    assert collect_sorted(discount_response_fit(make_sales(spark, rows))) == [
        ("collinear", 30, None, None, None, None),
        ("constant price", 30, None, None, None, None),
        ("constant units", 30, 2.0, 0.0, 0.0, None),
    ]


def test_discounts_are_recommended_only_when_they_increase_revenue(spark):
    # With units = 3 + d / 20, revenue peaks at discount d = 20; with constant units, it peaks at d = 0.
    rows = [("Elastic", d, 100, 3 + d // 20) for d in (0, 20, 40)] + [
        ("Rigid", d, 100, 3) for d in (0, 20, 40)
    ]
    recommendations = discount_recommendation(make_sales(spark, rows * 2000))
    assert collect_sorted(
        recommendations,
        "brand",
        "recommended_discount_percent",
        "expected_revenue_per_order_usd",
    ) == [
        ("Elastic", 20, pytest.approx(320, rel=0.01)),
        ("Rigid", 0, pytest.approx(300, rel=0.01)),
    ]


def test_recommended_discounts_agree_with_holdout_revenue_slopes(orders):
    join_keys = ["brand", "model_name", "sales_channel", "country"]
    recommendations = discount_recommendation(
        orders.where(F.col("order_date") < CUTOFF)
    )
    holdout_df = orders.where(
        (F.col("order_date") >= CUTOFF) & F.col("units_sold").between(1, 10)
    ).join(recommendations, join_keys)
    normalized_revenue = F.col("units_sold") * (100 - F.col("discount_percent"))
    discount_groups = holdout_df.where("discount_percent <= 30").groupBy(
        F.col("recommended_discount_percent") >= 15
    )
    (_, low_discount_slope), (_, high_discount_slope) = collect_sorted(
        discount_groups.agg(F.regr_slope(normalized_revenue, "discount_percent"))
    )
    assert low_discount_slope < 0 < high_discount_slope


def test_segment_clusters_are_compact_and_converged(orders):
    segments_pdf = model_segments(orders).toPandas()
    points = (
        (segments_pdf[FEATURE_COLUMNS] - segments_pdf[FEATURE_COLUMNS].mean())
        / segments_pdf[FEATURE_COLUMNS].std(ddof=0)
    ).to_numpy()
    assert set(segments_pdf.segment_id) == {0, 1, 2, 3}
    centroids = np.array(
        [
            points[segments_pdf.segment_id == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment_id).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(points)), segments_pdf.segment_id].sum()
        <= 0.6 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "prices",
    [[10], [10, 10, 20], [10] * 300 + [11, 12, 10**9], [10] * 300 + [11, 10**4, 10**7]],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, prices):
    rows = [(f"brand {n}", 0, price, 1) for n, price in enumerate(prices)] * 5
    segments = collect_sorted(
        model_segments(make_sales(spark, rows))
        .select("mean_price", "segment_id")
        .distinct()
    )
    assert (
        len({segment for _, segment in segments}) == len(segments) == len(set(prices))
    )


def test_rating_predictions_beat_mean_baseline_without_leakage(orders):
    mean_rating = float(
        orders.where(F.col("order_date") < CUTOFF)
        .agg(F.avg("customer_rating"))
        .first()[0]
    )
    predictions = collect_sorted(predict_ratings(orders, CUTOFF))
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None], dtype=float
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.7 * np.linalg.norm(
        actual - mean_rating
    )
    masked_predictions = collect_sorted(
        predict_ratings(
            overwrite_holdout_column(orders, "customer_rating", Decimal(1)), CUTOFF
        )
    )
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predictions]
    )


def test_channel_imputation_beats_class_prior_baseline_without_leakage(orders):
    orders = orders.where(
        "sales_channel IS NULL OR sales_channel IN ('Online', 'Retail Store')"
    )
    is_online = (F.col("sales_channel") == "Online").cast("int")
    online_prior = (
        orders.where(F.col("order_date") < CUTOFF).agg(F.avg(is_online)).first()[0]
    )
    predictions = collect_sorted(impute_channels(orders, CUTOFF))
    assert all(
        (probability >= 0.5) == (channel == "Online")
        for _, _, probability, channel in predictions
    )
    actual, predicted = np.array(
        [(row[1] == "Online", row[2]) for row in predictions if row[1]]
    ).T
    assert np.mean((actual - predicted) ** 2) <= 0.65 * np.mean(
        (actual - online_prior) ** 2
    )
    masked_predictions = collect_sorted(
        impute_channels(
            overwrite_holdout_column(orders, "sales_channel", "Online"), CUTOFF
        )
    )
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predictions]
    )


def test_predictions_stay_in_range_for_edge_case_orders(spark, awkward_data):
    orders = read_silver(spark, awkward_data)
    assert all(
        -9.99 <= row.predicted_rating <= 9.99
        for row in predict_ratings(orders, CUTOFF).collect()
    )
    assert all(
        0 <= row.online_probability <= 1
        for row in impute_channels(orders, CUTOFF).collect()
    )


@pytest.mark.parametrize(
    ("training", "rating", "online"), [([], None, 0.5), ([order("A")], 4.0, 1.0)]
)
def test_predictions_with_empty_or_constant_training_data(
    spark, training, rating, online
):
    orders = silver(
        spark,
        *training,
        order("B", brand="Unseen", customer_rating=None, sales_channel=None),
    )
    assert collect_sorted(predict_ratings(orders, CUTOFF)) == [("B", None, rating)]
    assert collect_sorted(impute_channels(orders, CUTOFF)) == [
        ("B", None, online, "Online")
    ]


def test_constant_features_predict_mean_label(spark):
    unlabeled = order("C", customer_rating=None, sales_channel=None)
    orders = silver(
        spark,
        order("A"),
        order("B", customer_rating="5", sales_channel="Retail Store"),
        unlabeled,
    )
    assert predict_ratings(orders, CUTOFF).first().predicted_rating == pytest.approx(
        4.5
    )
    assert impute_channels(orders, CUTOFF).first().online_probability == pytest.approx(
        0.5
    )


def test_six_year_old_history_affects_forecast(spark):
    history = [
        order("A", order_date=f"01/{month}/{year}")
        for year in range(2019, 2025)
        for month in range(1, 13)
    ]
    flat_forecast, declining_forecast = (
        brand_orders_forecast(silver(spark, *history, *extra_orders), 2025)
        for extra_orders in ([], history[:12])
    )
    assert (
        declining_forecast.first().forecast_orders < 0.95
        and flat_forecast.first().forecast_orders == pytest.approx(1)
    )


def test_rarest_of_300_categories_affects_prediction(spark):
    channels = ["Online", "Retail Store"] * 6
    common_orders = [
        order("A", country=f"land {n}", sales_channel=channel)
        for n in range(299)
        for channel in channels
    ]
    unlabeled = [
        order(country, country=country, sales_channel=None)
        for country in ("land 0", "rare")
    ]
    predictions = impute_channels(
        silver(spark, *common_orders, *[order("B", country="rare")] * 11, *unlabeled),
        CUTOFF,
    )
    (_, common_probability), (_, rare_probability) = collect_sorted(
        predictions, "order_id", "online_probability"
    )
    assert rare_probability > common_probability + 0.1


def test_bulk_order_outlier_is_counted_with_limited_influence(spark):
    recommendation = discount_recommendation(
        make_sales(spark, [("Alpha", 0, 100, 1)] * 100 + [("Alpha", 0, 100, 1000)])
    ).first()
    assert (
        recommendation.evidence_orders,
        recommendation.expected_revenue_per_order_usd,
    ) == (101, pytest.approx(11_000 / 100.01))
