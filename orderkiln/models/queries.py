"""Query entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderkiln.models import forecast, imputation, recommendation, response, segments
from orderkiln.sources.dataset import read_silver

HOLDOUT_START_DATE = date(2025, 1, 1)


def brand_orders_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_START_DATE.year
) -> DataFrame:
    """Return each brand's forecast and actual monthly orders for a year."""
    return forecast.brand_orders_forecast(read_silver(spark, data_dir), year)


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each brand's units per order on discount, controlling for list price."""
    return response.discount_response_fit(read_silver(spark, data_dir))


def discount_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the discount with the highest expected revenue for each model, channel and country."""
    return recommendation.discount_recommendation(read_silver(spark, data_dir))


def model_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoe models into four segments by price, discount and online share."""
    return segments.model_segments(read_silver(spark, data_dir))


def rating_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict customer ratings for unrated, undated and holdout orders."""
    return imputation.predict_ratings(read_silver(spark, data_dir), cutoff)


def missing_channel_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the sales channel of orders missing one, and of holdout orders."""
    return imputation.impute_channels(read_silver(spark, data_dir), cutoff)
