"""Cluster shoe models into segments by price, discount and online share."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.measures import exact_mean
from orderkiln.runtime.scratch import materialize
from orderkiln.runtime.session import run_concurrently

FEATURE_COLUMNS = ["mean_price", "mean_discount", "online_share"]


def build_model_profiles(silver_df: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute the clustering features of each shoe model with at least `min_orders` priced orders."""
    order_count = F.count("*")
    discount = F.col("discount_percent").cast("decimal(8,2)")
    profiles_df = (
        silver_df.dropna(
            subset=["brand", "model_name", "base_price_usd", "discount_percent"]
        )
        .groupBy("brand", "model_name")
        .agg(
            exact_mean(F.sum("base_price_usd"), order_count)
            .cast("double")
            .alias("mean_price"),
            exact_mean(F.sum(discount), order_count)
            .cast("double")
            .alias("mean_discount"),
            (F.count_if(F.col("sales_channel") == "Online") / order_count).alias(
                "online_share"
            ),
            order_count.alias("orders"),
        )
    )
    return profiles_df.where(F.col("orders") >= min_orders).drop("orders")


def model_segments(
    silver_df: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each shoe model's features and `segment_id`, using k-means on the standardised features.

    k-means can converge to a poor local optimum, so it runs with several seeds and the fit with
    the lowest training cost is kept.
    """
    profiles_df = materialize(build_model_profiles(silver_df))
    if profiles_df.select(FEATURE_COLUMNS).distinct().count() < 2:
        return profiles_df.withColumn("segment_id", F.lit(0))
    vectors_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="traits"
    ).transform(profiles_df)
    scaled_df = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=1e-3,
        predictionCol="segment_id",
    )
    fit_jobs = {
        f"seed {seed}": partial(kmeans.fit, scaled_df, {kmeans.seed: seed})
        for seed in range(num_restarts)
    }
    best_model = min(
        run_concurrently(silver_df.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).select(*profiles_df.columns, "segment_id")
