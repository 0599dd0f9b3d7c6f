"""Impute missing customer ratings and sales channels.

Both models train on orders before a cutoff date and also score the labelled orders from that date
on, so every result includes a holdout set for evaluation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.lookup import join_lookup
from orderkiln.runtime.scratch import materialize

ONLINE, RETAIL = "Online", "Retail Store"
RATING_ATTRIBUTES = ("brand", "category", "sales_channel", "customer_income_level")
CHANNEL_ATTRIBUTES = ("payment_method", "country", "day_of_week", "brand", "category")

# The most frequent attribute values are one-hot encoded. The rest are hashed into shared buckets.
_OWN_COEFFICIENTS, _SHARED_COEFFICIENTS = 256, 64
# Ridge penalty, expressed as a pseudo-count of orders in which a value has no effect.
_PRIOR_ORDERS = 5


class AttributeModel:
    """A generalised linear model that predicts `label` from categorical attributes and a yearly trend.

    Orders with identical features are aggregated into one weighted example, which gives the same
    fit as training on individual orders. Predictions are clipped to the range of the training
    labels, and are null if there are no labels.
    """

    def __init__(
        self, train_df: DataFrame, attributes: Sequence[str], family: str, cutoff: date
    ):
        self._attributes = attributes
        self._cutoff = cutoff
        grouped_df = materialize(
            train_df.groupBy(
                *attributes, F.trunc("order_date", "year").alias("order_date")
            ).agg(
                F.count("*").alias("orders"),
                F.avg("label").alias("label"),
                F.min("label").alias("low"),
                F.max("label").alias("high"),
            )
        )
        order_count, self._low, self._high = grouped_df.agg(
            F.sum("orders"), F.min("low"), F.max("high")
        ).first()
        self._fitted = (
            _fit(self._with_inputs(grouped_df), order_count, family)
            if self._low != self._high
            else None
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to the orders."""
        if self._fitted is None:
            return df.withColumn("prediction", F.lit(self._low).cast("double"))
        scored_df = self._fitted.transform(self._with_inputs(df))
        return scored_df.select(
            *df.columns, self.within_range(F.col("prediction")).alias("prediction")
        )

    def within_range(self, value: Column) -> Column:
        """Clip a value to the range of the training labels."""
        return F.least(F.greatest(value, F.lit(self._low)), F.lit(self._high))

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        tokens = F.array(
            *[F.concat_ws("=", F.lit(name), name) for name in self._attributes]
        )
        year_offset = F.coalesce(F.year("order_date") - self._cutoff.year, F.lit(0))
        return df.withColumns({"_values": tokens, "_years": year_offset})


def _fit(train_df: DataFrame, order_count: int, family: str) -> PipelineModel:
    counts_df = (
        train_df.withColumn("value", F.explode("_values"))
        .groupBy("value")
        .agg(F.sum("orders").alias("n"))
    )
    vocabulary = [
        row.value
        for row in counts_df.orderBy(F.desc("n"), "value").take(_OWN_COEFFICIENTS)
    ]
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_values", outputCol="_flags"
        ),
        StopWordsRemover(
            inputCol="_values",
            outputCol="_rarer",
            stopWords=vocabulary,
            caseSensitive=True,
        ),
        HashingTF(
            numFeatures=_SHARED_COEFFICIENTS, inputCol="_rarer", outputCol="_hashed"
        ),
        VectorAssembler(
            inputCols=["_flags", "_hashed", "_years"], outputCol="_features"
        ),
        GeneralizedLinearRegression(
            family=family,
            featuresCol="_features",
            weightCol="orders",
            regParam=_PRIOR_ORDERS / order_count,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_ratings(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Return a `predicted_rating` for each order that is unrated, undated, or dated on or after `cutoff`.

    Shoe model cardinality is too high for one coefficient each, so the model's mean residual is
    added instead, shrunk towards zero when it has few ratings.
    """
    is_train = F.coalesce(
        F.col("customer_rating").isNotNull() & (F.col("order_date") < cutoff),
        F.lit(False),
    )
    train_df = silver_df.where(is_train).withColumn(
        "label", F.col("customer_rating").cast("double")
    )
    model = AttributeModel(train_df, RATING_ATTRIBUTES, "gaussian", cutoff)
    shoe_keys = ["brand", "model_name"]
    smoothed_residual = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PRIOR_ORDERS
    )
    residuals_df = (
        model.predict(train_df)
        .groupBy(shoe_keys)
        .agg(smoothed_residual.alias("reputation"))
    )
    scored_df = join_lookup(
        model.predict(silver_df.where(~is_train)), residuals_df, shoe_keys, "left"
    )
    rating = model.within_range(
        F.col("prediction") + F.coalesce("reputation", F.lit(0.0))
    )
    return scored_df.select(
        "order_id", "customer_rating", rating.alias("predicted_rating")
    )


def impute_channels(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the sales channel of orders missing one, and of labelled orders on or after `cutoff`."""
    channel = F.col("sales_channel")
    has_label = channel.isin(ONLINE, RETAIL)
    before_cutoff = F.col("order_date") < cutoff
    train_df = silver_df.where(has_label & before_cutoff).withColumn(
        "label", (channel == ONLINE).cast("double")
    )
    model = AttributeModel(train_df, CHANNEL_ATTRIBUTES, "binomial", cutoff)
    probability = F.coalesce("prediction", F.lit(0.5))
    return model.predict(
        silver_df.where(channel.isNull() | (has_label & ~before_cutoff))
    ).select(
        "order_id",
        channel,
        probability.alias("online_probability"),
        F.when(probability >= 0.5, ONLINE).otherwise(RETAIL).alias("predicted_channel"),
    )
