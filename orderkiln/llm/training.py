"""Utilities for taking a bounded sample of labelled documents and fitting small models to it."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.tables import materialise

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a materialised sample of distinct, untruncated texts with their `label` and a `rank` sort key.

    `labels` has `doc_id` and `label` (0 or 1). Null labels are ignored, and conflicting labels for
    a document or text resolve to 1. Sampling is hash-based, so it is independent of partitioning.
    """
    doc_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .max("label")
    )
    sampled_labels = materialise(
        doc_labels.toDF("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = materialise(
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("rank", F.xxhash64("text"))
    )

    remaining_bytes = limits.text_bytes
    selected_ranks = []
    for rank, size in sorted(
        texts.select("rank", F.octet_length("text")).orderBy("rank").take(limits.rows)
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ranks.append(rank)
    ranks_df = docs.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    return texts.join(F.broadcast(ranks_df), "rank", "left_semi")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    learning_rate: float,
) -> Parameters:
    """Run the Adam optimiser with a learning rate that decays linearly to zero."""
    parameters = {name: values.copy() for name, values in parameters.items()}
    first_moment = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moment = {name: np.zeros_like(values) for name, values in parameters.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(parameters).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            parameters[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return parameters
