"""A multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. Passages are encoded and pooled with gated attention, and the
weighted mean is scored, so one low-quality passage can still affect the score of a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderkiln.llm import attention, segments
from orderkiln.llm.training import (
    Parameters,
    SampleLimits,
    sample_labelled_docs,
    minimise_with_adam,
)
from orderkiln.llm.words import look_up_bytes, map_texts, split_words

# Whitespace and control bytes are class 0, each visible ASCII character has its own class, and other bytes are grouped by 16.
_BYTE_CLASSES = bytes(
    max(byte - 32, 0) if byte < 128 else 88 + byte // 16 for byte in range(256)
)
_N_CLASSES = max(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 64
_N_FEATURES = _N_CLASSES - 1 + _WORD_BUCKETS + 4
_WEIGHT_DECAY, _RATE = 1e-4, 0.02


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training sample limits and model hyperparameters. Scoring always covers every passage."""

    sample: SampleLimits = SampleLimits(rows=8_000, text_bytes=16 << 20)
    passage_words: int = 64
    width: int = 16
    steps: int = 600
    documents_per_step: int = 64
    seed: int = 0


class QualityModel(NamedTuple):
    """A fitted attention network and the passage length that it expects."""

    network: Parameters
    passage_words: int

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the quality score and per-passage attention weights for each text."""
        passages, bounds = extract_passage_features(texts, self.passage_words)
        result = attention.forward(self.network, passages, bounds)
        weights = pa.ListArray.from_arrays(bounds, result.attention.astype(np.float32))
        return pa.StructArray.from_arrays(
            [result.scores, weights], ["score", "attention"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the classifier on documents that `labels` (`doc_id`, `label`) marks as high (1) or low (0) quality.

    Features come only from the text. Null labels are ignored, and with no labels every score is 0.5.
    """

    def encode(texts: pa.Array) -> pa.Array:
        passages, bounds = extract_passage_features(texts, config.passage_words)
        return pa.ListArray.from_arrays(bounds * _N_FEATURES, passages.ravel())

    sample = sample_labelled_docs(docs, labels, config.sample)
    examples = (
        sample.select("rank", "label", map_texts(encode, "array<float>").alias("bag"))
        .toArrow()
        .sort_by("rank")
    )
    bags = examples["bag"].combine_chunks()
    targets = examples["label"].to_numpy()
    passages = bags.flatten().to_numpy().reshape(-1, _N_FEATURES)
    bag_sizes = bags.value_lengths().to_numpy() // _N_FEATURES
    bag_starts = segments.lengths_to_bounds(bag_sizes)
    rng = np.random.default_rng(config.seed)

    def compute_batch_gradients(network: Parameters) -> Parameters:
        batch = rng.integers(len(targets), size=config.documents_per_step)
        instances = passages[
            segments.concat_ranges(bag_starts[batch], bag_sizes[batch])
        ]
        gradients = attention.compute_gradients(
            network,
            instances,
            segments.lengths_to_bounds(bag_sizes[batch]),
            targets[batch],
        )
        return {
            name: gradient + _WEIGHT_DECAY * network[name]
            for name, gradient in gradients.items()
        }

    network = attention.init_network(_N_FEATURES, config.width, rng)
    return QualityModel(
        minimise_with_adam(
            network, compute_batch_gradients, config.steps if len(targets) else 0, _RATE
        ),
        config.passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `quality` struct column without a shuffle.

    The struct has a `score` from 0 to 1 and per-passage `attention` weights that sum to 1. Both
    depend only on the full `text`. A null or empty text is treated as one empty passage.
    """
    return docs.withColumn(
        "quality",
        map_texts(model.assess, "struct<score double, attention array<float>>"),
    )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row bounds of each text.

    Each text is split evenly into the fewest passages of at most `passage_words` words. The features
    are the square-root frequencies of byte classes and hashed words, the fractions of words repeated
    within the passage and repeated consecutively, the mean log word length and the passage length.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text_idx = segments.get_parent_indices(words.bounds)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    bounds = segments.lengths_to_bounds(n_passages)
    passage_idx = (
        bounds[text_idx]
        + (np.arange(len(text_idx)) - words.bounds[text_idx])
        * n_passages[text_idx]
        // n_words[text_idx]
    )
    total_passages = bounds[-1]

    def compute_sqrt_frequencies(
        row_idx: np.ndarray, bins: np.ndarray, n_bins: int, first_bin: int = 0
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * n_bins + bins, minlength=total_passages * n_bins
        ).reshape(total_passages, n_bins)[:, first_bin:]
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    passage_sizes = np.bincount(passage_idx, minlength=total_passages)
    span_lengths = np.diff(words.starts, append=len(words.data))
    byte_classes = look_up_bytes(
        words.data[len(words.data) - span_lengths.sum() :], _BYTE_CLASSES
    )
    distinct_word_passages, _ = segments.distinct_per_list(
        words.hashes.copy(), segments.lengths_to_bounds(passage_sizes)
    )
    word_stats = np.column_stack(
        [
            passage_sizes
            - np.bincount(distinct_word_passages, minlength=total_passages),
            np.bincount(
                passage_idx[~segments.is_run_start(passage_idx, words.hashes)],
                minlength=total_passages,
            ),
            np.bincount(passage_idx, np.log(words.lengths), total_passages) / 4,
        ]
    )
    features = [
        compute_sqrt_frequencies(
            np.repeat(passage_idx, span_lengths), byte_classes, _N_CLASSES, first_bin=1
        ),
        compute_sqrt_frequencies(
            passage_idx, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        word_stats / np.maximum(passage_sizes, 1)[:, None],
        passage_sizes / passage_words,
    ]
    return np.column_stack(features).astype(np.float32), bounds
