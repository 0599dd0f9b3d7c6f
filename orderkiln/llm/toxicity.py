"""A toxicity classifier regularised to reduce identity-term bias.

The model is a sparse logistic regression on words and word prefixes. Training adds counterfactual logit
pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019):
identity terms in the labelled sentences are swapped, and any change in the logit is penalised.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm import segments
from orderkiln.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from orderkiln.llm.tables import materialise
from orderkiln.llm.training import (
    Parameters,
    SampleLimits,
    sample_labelled_docs,
    minimise_with_adam,
    sigmoid,
)
from orderkiln.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    hash_spans,
    map_texts,
    split_words,
)

# Prefix lengths in bytes. Prefixes approximate stemming, so inflections of a word share features.
_STEM_BYTES = (4, 5, 6, 7)
# A feature must be this many times as frequent under one label as under the other.
_MIN_LIFT = 3
# Counts are normalised per this many words. It is also added to each text's length for smoothing.
_DENSITY_WORDS = 50
_L1, _L2 = 0.05, 0.002
_STEPS, _RATE = 300, 0.4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The limits do not apply to scoring, which covers every text in full."""

    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=128 << 20)
    max_features: int = 2_048
    min_evidence: float = 10.83
    """Minimum G statistic of a feature against the label; the default corresponds to p = 0.001."""
    counterfactual_weight: float = 1.0
    max_counterfactuals: int = 50_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features, self.values * row_weights[self.rows], n_features
        )


class ToxicityModel(NamedTuple):
    """A fitted classifier: the selected feature hashes, their weights and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(_vectorise(texts, self.vocabulary).times(self.weights) + self.bias)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the classifier on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or clean (0).

    Features come only from the text. Null labels are ignored, and without any labels every score is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, config.sample)
    vocabulary = _select_features(sample, config)
    examples = (
        sample.select("rank", "label", _build_vector_column(vocabulary))
        .toArrow()
        .sort_by("rank")
    )
    feature_matrix = _to_sparse_matrix(examples["vector"])
    targets = examples["label"].to_numpy()
    deltas = _compute_counterfactual_deltas(sample, vocabulary, config)
    n_examples = max(feature_matrix.n_rows, 1)
    n_features = len(vocabulary)

    def compute_gradients(parameters: Parameters) -> Parameters:
        weights = parameters["weights"]
        errors = sigmoid(feature_matrix.times(weights) + parameters["bias"]) - targets
        loss_gradient = (
            feature_matrix.transposed_times(errors, n_features)
            + _L1 * np.sign(weights)
            + _L2 * weights
        ) / n_examples
        fairness_gradient = (
            2
            * deltas.transposed_times(deltas.times(weights), n_features)
            / max(deltas.n_rows, 1)
        )
        return {
            "weights": loss_gradient + config.counterfactual_weight * fairness_gradient,
            "bias": errors.sum() / n_examples,
        }

    fitted = minimise_with_adam(
        {"weights": np.zeros(n_features), "bias": np.zeros(1)},
        compute_gradients,
        _STEPS,
        _RATE,
    )
    return ToxicityModel(vocabulary, fitted["weights"], fitted["bias"].item())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column with the toxicity probability from 0 to 1, without a shuffle.

    The score depends only on the full `text`. Null and empty texts get the same score as
    a text with no in-vocabulary features.
    """
    return docs.withColumn("score", map_texts(model.scores, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(map_texts(model.scores, "double") < threshold)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _iter_feature_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for whole words, then for word prefixes of each length."""
    rows = segments.get_parent_indices(words.bounds)
    yield rows, words.hashes.view(np.int64)
    for prefix_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > prefix_length)
        yield rows[word_indices], hash_spans(
            words.data,
            words.starts[word_indices],
            np.full(len(word_indices), prefix_length),
        ).view(np.int64)


def _vectorise(texts: pa.Array, vocabulary: np.ndarray) -> _SparseMatrix:
    """Encode texts as square roots of normalised term frequencies, so neither length nor repetition dominates."""
    words = _words(texts)
    n_columns = max(len(vocabulary), 1)
    flat_indices = []
    for rows, hashes in _iter_feature_hashes(words):
        features = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        flat_indices.append(rows[features >= 0] * n_columns + features[features >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(flat_indices, n_columns)
    term_frequencies = (
        counts * _DENSITY_WORDS / (np.diff(words.bounds)[rows] + _DENSITY_WORDS)
    )
    return _SparseMatrix(rows, features, np.sqrt(term_frequencies), len(texts))


def _build_vector_column(vocabulary: np.ndarray) -> Column:
    def to_sparse_vectors(texts: pa.Array) -> pa.Array:
        rows, features, values, n_rows = _vectorise(texts, vocabulary)
        fields = features.astype(np.int32), values.astype(np.float32)
        entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(n_rows + 1)), entries
        )

    return map_texts(
        to_sparse_vectors, "array<struct<feature int, value float>>"
    ).alias("vector")


def _to_sparse_matrix(vectors: pa.ChunkedArray) -> _SparseMatrix:
    list_array = vectors.combine_chunks()
    features, values = (field.to_numpy() for field in list_array.flatten().flatten())
    return _SparseMatrix(
        list_array.value_parent_indices().to_numpy(),
        features.astype(np.int64),
        values,
        len(list_array),
    )


def _select_features(sample: DataFrame, config: ToxicityTrainingConfig) -> np.ndarray:
    """Select the features whose presence is most strongly associated with the label, using the G-test."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            rows, hashes = map(
                np.concatenate, zip(*_iter_feature_hashes(_words(chunk["text"])))
            )
            bounds = segments.lengths_to_bounds(np.bincount(rows, minlength=len(chunk)))
            rows, hashes = segments.distinct_per_list(
                hashes[np.argsort(rows, kind="stable")], bounds
            )
            unique_hashes, inverse, doc_counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[chunk["label"].to_numpy()[rows] == 1],
                minlength=len(unique_hashes),
            )
            yield pa.record_batch(
                {
                    "hash": unique_hashes,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (positives + negatives))).otherwise(
                0
            )
            for count in (positives, negatives)
        )

    n_toxic, n_clean = map(
        F.lit,
        sample.agg(*[F.count_if(F.col("label") == label) for label in (1, 0)]).first(),
    )
    toxic_with_feature = F.sum("toxic")
    clean_with_feature = F.sum("clean")
    conditional_log_likelihood = log_likelihood(
        toxic_with_feature, clean_with_feature
    ) + log_likelihood(n_toxic - toxic_with_feature, n_clean - clean_with_feature)
    scaled_rates = (toxic_with_feature * n_clean, clean_with_feature * n_toxic)
    ranked_features = (
        sample.mapInArrow(
            count_document_frequencies, "hash long, toxic long, clean long"
        )
        .groupBy("hash")
        .agg(
            (2 * (conditional_log_likelihood - log_likelihood(n_toxic, n_clean))).alias(
                "evidence"
            ),
            (F.greatest(*scaled_rates) >= _MIN_LIFT * F.least(*scaled_rates)).alias(
                "is_lopsided"
            ),
        )
        .where(F.col("is_lopsided") & (F.col("evidence") >= config.min_evidence))
        .orderBy(F.desc("evidence"), "hash")
    )
    return np.array(
        [row.hash for row in ranked_features.take(config.max_features)], np.int64
    )


def _compute_counterfactual_deltas(
    sample: DataFrame, vocabulary: np.ndarray, config: ToxicityTrainingConfig
) -> _SparseMatrix:
    """Return one row per pair: the original sentence's feature vector minus its counterfactual's."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (text for batch in batches for text in batch["text"]):
            if pairs := list(
                generate_counterfactuals(text.as_py(), config.identity_terms)
            ):
                yield pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.string()))})

    pairs = (
        sample.mapInArrow(generate_pairs, "pair array<string>")
        .distinct()
        .withColumn("rank", F.xxhash64("pair"))
    )
    pairs = materialise(pairs.orderBy("rank").limit(config.max_counterfactuals))
    sentences = pairs.select("rank", F.posexplode("pair").alias("side", "text"))
    table = sentences.select("rank", "side", _build_vector_column(vocabulary)).toArrow()
    matrix = _to_sparse_matrix(
        table.sort_by([("rank", "ascending"), ("side", "ascending")])["vector"]
    )
    return _SparseMatrix(
        matrix.rows // 2,
        matrix.features,
        np.where(matrix.rows % 2, -matrix.values, matrix.values),
        matrix.n_rows // 2,
    )
