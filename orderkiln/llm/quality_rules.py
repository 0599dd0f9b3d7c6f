"""Quality filtering by the likelihood of a document under a trusted sample versus the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Each document's mean log-likelihood ratio is
compared with a fixed threshold, so there is no resampling and results are deterministic.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.llm import segments
from orderkiln.llm.text_statistics import STATISTICS, compute_text_statistics
from orderkiln.llm.words import (
    NOT_SPACE,
    iter_chunks,
    map_texts,
    mix64,
    shingles,
    split_words,
)

# Runs of punctuation are tokenized separately from runs of other visible characters.
_TOKEN_CLASSES = bytes(
    NOT_SPACE[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)
_VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in STATISTICS),
        "base_failed boolean",
        "kept boolean",
        "log_ratio double",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.25
    """In nats per n-gram. Clean text scores around 0 in a mostly clean corpus, so the default leaves a margin."""


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, n_buckets: int = 1 << 14
) -> np.ndarray:
    """Compute each hash bucket's log probability ratio, all of `trusted_docs` over all of `raw_docs`.

    The trusted counts are smoothed towards the raw distribution. A small trusted set therefore
    gives ratios near 0, and an empty one gives exactly 0, which rejects nothing.
    """
    raw_counts = _count_ngram_buckets(raw_docs, n_buckets) + 1
    trusted_counts = _count_ngram_buckets(trusted_docs, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    return np.log(
        (trusted_counts / raw_probs + n_buckets) / (trusted_counts.sum() + n_buckets)
    )


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the `verdict` struct column without a shuffle.

    The struct has the counts from `compute_text_statistics`, `base_failed` (too few words or too many
    repeated words), the mean `log_ratio` of the text's n-grams, and `kept`. Thresholds are inclusive.
    The result depends only on the full `text`; a null or empty text has a ratio of 0 and no words.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        counts, (text_idx, buckets) = compute_text_statistics(texts), _hash_ngrams(
            texts, len(log_ratios)
        )
        n_ngrams = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
        log_ratio = np.bincount(text_idx, log_ratios[buckets], len(texts)) / n_ngrams
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        failed = (counts["n_words"] < rules.min_words) | is_repetitive
        verdicts = {
            "base_failed": failed,
            "kept": ~failed & (log_ratio >= rules.min_log_ratio),
            "log_ratio": log_ratio,
        }
        return pa.record_batch(counts | verdicts).to_struct_array()

    return docs.withColumn(
        "verdict", map_texts(evaluate_rules, f"struct<{_VERDICT_SCHEMA}>")
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. Case is preserved as a quality signal."""
    tokens = split_words(texts, _TOKEN_CLASSES)
    bigrams = shingles(tokens, 2)
    text_idx = np.concatenate(
        [
            segments.get_parent_indices(tokens.bounds),
            segments.get_parent_indices(bigrams.bounds),
        ]
    )
    return text_idx, (
        np.concatenate([tokens.hashes, mix64(bigrams.hashes)]) % np.uint64(n_buckets)
    ).view(np.int64)


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket, pre-aggregating so each partition shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            counts += np.bincount(
                _hash_ngrams(chunk["text"], n_buckets)[1], minlength=n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )
