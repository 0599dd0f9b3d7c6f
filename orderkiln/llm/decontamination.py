"""Detect benchmark items in documents, tolerating differences in case, punctuation or a few words.

A passage is a leak if the weighted Jaccard similarity between its word shingles and an item's meets
the threshold. Every document shingle is looked up in an index of all item shingles, and a position
is pruned only if the hits in its window cannot reach the threshold, so there are no false negatives.
An item's long n-grams and lines are also matched on their own, because cleaning may have removed
the rest. Documents are never shuffled: the benchmark is sent to the tasks in blocks of bounded size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderkiln.llm import segments
from orderkiln.llm.columns import hash_bucket
from orderkiln.llm.passages import HashIndex, QuoteIndex
from orderkiln.llm.tables import materialise
from orderkiln.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    shingles,
    split_words,
    is_code_point_start,
)

_LEAK_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "item_id", "start", "end")}
    | {"similarity": pa.float64()}
)
_MAX_WEIGHT = 8


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and size limits for the benchmark block that a task holds in memory."""

    min_similarity: float = 0.5
    shingle_words: int = 3
    min_item_words: int = 5
    """Shorter items, such as "yes", are not evidence of a leak and never match."""
    block_items: int = 20_000
    block_bytes: int = 16 << 20
    run_words: int = 13
    """A match of this many consecutive words is a leak, regardless of the item's length."""
    line_words: int = 8
    """A match of a whole item line is a leak if the line has at least this many words."""

    def __post_init__(self):
        if not (
            0 < self.min_similarity <= 1
            and min(self.shingle_words, self.run_words, self.line_words) > 0
        ):
            raise ValueError(f"{self} is out of range")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each `docs` row and `benchmark` item (`item_id`, `text`) that it contains.

    The output has `doc_id`, `item_id`, the `similarity` of the best match (the first on a tie), and its
    `start` and exclusive `end` offsets in code points. Words are lower-cased alphanumeric sequences,
    weighted from 1 to 8 by length so that short function words count least.

    If a document quotes only part of an item, the best such passage is reported with its similarity
    to the whole item, which may be below `min_similarity`.

    Null and empty texts never match, null ids are reported as null, benchmark items are deduplicated,
    and other columns are ignored.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    leak_dfs = [
        materialise(
            texts_df.mapInArrow(
                partial(_scan_batches, items, search), from_arrow_schema(_LEAK_SCHEMA)
            )
        )
        for items in _iter_benchmark_blocks(benchmark, search)
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` has a leak, leaving the rest unchanged. Null ids count as one document."""
    contaminated_ids = materialise(
        find_leaks(docs, benchmark, search).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Hash-partition the items into blocks, each verified to fit both size limits or to hold a single item."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    n_items = F.count("*")
    n_bytes = F.sum(F.octet_length("text"))
    too_large = (
        (n_items > search.block_items) | (n_items > 1) & (n_bytes > search.block_bytes)
    ).alias("too_large")
    n_blocks = 1
    while (
        not items.groupBy(hash_bucket(n_blocks, "item_id", "text"))
        .agg(too_large)
        .where("too_large")
        .isEmpty()
    ):
        n_blocks += 1 + n_blocks // 2
    return (
        items.where(hash_bucket(n_blocks, "item_id", "text") == block).toArrow()
        for block in range(n_blocks)
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


class _WeightedShingles(NamedTuple):
    """The shingles of a batch of texts, with their weights and the exclusive prefix sums of those weights."""

    hashes: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray
    end_words: np.ndarray
    weights: np.ndarray
    weight_before: np.ndarray


def _compute_word_weights(lengths: np.ndarray) -> np.ndarray:
    return np.clip(lengths - 2, 1, _MAX_WEIGHT)


def _build_weighted_shingles(words: Words, shingle_size: int) -> _WeightedShingles:
    ngrams = shingles(words, shingle_size)
    prefix_sums = segments.lengths_to_bounds(_compute_word_weights(words.lengths))
    end_words = np.minimum(
        ngrams.first_words + shingle_size,
        words.bounds[1:].repeat(np.diff(ngrams.bounds)),
    )
    weights = prefix_sums[end_words] - prefix_sums[ngrams.first_words]
    return _WeightedShingles(
        *ngrams, end_words, weights, segments.lengths_to_bounds(weights)
    )


def _sum_shingle_weights(
    words: Words, start: int, end: int, shingle_size: int
) -> Counter:
    hashes = words.hashes[start:end].tolist()
    weights = _compute_word_weights(words.lengths[start:end]).tolist()
    shingle_weights = Counter()
    for i in range(max(len(hashes) - shingle_size, 0) + 1):
        shingle_weights[tuple(hashes[i : i + shingle_size])] += sum(
            weights[i : i + shingle_size]
        )
    return shingle_weights


class _BenchmarkMatcher:
    """Matches texts against one benchmark block, indexed by each item's shingles, long n-grams and lines."""

    def __init__(self, texts: pa.Array, search: LeakSearchConfig):
        self._items, self._search = _words(texts), search
        is_eligible = np.diff(self._items.bounds) >= search.min_item_words
        self._quotes = QuoteIndex(
            self._items, is_eligible, search.run_words, search.line_words
        )
        ngrams = _build_weighted_shingles(self._items, search.shingle_words)
        item_indices = segments.get_parent_indices(ngrams.bounds)
        self._index = HashIndex(
            item_indices[is_eligible[item_indices]],
            ngrams.hashes[is_eligible[item_indices]],
        )
        self._item_weights = np.diff(ngrams.weight_before[ngrams.bounds])

    def _similar_places(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Find the best passage that meets the similarity threshold for each (text, item) pair.

        Such a passage starts and ends with an index hit, and weighs at most the item weight divided by the threshold.
        """
        best_matches = {}
        threshold = self._search.min_similarity
        ngrams = _build_weighted_shingles(words, self._search.shingle_words)
        for item_indices, positions, excess_from in self._index.search(ngrams.hashes):
            text_indices = ngrams.bounds.searchsorted(positions, "right") - 1
            item_weights = self._item_weights[item_indices]
            weights = ngrams.weights[positions]
            offsets = ngrams.weight_before[positions]
            max_weights = np.ceil(
                np.minimum(
                    item_weights / threshold,
                    ngrams.weight_before[ngrams.bounds[text_indices + 1]] - offsets,
                )
            )
            keys = item_indices * (ngrams.weight_before[-1] + 1) + offsets
            window_ends = keys.searchsorted(keys + max_weights.astype(np.int64))
            prefix_sums = segments.lengths_to_bounds(weights)
            upper_bounds = np.minimum(
                (prefix_sums[window_ends] - prefix_sums[:-1]) / item_weights, 1
            )
            for hit in np.flatnonzero(upper_bounds >= threshold).tolist():
                pair = (int(text_indices[hit]), int(item_indices[hit]))
                window = slice(hit, window_ends[hit])
                best_similarity = best_matches.get(pair, (0,))[0]
                if upper_bounds[hit] > best_similarity:
                    overlap = np.cumsum(
                        weights[window] * (excess_from[window] < positions[hit])
                    )
                    similarities = overlap / (
                        item_weights[hit]
                        + offsets[window]
                        + weights[window]
                        - offsets[hit]
                        - overlap
                    )
                    similarity = float(similarities.max())
                    last_position = positions[hit + similarities.argmax()]
                    if similarity > best_similarity and similarity >= threshold:
                        best_matches[pair] = (
                            similarity,
                            ngrams.first_words[positions[hit]],
                            ngrams.end_words[last_position],
                        )
        return best_matches

    def best_places(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Return the similarity and word range of the best leaked passage for each (text, item) pair."""
        best_matches = self._similar_places(words)
        shingle_size = self._search.shingle_words
        for text_idx, item_idx, start, end in self._quotes.search(words):
            best_similarity = best_matches.get((text_idx, item_idx), (-1,))[0]
            if best_similarity < self._search.min_similarity:
                item_weights = _sum_shingle_weights(
                    self._items,
                    *self._items.bounds[item_idx : item_idx + 2],
                    shingle_size,
                )
                passage_weights = _sum_shingle_weights(words, start, end, shingle_size)
                overlap = (item_weights & passage_weights).total()
                similarity = overlap / (
                    item_weights.total() + passage_weights.total() - overlap
                )
                if similarity > best_similarity:
                    best_matches[text_idx, item_idx] = similarity, start, end
        return best_matches


def _scan_batches(
    items: pa.Table, search: LeakSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = _BenchmarkMatcher(items["text"].combine_chunks(), search)
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        words, leaks = _words(chunk["text"]), []
        for (text_idx, item_idx), (similarity, start, end) in matcher.best_places(
            words
        ).items():
            byte_offsets = (
                words.starts[start],
                words.starts[end - 1] + words.lengths[end - 1],
            )
            span = [
                np.count_nonzero(
                    is_code_point_start(
                        words.data[words.text_bounds[text_idx] : offset]
                    )
                )
                for offset in byte_offsets
            ]
            ids = chunk["doc_id"][text_idx].as_py(), items["item_id"][item_idx].as_py()
            leaks.append(dict(zip(_LEAK_SCHEMA.names, (*ids, *span, similarity))))
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)
