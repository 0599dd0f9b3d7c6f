"""Exact-match search for passages from a set of indexed items in a batch of texts."""

from collections.abc import Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderkiln.llm import segments
from orderkiln.llm.words import Words

# Approximate number of hits per batch, regardless of how many items share a common phrase.
_BATCH_HITS = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Hits(NamedTuple):
    """Query positions that match one of an item's hashes, sorted by item and position.

    In a range starting at or before `surplus_from`, the hit exceeds the hash's occurrence count in the item.
    """

    items: np.ndarray
    places: np.ndarray
    surplus_from: np.ndarray


class HashIndex:
    """Index of the 64-bit hashes in each item and their occurrence counts."""

    def __init__(self, item_ids: np.ndarray, hashes: np.ndarray):
        self._hashes, hash_ids = np.unique(hashes, return_inverse=True)
        entries, self._repeats = np.unique(
            item_ids * len(self._hashes) + hash_ids, return_counts=True
        )
        self._items, self._numbers = np.divmod(entries, len(self._hashes))
        self._bounds = segments.find_run_bounds(self._items)
        self._bits = min(len(self._hashes).bit_length() + 6, 24)
        self._is_used = np.zeros(1 << self._bits, bool)
        self._is_used[self._slots(self._hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)

    def search(self, queries: np.ndarray) -> Iterator[Hits]:
        """Yield all (item, position in `queries`) pairs that share a hash, in batches that never split an item."""
        positions = np.flatnonzero(self._is_used.take(self._slots(queries)))
        hash_ids = self._hashes[:-1].searchsorted(queries[positions])
        is_match = self._hashes[hash_ids] == queries[positions]
        if not is_match.any():
            return
        positions = positions[is_match][np.argsort(hash_ids[is_match], kind="stable")]
        hits_per_hash = np.bincount(hash_ids[is_match], minlength=len(self._hashes))
        starts = segments.lengths_to_bounds(hits_per_hash)[self._numbers]
        counts = hits_per_hash[self._numbers]
        batch_bounds = segments.find_run_bounds(
            segments.lengths_to_bounds(counts)[self._bounds[:-1]] // _BATCH_HITS
        )
        for low, high in pairwise(self._bounds[batch_bounds].tolist()):
            entries = np.arange(low, high).repeat(counts[low:high])
            hit_indices = segments.concat_ranges(starts[low:high], counts[low:high])
            order = np.lexsort((positions[hit_indices], self._items[entries]))
            entries = entries[order]
            hit_indices = hit_indices[order]
            lagged_indices = hit_indices - self._repeats[entries]
            surplus_from = np.where(
                lagged_indices >= starts[entries], positions[lagged_indices.clip(0)], -1
            )
            yield Hits(self._items[entries], positions[hit_indices], surplus_from)


class QuoteIndex:
    """Index of the searchable items' n-grams of `ngram_size` words and shorter lines of at least `min_line_words`.

    An item's first and last lines are also indexed as one concatenated line, since they become adjacent
    when deduplication removes the lines between them.
    """

    def __init__(
        self,
        items: Words,
        is_searchable: np.ndarray,
        ngram_size: int,
        min_line_words: int,
    ):
        item_ids = segments.get_parent_indices(items.bounds)
        n_words = len(items.hashes)
        line_bounds = segments.find_run_bounds(
            item_ids
            + np.flatnonzero(items.data == ord("\n")).searchsorted(items.starts)
        )
        outer_indices, outer_ends = _get_first_and_last_lines(line_bounds, item_ids)
        item_ids = np.append(item_ids, item_ids[outer_indices])
        word_hashes = np.append(items.hashes, items.hashes[outer_indices])
        line_bounds, bounds = np.append(line_bounds, n_words + outer_ends), np.append(
            items.bounds, n_words + outer_ends
        )

        starts_by_size = {
            size: line_bounds[:-1][np.diff(line_bounds) == size]
            for size in range(min_line_words, ngram_size)
        }
        starts_by_size[ngram_size] = segments.concat_ranges(
            bounds[:-1], (np.diff(bounds) - ngram_size + 1).clip(0)
        )
        self._indexes = {}
        for size, hashes in _iter_ngram_hashes(word_hashes, starts_by_size):
            if len(
                starts := starts_by_size[size][
                    is_searchable[item_ids[starts_by_size[size]]]
                ]
            ):
                self._indexes[size] = HashIndex(item_ids[starts], hashes[starts])

    def search(self, words: Words) -> list[list[int]]:
        """Return [text, item, start word, end word] for each passage, merging overlapping and adjacent matches."""
        passages = []
        for text_id, item_id, start, end in sorted(self._parts(words)):
            if (
                passages
                and passages[-1][:2] == [text_id, item_id]
                and start <= passages[-1][3]
            ):
                passages[-1][3] = max(passages[-1][3], end)
            else:
                passages.append([text_id, item_id, start, end])
        return passages

    def _parts(self, words: Words) -> Iterator[list[int]]:
        for size, hashes in _iter_ngram_hashes(words.hashes, self._indexes):
            for item_ids, positions, _ in self._indexes[size].search(hashes):
                text_ids = words.bounds.searchsorted(positions, "right") - 1
                in_bounds = positions + size <= words.bounds[text_ids + 1]
                text_ids = text_ids[in_bounds]
                item_ids = item_ids[in_bounds]
                positions = positions[in_bounds]
                is_start = segments.is_run_start(
                    text_ids, item_ids, positions - np.arange(len(positions))
                )
                ends = positions[np.roll(is_start, -1)] + size
                yield from np.column_stack(
                    [text_ids[is_start], item_ids[is_start], positions[is_start], ends]
                ).tolist()


def _get_first_and_last_lines(
    line_bounds: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices of the first and last lines, and each pair's end offset, for items with 3+ lines."""
    item_bounds = segments.find_run_bounds(item_ids[line_bounds[:-1]])
    line_pairs = np.column_stack([item_bounds[:-1], item_bounds[1:] - 1])[
        np.diff(item_bounds) > 2
    ]
    lengths = np.diff(line_bounds)[line_pairs]
    return (
        segments.concat_ranges(line_bounds[line_pairs].ravel(), lengths.ravel()),
        lengths.sum(axis=1).cumsum(),
    )


def _iter_ngram_hashes(
    word_hashes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the rolling hashes of all n-grams of that size, including those crossing text boundaries."""
    rolling_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[size - 1 :]
        )
        if size in sizes:
            yield size, rolling_hashes
