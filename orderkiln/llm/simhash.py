"""SimHash fingerprints of sliding word windows, and an index for exact Hamming radius search."""

from collections.abc import Iterable, Iterator

import numpy as np

from orderkiln.llm import segments

MAX_WEIGHT = 8

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
# Maps (weight, hash byte) to eight per-bit votes of +/- weight, offset by MAX_WEIGHT to stay non-negative.
_VOTES = np.concatenate(
    [MAX_WEIGHT + weight * (2 * _BITS - 1) for weight in range(MAX_WEIGHT + 1)]
).astype(np.uint16)


def iter_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the 64-bit SimHash of every sliding window of words.

    Prefix sums of the votes make the cost of a window independent of its size. Four 16-bit sums
    are packed into one 64-bit integer; carries between them cancel in the subtraction. Windows
    must have fewer than 4096 words to avoid overflow.
    """
    vote_indices = hashes.view(np.uint8).reshape(-1, 8) + (weights << 8)[:, None]
    prefix_sums = np.zeros((len(hashes) + 1, 16), np.uint64)
    np.cumsum(
        _VOTES.take(vote_indices, axis=0).view(np.uint64).reshape(-1, 16),
        axis=0,
        out=prefix_sums[1:],
    )
    for size in window_sizes:
        votes = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint16).ravel()
        yield np.packbits(votes > MAX_WEIGHT * size, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four blocks of 16 bits.

    Fingerprints within Hamming distance `radius` differ by at most `radius // 4` bits in some block.
    Each block's table indexes a fingerprint under all such values, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            spans = np.column_stack(
                [segments.lengths_to_bounds(counts)[:-1], counts]
            ).astype(np.int32)
            self._tables.append((counts > 0, spans, postings))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block, (is_occupied, spans, postings) in zip(
            _blocks(queries), self._tables
        ):
            keys = block.astype(np.int64)
            hits = is_occupied.take(keys).nonzero()[0]
            starts, counts = spans.take(keys.take(hits), axis=0).T
            query_indices = hits.repeat(counts)
            candidate_indices = postings.take(segments.concat_ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            matches = (distances <= self._radius).nonzero()[0]
            pairs.update(
                zip(
                    query_indices[matches].tolist(), candidate_indices[matches].tolist()
                )
            )
        return pairs


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
