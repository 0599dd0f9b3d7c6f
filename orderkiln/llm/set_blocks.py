"""Prefix-filtered similarity join of two bounded blocks of ranked shingle sets, run within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderkiln.llm import segments

_SUFFIX_PIVOTS = 8


class Block(NamedTuple):
    """A block of shingle sets stored as flat arrays.

    Set i has `sizes[i]` shingles. Its shared shingles are `tokens[bounds[i]:bounds[i + 1]]`, rarest first.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "Block":
        """Build a block from structs of `id`, `copies`, `size` and `tokens`."""
        *scalar_columns, tokens = sets.flatten()
        bounds = segments.lengths_to_bounds(tokens.value_lengths().to_numpy())
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            tokens.flatten().to_numpy(),
            bounds
        )


def find_similar_sets(
    block: Block, n_probes: int, first_indexed: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe set indices with the indices of sets whose Jaccard similarity is at least `threshold`.

    Each of the first `n_probes` sets is compared only with later sets, from `first_indexed` onwards.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = block.sizes
    starts = block.bounds[:-1]
    ends = block.bounds[1:]
    vocabulary, tokens = np.unique(block.tokens, return_inverse=True)
    set_idx = segments.get_parent_indices(block.bounds)
    set_token_keys = set_idx * len(vocabulary) + tokens
    prefix_lengths = ends - starts + (-sizes * numerator // denominator) + 1
    prefix_index = segments.concat_ranges(
        starts[first_indexed:], prefix_lengths[first_indexed:]
    )
    prefix_index = prefix_index[np.argsort(tokens[prefix_index])]
    index_tokens = tokens[prefix_index]
    in_probe = np.zeros(len(vocabulary), bool)

    for probe in range(n_probes):
        probe_tokens = tokens[starts[probe] : ends[probe]]
        low, high = (
            index_tokens.searchsorted(probe_tokens[: prefix_lengths[probe]], side)
            for side in ("left", "right")
        )
        match_positions = prefix_index[segments.concat_ranges(low, high - low)]
        first_match = ends.copy()
        np.minimum.at(first_match, set_idx[match_positions], match_positions)
        candidates = probe + 1 + np.flatnonzero((first_match < ends)[probe + 1 :])
        if not len(candidates):
            continue
        min_overlap = -(
            -(sizes[probe] + sizes) * numerator // (numerator + denominator)
        )

        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        max_sizes = np.maximum(sizes[candidates], sizes[probe])
        length_filter = min_sizes * denominator >= max_sizes * numerator
        probe_suffix_lengths = len(probe_tokens) - probe_tokens.searchsorted(
            tokens[first_match[candidates]]
        )
        suffix_lengths = ends - first_match
        positional_filter = (
            np.minimum(probe_suffix_lengths, suffix_lengths[candidates])
            >= min_overlap[candidates]
        )
        candidates = candidates[length_filter & positional_filter]

        # Split both sets at a few pivot tokens. The overlap in each segment is at most the shorter side's length.
        pivots = np.arange(
            0, len(probe_tokens), len(probe_tokens) // _SUFFIX_PIVOTS + 1
        )
        candidate_pivots = set_token_keys.searchsorted(
            candidates[:, None] * len(vocabulary) + probe_tokens[pivots]
        )
        segment_lengths = np.diff(
            np.maximum(candidate_pivots, first_match[candidates, None]),
            append=ends[candidates, None],
        )
        suffix_filter = (
            np.minimum(segment_lengths, np.diff(pivots, append=len(probe_tokens))).sum(
                axis=1
            )
            >= min_overlap[candidates]
        )
        candidates = candidates[suffix_filter]

        in_probe[probe_tokens] = True
        is_shared = in_probe[
            tokens[
                segments.concat_ranges(
                    first_match[candidates], suffix_lengths[candidates]
                )
            ]
        ]
        in_probe[probe_tokens] = False
        yield probe, candidates[
            segments.sum_per_list(
                is_shared, segments.lengths_to_bounds(suffix_lengths[candidates])
            )
            >= min_overlap[candidates]
        ]


def summarise_links(
    block: Block, links: Iterator[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return each linked set's id, the minimum id in its connected component of `links`, and its linked document count."""
    component_ids = block.ids.copy()
    link_counts = np.zeros_like(block.copies)
    for probe, matches in links:
        link_counts[probe] += block.copies[matches].sum()
        link_counts[matches] += block.copies[probe]
        merged_ids = np.unique(np.append(component_ids[matches], component_ids[probe]))
        component_ids[(component_ids[:, None] == merged_ids).any(axis=1)] = merged_ids[
            0
        ]
    return np.stack([block.ids, component_ids, link_counts])[:, link_counts > 0]
