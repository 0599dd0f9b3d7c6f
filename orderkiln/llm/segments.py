"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_per_list(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    return np.diff(lengths_to_bounds(values)[bounds])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal keys."""
    return np.append(np.flatnonzero(is_run_start(keys)), len(keys))


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent indices and values of each list's distinct elements. Sorts the lists in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    parent_idx = get_parent_indices(bounds)
    is_start = is_run_start(parent_idx, values)
    return parent_idx[is_start], values[is_start]
