"""Heuristic text quality statistics: counts of words, symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa

from orderkiln.llm import segments
from orderkiln.llm.words import (
    Words,
    look_up_bytes,
    mix64,
    shingles,
    split_words,
    is_code_point_start,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_PHRASE_WORDS = 5


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text, all 0 for a null text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words and `n_symbols` counts the characters `#*$%&|<>`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words`
    counts words covered by any word 5-gram that occurs more than once in the text.
    """
    words = split_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.text_bounds))

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segments.sum_per_list(words.lengths, words.bounds)
        - count_bytes(~is_code_point_start(words.data)),
        "n_symbols": count_bytes(look_up_bytes(words.data, _SYMBOLS).view(bool)),
        "n_dup_lines": np.fromiter(
            map(
                _count_duplicate_lines,
                texts.fill_null("").cast(pa.binary()).to_pylist(),
            ),
            np.int64,
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = shingles(words, _PHRASE_WORDS)
    per_text_hashes = ngrams.hashes + mix64(segments.get_parent_indices(ngrams.bounds))
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[
        ngrams.first_words[counts[inverse] > 1, None] + np.arange(_PHRASE_WORDS)
    ] = True
    return segments.sum_per_list(is_covered, words.bounds)
