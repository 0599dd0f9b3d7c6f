"""Split batches of texts into 64-bit word hashes without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderkiln.llm import segments

# Approximate bytes of text a task processes at a time, which bounds the size of its temporary arrays.
CHUNK_BYTES = 2 << 20

# Lookup tables that map each byte to 1 if it is part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Appended to every text to terminate its last word and keep 8-byte reads from any offset in bounds.
_PADDING = " " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batch: pa.RecordBatch, size_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Iterate over consecutive slices with about `size_bytes` of `text` each, never splitting a text."""
    starts = segments.lengths_to_bounds(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )[:-1]
    bounds = segments.find_run_bounds(starts // size_bytes).tolist()
    return (batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:]))


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `function` to the `text` column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            function(chunk["text"])
            for chunk in iter_chunks(pa.record_batch({"text": texts}))
        ]
        return pa.concat_arrays(results or [function(texts)])

    return F.arrow_udf(apply_in_chunks, result_type)("text")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's bounds. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def look_up_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks. `data` must be padded so that the last block can be read."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * segments.concat_ranges(np.ones_like(long_spans), n_extra_blocks)
    blocks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(hashes, span_indices, mix64(mix64(blocks) + offsets.astype(np.uint64)))
    return hashes


class Words(NamedTuple):
    """The words of a batch of texts. The words of text i are the slice `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, byte_classes: bytes = NOT_SPACE) -> Words:
    """Split texts into maximal runs of bytes of the same non-zero class. Offsets and lengths are in bytes."""
    data, text_bounds = text_bytes(
        pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), _PADDING, "")
    )
    classes = look_up_bytes(data, byte_classes)
    run_bounds = segments.find_run_bounds(classes)
    word_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[word_runs]
    lengths = run_bounds[word_runs + 1] - starts
    hashes = hash_spans(data, starts, lengths)
    return Words(
        data, text_bounds, starts, lengths, hashes, np.searchsorted(starts, text_bounds)
    )


class Shingles(NamedTuple):
    """Word n-grams: their hashes, the index of each one's first word and their bounds per text."""

    hashes: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray


def shingles(words: Words, size: int) -> Shingles:
    """Hash every n-gram of `size` words in each text. A shorter text yields one shingle, or none if it has no words."""
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    padded_starts = words.bounds[:-1] + size * np.arange(len(n_words))
    padded_hashes = np.zeros(len(words.hashes) + size * (len(n_words) + 1), np.uint64)
    padded_hashes[segments.concat_ranges(padded_starts, n_words)] = words.hashes
    rolling_hashes = padded_hashes[:-size].copy()
    for offset in range(1, size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded_hashes[offset : offset - size]
    hashes = rolling_hashes[segments.concat_ranges(padded_starts, counts)]
    return Shingles(
        hashes,
        segments.concat_ranges(words.bounds[:-1], counts),
        segments.lengths_to_bounds(counts),
    )
