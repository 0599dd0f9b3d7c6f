"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import string
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderkiln.llm import segments
from orderkiln.llm.words import iter_chunks, look_up_bytes, text_bytes

ID_TYPE = np.dtype("<u4")

# Limits of the per-worker token id cache: number of fragments, and characters per fragment.
_MEMO_FRAGMENTS, _MEMO_CHARS = 600_000, 32
_FRAGMENTS_PER_CALL = 512
_CHUNK_BYTES = 4 << 20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class _SplitRule(NamedTuple):
    """Lookup tables matching the first and second byte of a pair, and the split offset within the pair."""

    first: bytes
    second: bytes
    offset: int


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row's full `text`, append `eos_id` and split into pieces of at most `max_tokens`.

    Only longer documents are split, and only their first piece may be short. Output rows have `doc_id`,
    the `piece` index, its `start` offset in the document, its `length` and its `ids` as little-endian
    uint32 values. A null or empty text yields only `eos_id`. Duplicate rows produce duplicate
    pieces, a null `doc_id` stays null, and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_rules = _get_safe_split_rules(tokenizer)
    # Workers reuse broadcast values, so each worker's fragment cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, _CHUNK_BYTES)
        ):
            token_ids, bounds = _encode_texts(
                chunk["text"], split_rules, *broadcast_state.value
            )
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(token_ids, bounds[1:], eos_id),
                np.diff(bounds) + 1,
                max_tokens,
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _get_safe_split_rules(tokenizer: Tokenizer) -> list[_SplitRule]:
    """Return rules for splitting a text without changing its token ids.

    A standard byte-level tokenizer never merges across the space before a word, the end of a word or
    the end of a line. For other tokenizers no rules are returned, so texts are encoded unsplit.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"].encode() for token in added_tokens]
    is_standard_byte_level = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    has_unsafe_tokens = any(
        token["rstrip"] or token["single_word"] for token in added_tokens
    ) or b" " in b"".join(special_tokens)
    if not is_standard_byte_level or has_unsafe_tokens or config["normalizer"]:
        return []

    def build_lookup(allowed: Iterable[int], excluded: Iterable[int] = ()) -> bytes:
        return np.isin(np.arange(256), list(set(allowed) - set(excluded))).tobytes()

    special_bytes = b"".join(special_tokens)
    alphanumeric = (string.ascii_letters + string.digits).encode()
    word_starts = build_lookup(
        range(ord("!"), 256),
        [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)],
    )
    return [
        _SplitRule(build_lookup(b" "), word_starts, 0),
        _SplitRule(
            build_lookup(alphanumeric),
            build_lookup(string.punctuation.encode(), special_bytes),
            1,
        ),
        _SplitRule(
            build_lookup(alphanumeric + string.punctuation.encode()),
            build_lookup(b"\n", special_bytes),
            1,
        ),
    ]


def _encode_texts(
    texts: pa.Array, split_rules: list[_SplitRule], tokenizer: Tokenizer, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each text's bounds, encoding each distinct fragment once."""
    data, text_bounds = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for first, second, offset in split_rules:
        is_match = (
            look_up_bytes(data[:-1], first) & look_up_bytes(data[1:], second)
        ).view(bool)
        is_boundary[offset : offset + len(is_match)] |= is_match
    is_boundary[text_bounds] = True
    fragment_bounds = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(fragment_bounds) - 1, pa.py_buffer(fragment_bounds), pa.py_buffer(data)
    )
    fragments = fragments.dictionary_encode()

    encoded = _encode_fragments(
        fragments.dictionary.to_numpy(zero_copy_only=False).tolist(), tokenizer, cache
    )
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
    indices = fragments.indices.to_numpy()
    token_ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
        segments.concat_ranges(
            segments.lengths_to_bounds(lengths)[indices], lengths[indices]
        )
    ]
    return (
        token_ids,
        segments.lengths_to_bounds(lengths[indices])[
            fragment_bounds.searchsorted(text_bounds)
        ],
    )


def _encode_fragments(
    fragments: list[str], tokenizer: Tokenizer, cache: dict[str, bytes]
) -> list[bytes]:
    encoded = list(map(cache.get, fragments))
    cache_misses = [
        index for index, token_ids in enumerate(encoded) if token_ids is None
    ]
    for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
        batch_indices = cache_misses[start : start + _FRAGMENTS_PER_CALL]
        results = tokenizer.encode_batch_fast(
            [fragments[index] for index in batch_indices], add_special_tokens=False
        )
        for index, result in zip(batch_indices, results):
            encoded[index] = struct.pack(f"<{len(result)}I", *result.ids)
            if len(cache) < _MEMO_FRAGMENTS and len(fragments[index]) <= _MEMO_CHARS:
                cache[fragments[index]] = encoded[index]
    return encoded


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = segments.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = (
        n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    offsets = (segments.lengths_to_bounds(end - start) * ID_TYPE.itemsize).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
            ),
        }
    )
