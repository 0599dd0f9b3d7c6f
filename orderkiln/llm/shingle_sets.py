"""Build each document's set of word shingles, sorted by ascending document frequency.

A corpus has about as many shingles as words, too many to shuffle as individual rows. They are packed
into blocks instead: one row of arrays per chunk of documents and target partition. The first shuffle
groups equal shingles to count them, and the second regroups the counts by document. Singleton
shingles can never match, so only their count per document is kept.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderkiln.llm import segments
from orderkiln.llm.tables import materialise, stored_briefly
from orderkiln.llm.words import iter_chunks, mix64, shingles, split_words

# Target bytes of source text per partition. A task holds one partition's shingles in memory.
PARTITION_BYTES = 8 << 20
# Caps the hot-shingle lookup table that is sent to every task, at 16 bytes per entry.
MAX_HOT_SHINGLES = 1 << 20
HOT_DOCUMENT_THRESHOLD = 2_000

_HOT_CHUNK_THRESHOLD = 3
_SHUFFLE_BLOCK_SCHEMA = "part int, doc_ids array<long>, values array<long>"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, set_key binary, minhash long, tokens array<long>"
)
# A token packs 16 * log2(shingle frequency) in the high bits and a serial number in the low bits.
_SERIAL_BITS = 53


class _HotShingles(NamedTuple):
    hashes: pa.Array
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(hashes, self.hashes).fill_null(-1).to_numpy().astype(np.int64)
        )


def build_ranked_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    min_shared_fraction: Fraction,
    hot_document_threshold: int = HOT_DOCUMENT_THRESHOLD,
) -> DataFrame:
    """Return one shingle set per `doc_id` that has at least one word.

    `size` is the number of distinct shingles. `tokens` encodes those that also occur elsewhere, rarest
    first, and is empty if they make up less than `min_shared_fraction` of the set. Identical sets
    have the same `set_key`, and similar sets are likely to have the same `minhash`.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / PARTITION_BYTES),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_shingles = _find_hot_shingles(texts, shingle_size, hot_document_threshold)

    def group_by_partition(blocks: DataFrame) -> GroupedData:
        """Group by `part` with one task per group. Hash partitioning could assign several to one task."""
        return blocks.repartitionById(n_partitions, "part").groupBy("part")

    shingle_blocks = texts.mapInArrow(
        partial(_partition_shingles, shingle_size, n_partitions, hot_shingles),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    token_blocks = group_by_partition(shingle_blocks).applyInArrow(
        lambda blocks: _count_shingles(n_partitions, hot_shingles, blocks),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    with stored_briefly(token_blocks) as staged_blocks:
        return materialise(
            group_by_partition(staged_blocks).applyInArrow(
                lambda blocks: _assemble_shingle_sets(min_shared_fraction, blocks),
                _SHINGLE_SET_SCHEMA,
            )
        )


def _iter_postings(
    shingle_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids and shingle hashes for each chunk, deduplicated within each row."""
    for batch in batches:
        for chunk in iter_chunks(batch):
            chunk_shingles = shingles(
                split_words(pc.ascii_lower(chunk["text"])), shingle_size
            )
            rows, hashes = segments.distinct_per_list(
                chunk_shingles.hashes.view(np.int64), chunk_shingles.bounds
            )
            yield chunk["doc_id"].to_numpy()[rows], hashes


def _find_hot_shingles(
    texts: DataFrame, shingle_size: int, hot_document_threshold: int
) -> _HotShingles:
    """Find shingles that would cause partition skew. They recur within chunks, so counts are pre-aggregated there."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, hashes in _iter_postings(shingle_size, batches):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"hash": unique_hashes, "count": counts}).filter(
                counts >= _HOT_CHUNK_THRESHOLD
            )

    totals = (
        texts.mapInArrow(count_frequent_shingles, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    top_shingles = (
        totals.where(F.col("count") >= hot_document_threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return _HotShingles(
        top_shingles["hash"].combine_chunks(), top_shingles["count"].to_numpy()
    )


def _hash_partition(values: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(values) % np.uint64(n_partitions)).astype(
        np.min_scalar_type(n_partitions)
    )


def _pack_shuffle_blocks(
    partition_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(partition_ids, kind="stable")
    bounds = segments.find_run_bounds(partition_ids[order])
    list_columns = [
        pa.ListArray.from_arrays(bounds, column[order]) for column in (doc_ids, values)
    ]
    return pa.record_batch(
        [partition_ids[order[bounds[:-1]]].astype(np.int32), *list_columns],
        names=["part", "doc_ids", "values"],
    )


def _unpack_shuffle_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(blocks[name]).to_numpy() for name in ("doc_ids", "values")]


def _partition_shingles(
    shingle_size: int,
    n_partitions: int,
    hot_shingles: _HotShingles,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash. Hot shingles are already counted, so partition those by document to avoid skew."""
    for doc_ids, hashes in _iter_postings(shingle_size, batches):
        yield _pack_shuffle_blocks(
            _hash_partition(
                np.where(hot_shingles.find(hashes) < 0, hashes, doc_ids), n_partitions
            ),
            doc_ids,
            hashes,
        )


def _count_shingles(
    n_partitions: int, hot_shingles: _HotShingles, blocks: pa.Table
) -> pa.Table:
    """Emit each document's shared-shingle tokens and its singleton count, encoded as a negative value."""
    doc_ids, hashes = _unpack_shuffle_blocks(blocks)
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    serials = np.cumsum(counts > 1) * (n_partitions + 1) + blocks["part"][0].as_py()
    hot_indices = hot_shingles.find(unique_hashes)
    is_hot = hot_indices >= 0
    counts[is_hot], serials[is_hot] = (
        hot_shingles.counts[hot_indices[is_hot]],
        hot_indices[is_hot] * (n_partitions + 1) + n_partitions,
    )

    is_shared = (counts > 1)[inverse]
    shared_indices = inverse[is_shared]
    tokens = (16 * np.log2(counts[shared_indices])).astype(
        np.int64
    ) << _SERIAL_BITS | serials[shared_indices]
    singleton_doc_ids, n_singletons = np.unique(doc_ids[~is_shared], return_counts=True)
    doc_ids = np.concatenate([doc_ids[is_shared], singleton_doc_ids])
    return pa.Table.from_batches(
        [
            _pack_shuffle_blocks(
                _hash_partition(doc_ids, n_partitions),
                doc_ids,
                np.concatenate([tokens, -n_singletons]),
            )
        ]
    )


def _assemble_shingle_sets(min_shared_fraction: Fraction, blocks: pa.Table) -> pa.Table:
    doc_ids, values = _unpack_shuffle_blocks(blocks)
    order = np.argsort(doc_ids, kind="stable")
    bounds = segments.find_run_bounds(doc_ids[order])
    doc_ids, values = doc_ids[order[bounds[:-1]]], values[order]

    n_singletons = segments.sum_per_list(np.maximum(-values, 0), bounds)
    doc_indices, tokens = segments.distinct_per_list(
        values[values > 0], segments.lengths_to_bounds(values > 0)[bounds]
    )
    n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
    is_candidate = (
        n_shared * min_shared_fraction.denominator
        >= (n_shared + n_singletons) * min_shared_fraction.numerator
    )
    tokens, bounds = tokens[is_candidate[doc_indices]], segments.lengths_to_bounds(
        n_shared * is_candidate
    )
    set_keys = [
        (
            doc_id.tobytes()
            if singleton_count
            else hashlib.blake2b(tokens[start:end], digest_size=16).digest()
        )
        for doc_id, singleton_count, start, end in zip(
            doc_ids, n_singletons, bounds, bounds[1:]
        )
    ]
    minhashes = np.zeros_like(doc_ids)
    minhashes[is_candidate] = np.minimum.reduceat(
        mix64(tokens).view(np.int64), bounds[:-1][is_candidate]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": n_shared + n_singletons,
            "set_key": pa.array(set_keys, pa.binary()),
            "minhash": minhashes,
            "tokens": pa.ListArray.from_arrays(bounds, tokens),
        }
    )
