"""An exact similarity join of documents on the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). With every set sorted by ascending shingle frequency, two similar sets must share a shingle
in their prefixes. Sets are joined on those prefixes, and candidate pairs are pruned by the length,
positional and suffix filters before exact verification. The filters produce no false negatives.

A large cluster of near duplicates has too many links to materialise, so identical sets are
deduplicated and similar sets are grouped into blocks of bounded size. The prefix join first pairs
blocks, then pairs their sets within a task, which returns one row per set with its link count and
component representative.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.columns import hash_bucket
from orderkiln.llm.pairs import tiled_join
from orderkiln.llm.set_blocks import Block, find_similar_sets, summarise_links
from orderkiln.llm.shingle_sets import HOT_DOCUMENT_THRESHOLD, build_ranked_shingle_sets
from orderkiln.llm.tables import materialise, stored_briefly
from orderkiln.llm.union_find import find_component_roots
from orderkiln.operators.lookup import join_lookup, disable_broadcast

BLOCK_TOKENS = 1 << 16
_MAX_BLOCK_SETS = 512
_LINK_SCHEMA = "id long, leader long, partners long"


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    hot_documents: int = HOT_DOCUMENT_THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles` (its set size), `component_id` (the lowest id in its
    connected component) and `n_links` (the number of other documents it is directly similar to).

    Words are split on ASCII whitespace, A to Z are lower-cased, and shingles are compared by
    64-bit hashes. A text with fewer than `shingle_size` words forms a single shingle. Null and empty
    texts never match, and rows with a null `doc_id` are excluded. Rows that share a `doc_id` are
    treated as one document with the union of their shingles. Other columns are ignored.

    The last two arguments only affect partitioning: shingles in more than `hot_documents` documents
    are distributed across all tasks for counting, and a block holds about `block_tokens` shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    doc_sets = build_ranked_shingle_sets(
        docs, shingle_size, min_similarity, hot_documents
    )
    distinct_sets = materialise(
        doc_sets.where(F.size("tokens") > 0)
        .groupBy("set_key", "size", "minhash")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("tokens").alias("tokens"),
        )
    )
    with stored_briefly(_blocks(distinct_sets, block_tokens)) as blocks:
        links = materialise(
            _find_candidate_block_pairs(blocks, min_similarity).mapInArrow(
                partial(_verify_block_pairs, min_similarity), _LINK_SCHEMA
            )
        )

    set_components = (
        distinct_sets.join(
            links.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left"
        )
        .join(
            find_component_roots(links.select("id", "leader").distinct()), "id", "left"
        )
        .select(
            "set_key",
            F.coalesce("root", "id").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
    )
    doc_components = join_lookup(
        doc_sets, set_components.where(F.col("n_links") > 0), ["set_key"], "left"
    )
    return (
        docs.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(disable_broadcast(doc_components), "doc_id", "left")
        .select(
            "doc_id",
            F.zeroifnull("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the rows, unchanged, whose `doc_id` is null or the lowest in their near-duplicate group."""
    groups = jaccard_groups(docs, threshold, shingle_size)
    duplicate_ids = materialise(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _blocks(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Group sets into blocks by MinHash, so most links fall within a block. Any grouping gives correct results."""
    total_size = F.sum(F.greatest("size", F.lit(block_tokens // _MAX_BLOCK_SETS)))
    skewed_keys = (
        sets.groupBy("minhash")
        .agg(F.ceil(total_size / block_tokens).alias("lanes"))
        .where(F.col("lanes") > 1)
    )
    block_id = F.xxhash64("minhash", hash_bucket(F.coalesce("lanes", F.lit(1)), "id"))
    return (
        join_lookup(sets, skewed_keys, ["minhash"], "left")
        .groupBy(block_id.alias("block"))
        .agg(F.collect_list(F.struct("id", "copies", "size", "tokens")).alias("sets"))
    )


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    return F.call_function(
        "div",
        value * factor.numerator + (factor.denominator - 1),
        F.lit(factor.denominator),
    )


def _build_prefix_index(blocks: DataFrame, least: Fraction) -> DataFrame:
    """Index each block's prefix tokens, with size and suffix bounds and the preceding token if its sets agree on it."""
    sets = blocks.select("block", F.inline("sets"))
    prefix = F.slice(
        "tokens",
        1,
        (F.size("tokens") - _ceil_multiply(F.col("size"), least) + 1).cast("int"),
    )
    postings = sets.select("*", F.posexplode(prefix).alias("place", "token")).select(
        "token",
        F.col("block").alias("id"),
        "size",
        (F.size("tokens") - F.col("place")).alias("suffix"),
        F.zeroifnull(F.get("tokens", F.col("place") - 1)).alias("before"),
    )
    return postings.groupBy("token", "id").agg(
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.max("suffix").alias("suffix"),
        F.when(F.min("before") == F.max("before"), F.nullifzero(F.min("before"))).alias(
            "before"
        ),
    )


def _find_candidate_block_pairs(blocks: DataFrame, least: Fraction) -> DataFrame:
    """Return `sets` and `other_sets` for each candidate block pair. `other_sets` is null for intra-block comparisons."""
    a_size = F.col("a.min_size")
    b_size = F.col("b.min_size")
    length_filter = F.least("a.max_size", "b.max_size") >= _ceil_multiply(
        F.greatest(a_size, b_size), least
    )
    positional_filter = F.least("a.suffix", "b.suffix") >= _ceil_multiply(
        a_size + b_size, least / (1 + least)
    )
    # Near duplicates share most of their prefixes, so skip block pairs already matched on the preceding token.
    is_new_pair = F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
    prefixes = materialise(_build_prefix_index(blocks, least))
    condition = (
        (F.col("a.id") < F.col("b.id"))
        & is_new_pair
        & length_filter
        & positional_filter
    )
    pairs = (
        tiled_join(prefixes, prefixes, "token", condition)
        .select("a.id", "b.id")
        .toDF("block", "other")
        .distinct()
    )

    other_blocks = blocks.toDF("other", "other_sets")
    inter_block = pairs.join(disable_broadcast(blocks), "block").join(
        disable_broadcast(other_blocks), "other"
    )
    intra_block = blocks.where(F.size("sets") > 1).select("sets")
    return inter_block.select("sets", "other_sets").unionByName(
        intra_block, allowMissingColumns=True
    )


def _verify_block_pairs(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link_summaries = [np.empty((3, 0), np.int64)]
        for pair in zip(batch["sets"], batch["other_sets"]):
            sides = sorted((side.values for side in pair if side.is_valid), key=len)
            block = Block.of(pa.concat_arrays(sides))
            n_probe_sets = len(sides[0])
            first_indexed = n_probe_sets if len(sides) == 2 else 0
            link_summaries.append(
                summarise_links(
                    block, find_similar_sets(block, n_probe_sets, first_indexed, least)
                )
            )
        yield pa.record_batch(
            list(np.concatenate(link_summaries, axis=1)),
            names=["id", "leader", "partners"],
        )
