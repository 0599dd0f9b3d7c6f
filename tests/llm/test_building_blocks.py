"""Tests for shingle hashing, chunking, tiled joins, union-find and bounded sampling."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderkiln.llm.pairs import tiled_join
from orderkiln.llm.training import SampleLimits, sample_labelled_docs
from orderkiln.llm.union_find import find_component_roots
from orderkiln.llm.words import iter_chunks, shingles, split_words
from orderkiln.schemas import LONG
from tests.llm.corpus import make_documents, make_labels, lowest_reachable
from tests.support import make_df, collect_sorted


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaabé\x00\xa0 \n", max_size=60)), st.integers(1, 3)
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, size):
    tokenized = [(text or "").encode().split() for text in texts]
    expected = [
        [
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in tokenized
    ]
    actual = shingles(split_words(pa.array(["skipped", *texts], pa.string())[1:]), size)
    assert list(actual.bounds[1:] - actual.bounds[:-1]) == list(map(len, expected))
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(all_shingles, actual.hashes)))
        == len(set(all_shingles))
        == len(set(actual.hashes))
    )


def test_chunking_does_not_split_texts():
    texts = ["a" * 50, None, "", "b" * 7, "c" * 7, "d"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(pa.record_batch({"text": texts}), 10)
    ]
    assert chunks == [texts[:1], texts[1:5], texts[5:]]


def test_tiled_join_returns_all_pairs_and_spreads_hot_key_across_partitions(
    spark, as_if_large
):
    df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 50 + 1)
    )
    joined = tiled_join(df, df, "key", F.col("a.id") < F.col("b.id"), side=20)
    pairs = joined.select("a.id", "b.id", F.spark_partition_id()).collect()
    assert len({pair[:2] for pair in pairs}) == len(pairs) == 200 * 199 // 2 + 50
    partition_ids = [pair[2] for pair in pairs]
    assert max(map(partition_ids.count, set(partition_ids))) < len(pairs) / 5


def test_union_find_resolves_chain_and_star_components(spark):
    chain = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 300)],
        (77, 77),
        (100, 999),
    ]
    roots = find_component_roots(
        make_df(spark, {"a": LONG, "b": LONG}, [{"a": a, "b": b} for a, b in edges])
    )
    assert collect_sorted(roots) == sorted(
        (node, root)
        for node, root in lowest_reachable([], edges).items()
        if node != root
    )


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = ["x" * 5000, *(f"text {number:05}" for number in range(99))]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, [1] * 90 + [None] * 10)
    assert (
        28
        < sample_labelled_docs(
            docs, labels, SampleLimits(rows=30, text_bytes=1000)
        ).count()
        <= 30
    )
    sampled = collect_sorted(
        sample_labelled_docs(docs, labels, SampleLimits(rows=200, text_bytes=125)),
        "text",
    )
    assert len(sampled) == 12 and {text for (text,) in sampled} <= set(texts[1:90])
