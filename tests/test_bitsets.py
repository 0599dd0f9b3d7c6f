"""Test Bloom filters and bitsets against the results expected from regular joins."""

import pytest
from pyspark.sql import functions as F

from orderkiln.operators import bitsets
from orderkiln.operators.bitsets import (
    BloomFilter,
    flag_positions,
    positions_fit_bitset,
)
from orderkiln.schemas import LONG
from tests.support import make_df, collect_sorted


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(bitsets.MAX_BYTES, 200), (64, 18_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bytes, most_strangers
):
    monkeypatch.setattr(bitsets, "MAX_BYTES", max_bytes)
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") > 0, F.col("id").cast("string"))
    )
    bloom_filter = BloomFilter(df.where("id % 10 = 0"), "key")
    matched_rows = collect_sorted(bloom_filter.narrow(df, "key"), "id")
    unmatched_rows = collect_sorted(bloom_filter.strangers(df, "key"), "id")
    assert sorted(matched_rows + unmatched_rows) == collect_sorted(df, "id")
    assert all(row_id % 10 for (row_id,) in unmatched_rows)
    assert len(matched_rows) <= 2000 + most_strangers


def test_empty_bloom_filter_matches_no_rows(spark):
    assert BloomFilter(spark.range(0), "id").narrow(spark.range(100), "id").isEmpty()


def test_positions_are_flagged_exactly(spark):
    positions = [None, -(2**63), *range(-1100, 1100), 2**40, 2**63 - 1]
    df, selected_df = (
        make_df(spark, {"at": LONG}, [{"at": position} for position in values])
        for values in (positions, positions[::3])
    )
    expected = [
        (position, index > 0 and index % 3 == 0)
        for index, position in enumerate(positions)
    ]
    assert (
        collect_sorted(flag_positions(df, selected_df, "at", "is_chosen")) == expected
    )


def test_sparse_positions_do_not_fit_bitset(spark):
    df = spark.range(400_000).withColumn("scattered", F.xxhash64("id"))
    assert positions_fit_bitset(df, "id") and not positions_fit_bitset(df, "scattered")


def test_bitsets_are_skipped_when_broadcast_is_disabled(spark, as_if_large):
    df = spark.range(100)
    assert not positions_fit_bitset(df, "id")
    assert BloomFilter(spark.range(1), "id").narrow(df, "id").count() == 100
