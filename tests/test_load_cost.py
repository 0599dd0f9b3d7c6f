"""Tests that a load shuffles IDs rather than full rows. The test orders are synthetic."""

from orderkiln.operators.validation import split_stored_rows, validate_split
from orderkiln.plans.medallion import run_medallion
from orderkiln.runtime.session import session_settings
from tests.costs import recorded_stages, shuffled_bytes
from tests.orders import (
    NOW,
    make_incompressible_texts,
    write_export_file,
    make_feed,
    order,
)
from tests.support import collect_sorted


def test_resumed_load_does_not_shuffle_full_rows(spark, lake, tmp_path):
    brands = make_incompressible_texts(500)
    records = [
        f"A{n % 400},05/03/2021,{brand},100,10,2,Online,USA,4"
        for n, brand in enumerate(brands)
    ]
    source = write_export_file(tmp_path / "a.csv", *records)
    with recorded_stages(spark) as stages:
        run_medallion(spark, source, lake.root, 1, NOW, stop_after="dead_letters")
        row_counts = run_medallion(
            spark, source, lake.root, 1, NOW, stop_after="silver"
        )
    assert row_counts == {"bronze": 500, "dead_letters": 100, "silver": 400}
    assert 0 < shuffled_bytes(stages) < sum(map(len, brands)) / 10


def test_validation_split_is_identical_with_and_without_bitset(spark):
    feed_df = make_feed(
        spark,
        order("A", brand=None),
        order("A"),
        order(None),
        order(None),
        order("B"),
        order("B", row_id=-9),
    )
    expected = [
        collect_sorted(df, *sorted(df.columns)) for df in validate_split(feed_df, NOW)
    ]
    for threshold in ("10MB", "-1"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert [
                collect_sorted(df, *sorted(df.columns))
                for df in split_stored_rows(feed_df, NOW)
            ] == expected
