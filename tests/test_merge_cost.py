"""Tests that a merge shuffles only the rows affected by its batch. The test orders are synthetic."""

from orderkiln.plans.silver import merge_bronze
from tests.costs import recorded_stages, shuffled_rows
from tests.orders import NOW, make_feed, order, silver
from tests.support import collect_sorted


def test_merge_does_not_shuffle_silver_or_previous_merges(spark, lake):
    lake.silver.replace(silver(spark, *[order(f"S{n}") for n in range(2000)]))
    merge_bronze(make_feed(spark, *[order(f"M{n}") for n in range(2000)]), lake, 1, NOW)
    batch = make_feed(
        spark,
        order("S1", brand="Beta"),
        order("M1", brand="Beta"),
        order("M2"),
        order("N"),
    )
    with recorded_stages(spark) as stages:
        changes = merge_bronze(batch, lake, 2, NOW)
    assert collect_sorted(changes, "order_id", "brand", "sign") == [
        ("M1", "Alpha", -1),
        ("M1", "Beta", 1),
        ("N", "Alpha", 1),
        ("S1", "Alpha", -1),
        ("S1", "Beta", 1),
    ]
    assert 0 < shuffled_rows(stages) < 200
