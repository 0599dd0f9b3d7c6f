"""End-to-end tests for the medallion pipeline, from CSV to gold."""

from decimal import Decimal

import pytest

from orderkiln.operators import kpis
from orderkiln.plans import medallion
from orderkiln.plans.gold import publish_and_report
from orderkiln.plans.incremental import run_merge
from orderkiln.plans.medallion import STAGES, run_medallion
from orderkiln.runtime.scratch import shared_folder
from tests.orders import (
    EDGE_EXPORT,
    NOW,
    list_data_files,
    write_export_file,
    order,
    silver,
)
from tests.support import collect_sorted

VALID_RECORD = "A1,01/02/2024,Nova,10,0,1,Online,UK,4"


@pytest.fixture
def edge_file(tmp_path):
    return write_export_file(tmp_path / "edge.csv", *EDGE_EXPORT.splitlines()[1:])


def read_overall_metrics(lake):
    return collect_sorted(lake.gold.read()[kpis.OVERALL])[0]


def as_text(rows):
    return [" ".join(map(str, row)) for row in rows]


def test_full_load_matches_hand_computed_tables(spark, lake, edge_file):
    scratch_files = list_data_files(shared_folder(spark))
    row_counts = run_medallion(spark, edge_file, lake.root, 1, NOW)
    assert list_data_files(shared_folder(spark)) == scratch_files
    assert [row_counts[stage] for stage in STAGES[:4]] == [20, 13, 7, 7]
    assert collect_sorted(
        lake.dead_letters.read(), "rejection_reason", "order_id", "units_sold"
    ) == [
        ("duplicate order_id", None, "1"),
        ("duplicate order_id", "A1", "1"),
        ("duplicate order_id", "A2", "1"),
        *[
            ("invalid discount_percent (outside 0-100)", order_id, "1")
            for order_id in ("A16", "A6", "A7")
        ],
        *[("missing brand", order_id, "1") for order_id in ("A12", "A13", "A2")],
        ("missing order_id", None, "1"),
        ("missing units_sold", "A3", None),
        ("non-numeric value in base_price_usd", "A5", "1"),
        ("non-numeric value in units_sold", "A4", "two"),
    ]
    silver_df = lake.silver.read_as_stored()
    assert as_text(
        collect_sorted(
            silver_df,
            "orderId",
            "finalPriceUsd",
            "revenueUsd",
            "discountAmount",
            "dayOfWeek",
        )
    ) == [
        "A1 90.0000 180.0000 10.0000 Friday",
        "A10 50.0000 -50.0000 0.0000 Saturday",
        "A11 13.3273 39.9820 6.6627 Friday",
        "A14 46.3843 92.7686 3.6257 Saturday",
        "A15 40.0000 40.0000 0.0000 Wednesday",
        "A8 0.0000 0.0000 80.0000 Friday",
        "A9 60.0000 180.0000 0.0000 Monday",
    ]
    assert collect_sorted(lake.warehouse.read()) == collect_sorted(silver_df)
    assert [as_text(collect_sorted(table)) for table in lake.gold.read().values()] == [
        ["Aster -50.0000 -1 1 None", "Nova 452.7686 7 3 4.15", "Pika 79.9820 5 3 4.03"],
        [
            "2020 February -50.0000 -1 1",
            "2021 April 220.0000 4 2",
            "2021 December 39.9820 3 1",
            "2021 January 0.0000 1 1",
            "2021 March 272.7686 4 2",
        ],
        ["Online 262.7506 4 1.5000", "Retail Store 220.0000 3 1.6667"],
        ["India 220.0000 2", "UK 39.9820 2", "USA 222.7686 3"],
        ["1 482.7506 11 7 4.08"],
    ]


def test_missing_input_raises_file_not_found(spark, lake, tmp_path):
    (tmp_path / "drop").mkdir()
    for source in (str(tmp_path / "drop"), None):
        with pytest.raises(FileNotFoundError):
            run_medallion(spark, source, lake.root, 1, NOW)


def test_crashed_run_resumes_without_rerunning_stages_or_duplicating_rows(
    spark, lake, edge_file, monkeypatch
):
    original_append = medallion.dead_letter_append

    def append_then_crash(*args):
        original_append(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(medallion, "dead_letter_append", append_then_crash)
        run_medallion(spark, edge_file, lake.root, 1, NOW)
    bronze_files = list_data_files(lake.bronze.path)

    run_medallion(spark, edge_file, lake.root, 1, NOW, stop_after=kpis.MONTHLY.name)
    assert read_overall_metrics(lake) == (1, None, None, 0, None)
    partial_run_files = list_data_files(lake.root)

    assert tuple(run_medallion(spark, edge_file, lake.root, 1, NOW)) == STAGES
    assert bronze_files <= partial_run_files < list_data_files(lake.root)
    assert lake.dead_letters.read().count() == 13
    assert read_overall_metrics(lake) == (
        1,
        Decimal("482.7506"),
        11,
        7,
        Decimal("4.08"),
    )

    completed_run_files = list_data_files(lake.root)
    run_medallion(spark, edge_file, lake.root, 1, NOW)
    assert list_data_files(lake.root) == completed_run_files


@pytest.mark.parametrize("refused", [False, True])
def test_gold_tables_come_from_one_run_after_interleaved_publish(
    spark, lake, edge_file, refused
):
    run_medallion(spark, edge_file, lake.root, 1, NOW, stop_after=kpis.MONTHLY.name)
    publish_and_report(
        silver(spark, order("Z", country=None)), lake.gold, refuse_null_keys=refused
    )
    run_medallion(spark, edge_file, lake.root, 1, NOW)
    order_totals = lake.gold.read_stacked().groupBy("gold_table").sum(kpis.ORDERS)
    assert [total for _, total in collect_sorted(order_totals)] == [7] * 5


def test_merge_after_incomplete_load_syncs_gold_with_silver(
    spark, lake, edge_file, tmp_path
):
    run_medallion(spark, edge_file, lake.root, 1, NOW, stop_after="silver")
    assert (
        run_merge(write_export_file(tmp_path / "new.csv", VALID_RECORD), lake, 2, NOW)[
            "changes"
        ]
        == 2
    )
    assert read_overall_metrics(lake) == (
        1,
        Decimal("312.7506"),
        10,
        7,
        Decimal("3.98"),
    )
