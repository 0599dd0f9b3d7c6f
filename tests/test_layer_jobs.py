"""Tests for the data persisted by the silver, gold and dead-letter jobs, including after retries and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderkiln.operators import kpis
from orderkiln.operators.constraints import KeyViolationError
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.repair import add_dead_letter_ids
from orderkiln.operators.validation import REASON_COLUMN, validate_split
from orderkiln.plans.dead_letters import dead_letter_append, reprocess_dead_letters
from orderkiln.plans.gold import (
    publish_gold,
    merge_and_refresh,
    republish_gold,
    undo_and_refresh,
)
from orderkiln.plans.incremental import run_recovery
from orderkiln.plans.silver import (
    backfill_year,
    clean_bronze,
    merge_bronze,
    load_silver,
)
from orderkiln.runtime import files
from orderkiln.schemas import FIXES, NUMBERED_DEAD_LETTERS, SOURCE
from orderkiln.sources.dataset import read_table
from orderkiln.sources.parquet import ParquetTable
from tests.orders import EARLIER, NOW, list_data_files, make_feed, order, silver
from tests.support import make_df, collect_sorted


def make_order_in_year(order_id, year, **overrides):
    return order(order_id, order_date=year and f"01/06/{year}", **overrides)


def list_partition_files(lake, year):
    return list_data_files(f"{lake.silver.table.path}/orderYear={year}")


def test_dead_letters_from_typed_bronze_can_be_reingested(spark, lake, awkward_data):
    bronze = read_table(spark, awkward_data, "bronze_orders")
    counts = clean_bronze(bronze, lake, 1, NOW)
    assert counts == (
        bronze.count(),
        lake.dead_letters.read().count(),
        lake.silver.read().count(),
    )
    rejected = validate_split(bronze, NOW).rejected
    assert collect_sorted(
        enrich(lake.dead_letters.read()), *SOURCE, REASON_COLUMN
    ) == collect_sorted(enrich(rejected), *SOURCE, REASON_COLUMN)


def test_dead_letter_retry_overwrites_only_its_own_run_even_when_empty(spark, lake):
    rejected = validate_split(
        make_feed(spark, order("A"), order("A"), order("A")), NOW
    ).rejected
    for run_id in (1, 2, 2):
        dead_letter_append(rejected, lake, run_id)
    assert collect_sorted(lake.dead_letters.read(), "run_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    dead_letter_append(rejected.limit(0), lake, 2)
    assert collect_sorted(lake.dead_letters.read(), "run_id") == [(1,), (1,)]


def test_key_violation_leaves_silver_unchanged(spark, lake):
    load_silver(silver(spark, order("a1"), order("A1")), lake.silver)
    with pytest.raises(KeyViolationError):
        load_silver(silver(spark, order("B"), order("B")), lake.silver)
    assert collect_sorted(lake.silver.read(), "order_id") == [("A1",), ("a1",)]


def test_date_range_read_prunes_other_year_partitions(spark, lake):
    lake.silver.replace(
        silver(
            spark,
            make_order_in_year("A", 2021),
            make_order_in_year("B", 2022),
            make_order_in_year("C", None),
        )
    )
    for path in list_partition_files(lake, 2021) | list_partition_files(lake, 0):
        path.write_text("corrupted for the test")
    assert collect_sorted(
        lake.silver.read_between(date(2022, 6, 1), date(2023, 1, 1)), "order_id"
    ) == [("B",)]


def test_merge_is_idempotent_and_rewrites_no_partitions(spark, lake):
    lake.silver.replace(
        silver(
            spark,
            make_order_in_year("same", 2020),
            make_order_in_year("moved", 2021),
            make_order_in_year("kept", 2022),
        )
    )
    original_files = list_data_files(lake.silver.table.path)
    batch = make_feed(
        spark,
        make_order_in_year("same", 2020),
        make_order_in_year("moved", 2022),
        make_order_in_year("new", None),
        make_order_in_year("kept", 2022, brand=None),
    )
    expected = [
        ("kept", 2022, EARLIER),
        ("moved", 2022, NOW),
        ("new", None, NOW),
        ("same", 2020, EARLIER),
    ]
    for run_id, change_count in [(1, 3), (1, 3), (2, 0)]:
        assert merge_bronze(batch, lake, run_id, NOW).count() == change_count
        assert (
            collect_sorted(
                lake.silver.read(), "order_id", "year", "validation_timestamp"
            )
            == expected
        )
    assert list_data_files(lake.silver.table.path) == original_files
    assert collect_sorted(lake.dead_letters.read(), "run_id", "order_id") == [
        (1, "kept"),
        (2, "kept"),
    ]
    assert collect_sorted(lake.silver.read_years([2021])) == []
    lake.silver.compact()
    assert (
        collect_sorted(
            lake.silver.table.read(), "orderId", "year", "validationTimestamp"
        )
        == expected
    )
    assert (
        list_partition_files(lake, 2020) < original_files
        and lake.silver.merged_runs() == []
    )


def test_merge_failure_at_commit_leaves_silver_unchanged(spark, lake, monkeypatch):
    lake.silver.replace(silver(spark, order("A")))
    merge_bronze(make_feed(spark, order("B")), lake, 1, NOW)

    def raise_disk_full(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(files, "write_note", raise_disk_full)
        merge_bronze(make_feed(spark, order("A", brand="Lost")), lake, 2, NOW)
    merge_bronze(make_feed(spark, order("C")), lake, 3, NOW)
    assert collect_sorted(lake.silver.read(), "order_id", "brand") == [
        (order_id, "Alpha") for order_id in "ABC"
    ]


def test_compaction_failure_during_partition_write_loses_no_data(
    spark, lake, monkeypatch
):
    lake.silver.replace(
        silver(
            spark,
            make_order_in_year("moved", 2021),
            make_order_in_year("kept", 2022),
            make_order_in_year("other", 2023),
        )
    )
    merge_bronze(make_feed(spark, make_order_in_year("moved", 2022)), lake, 1, NOW)
    original_replace = ParquetTable.replace

    def fail_on_2022_partition(table, df):
        if table.path != f"{lake.silver.table.path}/orderYear=2022":
            return original_replace(table, df)
        for path in list_partition_files(lake, 2022):
            path.write_text("corrupted for the test")
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(ParquetTable, "replace", fail_on_2022_partition)
        lake.silver.compact()
    with pytest.raises(ValueError, match="compact the layer first"):
        lake.silver.replace_years([2023], silver(spark))
    merge_bronze(make_feed(spark, make_order_in_year("new", 2022)), lake, 2, NOW)
    expected = [("kept", 2022), ("moved", 2022), ("new", 2022), ("other", 2023)]
    assert collect_sorted(lake.silver.read(), "order_id", "year") == expected
    lake.silver.compact()
    assert collect_sorted(lake.silver.table.read(), "orderId", "year") == expected


def test_undo_restores_silver_and_gold_and_preserves_version_history(spark, lake):
    lake.silver.replace(silver(spark, order("A")))
    merge_and_refresh(make_feed(spark, order("A", brand="Beta")), lake, 1, NOW)
    merge_and_refresh(
        make_feed(spark, order("A", brand="Gamma"), order("B")), lake, 2, NOW
    )
    for _ in range(2):
        undo_and_refresh(lake, 3)
    brands_by_version = [
        [("Alpha",)],
        [("Beta",)],
        [("Alpha",), ("Gamma",)],
        [("Beta",)],
    ]
    assert [
        collect_sorted(lake.silver.read(version), "brand") for version in range(4)
    ] == brands_by_version
    assert [
        collect_sorted(lake.gold.read(version)[kpis.BRAND], "brand")
        for version in range(1, 5)
    ] == brands_by_version
    assert collect_sorted(lake.silver.read()) == collect_sorted(lake.silver.read(1))
    lake.silver.replace(silver(spark, order("B")))
    assert collect_sorted(lake.silver.read(), "order_id") == [("B",)]


def test_recovery_uses_dead_letter_from_latest_run(spark, lake):
    for run_id in (1, 2):
        invalid_orders = [
            order(str(n), brand=None, base_price_usd=str(run_id)) for n in range(20)
        ]
        dead_letter_append(
            validate_split(make_feed(spark, *invalid_orders), NOW).rejected,
            lake,
            run_id,
        )
    fix = {"column_name": "brand", "new_value": "Mended", "fixed_at": NOW}
    ids = collect_sorted(add_dead_letter_ids(lake.dead_letters.read()), "letter_id")
    run_recovery(
        make_df(spark, FIXES, [fix | {"fix_id": n, "letter_id": n} for (n,) in ids]),
        lake,
        3,
        NOW,
    )
    assert collect_sorted(lake.silver.read(), "revenue_usd") == [(2,)] * 20


def test_backfill_removes_moved_orders_from_old_partitions(spark, lake):
    existing_orders = [
        make_order_in_year("other", 2020),
        make_order_in_year("moved", 2021),
        make_order_in_year("undated", None),
        make_order_in_year("gone", 2024),
    ]
    lake.silver.replace(silver(spark, *existing_orders))
    original_files = list_partition_files(lake, 2020)
    bronze = make_feed(
        spark,
        make_order_in_year("moved", 2024),
        make_order_in_year("undated", 2024),
        make_order_in_year("other", 2023),
        make_order_in_year("other", 2024),
    )
    for _ in range(2):
        backfill_year(bronze, lake.silver, 2024, NOW)
        assert collect_sorted(lake.silver.read(), "order_id", "year") == [
            ("moved", 2024),
            ("other", 2020),
            ("undated", 2024),
        ]
    backfill_year(make_feed(spark), lake.silver, 2024, NOW)
    assert collect_sorted(lake.silver.read(), "order_id") == [("other",)]
    assert list_partition_files(lake, 2020) == original_files


def test_reprocessing_inserts_each_order_once_and_keeps_invalid_dead_letters(
    spark, lake
):
    lake.silver.replace(silver(spark, order("known")))
    invalid_orders = [
        order("known", brand=None),
        order("new", brand=None),
        order("new", brand=None),
        order("X", units_sold="?"),
    ]
    dead_letters = make_df(
        spark,
        NUMBERED_DEAD_LETTERS,
        [row | {"letter_id": n} for n, row in enumerate(invalid_orders)],
    )
    fix = {"column_name": "brand", "new_value": "Mended", "fixed_at": NOW}
    fixes = make_df(
        spark, FIXES, [fix | {"fix_id": n, "letter_id": n} for n in range(4)]
    )
    for new_order_outcomes in (["superseded", "recovered"], ["already in silver"] * 2):
        outcomes = (
            reprocess_dead_letters(dead_letters, fixes, lake, 9, NOW)
            .orderBy("letter_id")
            .collect()
        )
        assert [row.outcome for row in outcomes] == [
            "already in silver",
            *new_order_outcomes,
            "still invalid",
        ]
        assert collect_sorted(lake.silver.read(), "order_id", "brand") == [
            ("known", "Alpha"),
            ("new", "Mended"),
        ]
        assert collect_sorted(lake.dead_letters.read(), "brand", REASON_COLUMN) == [
            ("Mended", "non-numeric value in units_sold")
        ]


def test_null_key_groups_are_written_to_a_separate_table(spark, lake):
    row_counts = publish_gold(
        kpis.aggregate_kpi_totals(silver(spark, order("A"), order("B", country=None))),
        lake.gold,
    )
    assert row_counts == {table.name: 1 for table in kpis.GOLD_TABLES}
    null_key_groups = lake.gold.publication(lake.gold.live().number).held_back.read()
    assert collect_sorted(null_key_groups, "gold_table", kpis.ORDERS) == [
        (kpis.COUNTRY.name, 1)
    ]


def test_failed_gold_write_raises_and_publishes_nothing(spark, lake, monkeypatch):
    publish_gold(kpis.aggregate_kpi_totals(silver(spark, order("A"))), lake.gold)
    original_rows = collect_sorted(lake.gold.read_stacked())
    original_replace = ParquetTable.replace

    def fail_on_country_table(table, df):
        if table.path.endswith(kpis.COUNTRY.name):
            raise OSError("disk full")
        return original_replace(table, df)

    monkeypatch.setattr(ParquetTable, "replace", fail_on_country_table)
    with pytest.raises(OSError, match="disk full"):
        publish_gold(
            kpis.aggregate_kpi_totals(silver(spark, order("B", brand="Beta"))),
            lake.gold,
        )
    assert collect_sorted(lake.gold.read_stacked()) == original_rows


def test_refresh_retracts_old_values_once_after_crash_between_silver_and_gold(
    spark, lake
):
    lake.silver.replace(
        silver(spark, order("A", brand="Old"), order("B", brand="Beta"))
    )
    republish_gold(lake)
    batch = make_feed(
        spark, order("A", brand="New"), order("B", brand="Beta", customer_rating=None)
    )
    merge_bronze(batch, lake, 1, NOW)
    for run_id in (1, 1, 2):
        merge_and_refresh(batch, lake, run_id, NOW)
        assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [
            ("Beta", 100, 1, 1, None),
            ("New", 100, 1, 1, 4),
        ]


def test_first_refresh_includes_existing_silver_orders(spark, lake):
    lake.silver.replace(silver(spark, order("A")))
    merge_and_refresh(make_feed(spark, order("B")), lake, 1, NOW)
    assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [("Alpha", 200, 2, 2, 4)]


def test_totals_of_a_trillion_orders_do_not_overflow(spark):
    totals = kpis.aggregate_kpi_totals(
        silver(spark, order("A", customer_rating="4.25", units_sold="3"))
    )
    scaled = totals.withColumns(
        {
            name: (F.col(name) * 10**12).cast(dtype)
            for name, dtype in kpis.PARTIAL_AGGREGATES.items()
        }
    )
    doubled = kpis.gold_table(kpis.merge_totals(scaled, scaled), kpis.OVERALL)
    assert collect_sorted(doubled) == [(1, 600 * 10**12, 6 * 10**12, 2 * 10**12, 4.25)]
