"""Test report boundary conditions on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from orderkiln import schemas
from orderkiln.catalog import QUERIES
from orderkiln.operators import kpis
from tests.awkward_tables import write_tables
from tests.orders import EARLIER, NOW, VALID_ORDER, assign_row_ids, order
from tests.support import collect_sorted


def as_text(value):
    if isinstance(value, (Decimal, float)):
        return f"{round(float(value), 3) + 0:g}"
    return (
        f"{value:%Y-%m-%d}"
        if isinstance(value, date)
        else "-" if value is None else str(value)
    )


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and format each row, or its selected columns, as a string."""

    def run(name, *columns, **tables):
        result_df = QUERIES[name](
            spark,
            write_tables(
                tmp_path,
                {table: assign_row_ids(rows) for table, rows in tables.items()},
            ),
        )
        return [
            " ".join(map(as_text, row)) for row in collect_sorted(result_df, *columns)
        ]

    return run


def sale(revenue=100, day="2021-03-05", **changes):
    """Build a typed order record, defaulting to the cleaned form of `VALID_ORDER`."""
    order_date = day and date.fromisoformat(str(day))
    date_parts = (
        {
            "year": order_date.year,
            "month": f"{order_date:%B}",
            "day_of_week": f"{order_date:%A}",
        }
        if order_date
        else {}
    )
    amounts = {
        "units_sold": 1,
        "final_price_usd": 100,
        "revenue_usd": revenue,
        "discount_amount": 0,
    }
    values = (
        VALID_ORDER
        | {"order_id": "A", "order_date": order_date}
        | date_parts
        | amounts
        | changes
    )
    decimal_columns = [
        name for name in values if isinstance(schemas.SILVER.get(name), DecimalType)
    ]
    return values | {
        name: Decimal(str(values[name]))
        for name in decimal_columns
        if values[name] is not None
    }


def make_dead_letter(letter_id, run_id=1, reason="r", at=EARLIER, **values):
    return {
        "letter_id": letter_id,
        "run_id": run_id,
        "rejection_reason": reason,
        "rejected_at": at,
    } | values


def make_lines(**files):
    file_lines = [
        (name, line) for name, text in files.items() for line in text.split("\n")
    ]
    return [
        {"line_id": n, "file_name": name, "line_text": line}
        for n, (name, line) in enumerate(file_lines)
    ]


def test_growth_is_null_after_missing_or_zero_revenue_month(report):
    revenue_by_month = {
        "2021-01": 100,
        "2021-02": 150,
        "2021-04": None,
        "2021-05": 10,
        "2022-01": 50,
    }
    sales = [
        sale(9, None),
        *(
            sale(revenue, f"{month}-09", brand=None)
            for month, revenue in revenue_by_month.items()
        ),
    ]
    assert report("monthly_brand_growth", silver_orders=sales) == [
        "- 2021-01-01 100 100 - -",
        "- 2021-02-01 150 250 0.5 -",
        "- 2021-04-01 0 250 - -",
        "- 2021-05-01 10 260 - -",
        "- 2022-01-01 50 50 - -0.5",
    ]


def test_rolling_windows_use_calendar_days(report):
    sales = [
        sale(revenue, f"2021-01-{day:02}")
        for day, revenue in [(1, 1), (7, 2), (8, 4), (28, 8), (29, -16)]
    ]
    actual = report(
        "rolling_brand_revenue",
        "order_date",
        "revenue_7d_usd",
        "revenue_28d_usd",
        silver_orders=sales,
    )
    assert [row[8:] for row in actual] == [
        "01 1 1",
        "07 3 3",
        "08 6 7",
        "28 8 15",
        "29 -8 -2",
    ]


def test_weekday_revenue_is_averaged_over_trading_days(report):
    sale_args = [
        (10, "2021-03-05"),
        (20, "2021-03-05"),
        (30, "2021-03-12"),
        (None, "2021-03-06"),
        (99, None),
    ]
    actual = report(
        "weekday_channel_pattern",
        silver_orders=[sale(*args, sales_channel=None) for args in sale_args],
    )
    assert actual == ["- Friday 3 60 2 30 0.75", "- Saturday 1 0 1 0 0.25"]


def test_exactly_three_times_expected_orders_is_not_an_anomaly(report):
    weekly_counts = {
        "A": [2] * 8 + [6],
        "B": [2] * 8 + [7],
        "C": [6] * 8 + [2],
        "D": [5] * 8 + [0],
    }
    days = [date(2021, 1, 1) + timedelta(weeks=week) for week in range(9)]
    sales = [
        sale(1, day, country=country)
        for country in weekly_counts
        for day, n in zip(days, weekly_counts[country])
        for _ in range(n)
    ]
    actual = report(
        "daily_order_anomalies",
        "country",
        "total_orders",
        "expected_orders",
        "status",
        silver_orders=sales,
    )
    assert actual == ["A 6 2 normal", "B 7 2 spike", "C 2 6 normal", "D 0 5 drop"]


def test_late_arriving_orders_restate_monthly_totals(report):
    arrivals = [("A", 2), ("B", 5), ("C", 5), ("D", 5), ("A", 6)]
    feed = [
        order(order_id, arrived_at=datetime(2021, month, 28))
        for order_id, month in arrivals
    ]
    assert report("late_order_restatements", order_feed=feed) == [
        "2021-03-01 2021-02-01 -1 1 100 100 0.25",
        "2021-03-01 2021-05-01 2 3 300 400 1",
    ]


def test_tied_brands_share_a_rank(report):
    rows = [
        (2020, "X", 40),
        (2020, "Y", 40),
        (2020, "Z", 20),
        (2020, None, 7),
        (2021, "X", -5),
        (2022, "Y", 1),
    ]
    sales = [
        sale(revenue, year=year, brand=brand, country="C")
        for year, brand, revenue in rows
    ]
    assert report("brand_market_share", silver_orders=sales) == [
        *("C 2020 X 40 0.4 1 -", "C 2020 Y 40 0.4 1 -", "C 2020 Z 20 0.2 3 -"),
        *("C 2021 X -5 - 1 0.4", "C 2022 Y 1 1 1 -"),
    ]


def test_top_models_break_ties_by_code_point(report):
    sales = [sale(5, model_name=name) for name in "aBCDEFGHIJKK"]
    actual = report(
        "top_models_by_country", "model_rank", "model_name", silver_orders=sales
    )
    assert actual == [f"{rank} {name}" for rank, name in enumerate("KBCDEFGHIJ", 1)]


def test_abc_class_boundaries_at_80_and_95_percent(report):
    sales = [
        sale(revenue, model_name=name)
        for name, revenue in zip("vwxyz", [40, 40, 15, 5, 0])
    ]
    actual = report(
        "model_abc_classes",
        "model_name",
        "cumulative_share",
        "abc_class",
        silver_orders=sales,
    )
    assert actual == ["v 0.4 A", "w 0.8 A", "x 0.95 B", "y 1 C"]


def test_discount_band_upper_bound_is_inclusive(report):
    percents = [None, 0, 10, "10.01", 20, 30, "30.01", -1]
    sales = [
        sale(discount_percent=percent, discount_amount=3, units_sold=-2)
        for percent in percents
    ]
    columns = "discount_band", "discount_given_usd", "order_share"
    actual = report("discount_band_performance", *columns, silver_orders=sales)
    assert actual == [
        "none -12 0.25",
        "other -12 0.25",
        "up to 10 -6 0.125",
        "up to 20 -12 0.25",
        "up to 30 -6 0.125",
    ]


def test_top_size_tie_resolves_to_smallest_size(report):
    sales = [
        sale(size=size, units_sold=units)
        for size, units in [(8, 1), (9.5, 2), (10, 2), (10, -1), (None, 9)]
    ]
    actual = report(
        "size_curve",
        "size",
        "unit_share",
        "cumulative_share",
        "is_top_size",
        silver_orders=sales,
    )
    assert actual == ["8 0.2 0.2 False", "9.5 0.4 0.6 True", "10 0.4 1 False"]


def test_other_payments_include_nulls_and_variants(report):
    sales = [
        sale(payment_method=method)
        for method in ("Card", "Card", "Bank Transfer", "card", None)
    ]
    assert report("payment_mix_by_segment", silver_orders=sales) == [
        "Avalon Online - 2 0 0 1 2 5 500"
    ]


def test_percentiles_are_not_interpolated(report):
    sales = [*map(sale, [30, -10, 20, 0, None]), sale(7, brand=None)]
    assert report("order_value_percentiles", silver_orders=sales) == [
        "- 1 7 7 7 7 7",
        "Alpha 4 -10 0 20 30 30",
    ]


def test_exactly_three_times_median_price_is_not_an_outlier(report):
    sales = [
        sale(order_id=str(n), base_price_usd=price)
        for n, price in enumerate([9.99, 10, 30, 31, 90, 90.01])
    ]
    small_group = [
        sale(order_id=f"x{n}", year=1999, base_price_usd=price)
        for n, price in enumerate([1, 1, 1, 99])
    ]
    actual = report(
        "list_price_outliers",
        "order_id",
        "median_price_usd",
        "group_orders",
        silver_orders=sales + small_group,
    )
    assert actual == ["0 30 6", "5 30 6"]


def test_column_profile_compares_values_as_strings(report):
    profile = report(
        "feed_column_profile",
        order_feed=[order("A", size=size) for size in ("2.0", "2", "é", "NA", "")],
    )
    assert len(profile) == 18 and {"size 2 3 3 1 3 2 1", "color 5 0 0 - - - 0"} <= set(
        profile
    )


def test_data_dictionary_bounds_are_inclusive(report):
    valid_sale = sale(
        discount_percent=30, units_sold=4, customer_rating=3, gender="Men"
    )
    invalid_sale = sale(
        order_id="B",
        discount_percent=30.1,
        units_sold=0,
        customer_rating=None,
        gender="men",
    )
    actual = report("dictionary_violations", silver_orders=[valid_sale, invalid_sale])
    assert actual == ["B discount_percent 30.10", "B gender men", "B units_sold 0"]


def test_price_audit_tolerates_one_cent_per_unit(report):
    source_amounts = {
        "A": (100.01, 200.02),
        "B": (100.02, 200),
        "C": (100, 200.03),
        "D": (None, 190),
    }
    bronze = [
        sale(revenue, order_id=order_id, final_price_usd=price, units_sold=2)
        for order_id, (price, revenue) in source_amounts.items()
    ]
    actual = report(
        "price_recalculation_audit",
        "order_id",
        "finding",
        "revenue_gap_usd",
        bronze_orders=bronze,
    )
    assert actual == [
        "B price differs 0",
        "C revenue differs 0.03",
        "D not comparable -10",
    ]


@pytest.mark.parametrize(
    ("sound", "expected"), [(5, ["- X 5 5 2", "a.csv X 5 5 2"]), (4, [])]
)
def test_lift_of_exactly_two_is_a_hotspot(report, sound, expected):
    invalid_orders = [
        order(f"bad {n}", brand=None, country="X", sales_channel="NA") for n in range(5)
    ]
    feed = [*invalid_orders, *invalid_orders, *(order(str(n)) for n in range(sound))]
    columns = "file_name", "country", "matching_rows", "rejected_rows", "lift"
    assert report("reject_hotspots", *columns, order_feed=feed) == expected


def test_delivery_drift_is_total_variation_distance(report):
    feed = [
        order("A", file_name=name, country=country)
        for name, country in zip("aabb", ["X", "X", "X", None])
    ]
    actual = report(
        "delivery_drift",
        "column_name",
        "file_name",
        "distance",
        "inflated_value",
        order_feed=feed,
    )
    assert [row for row in actual if row.startswith("country")] == [
        "country a 0.25 X",
        "country b 0.25 -",
    ]


def test_header_drift(report):
    header = ",".join(schemas.SOURCE)
    drifted_header = header.replace(
        "order_id,order_date,brand", "order_date,order_id,Brand,Brand"
    )
    actual = report(
        "csv_header_drift",
        csv_lines=make_lines(
            a=f"\ufeff{header}", b=f'{drifted_header}\nshort\n\n"open'
        ),
    )
    assert actual == ["a   False 0 0 0", "b brand Brand,Brand True 2 1 1"]


def test_cleaning_skips_steps_with_missing_columns(report):
    lines = make_lines(
        a="order_id,final_price_usd,units_sold\nA,5,2\nA,5,2\nB,5,",
        b="order_id,revenue_usd\nA,7",
        c="brand",
    )
    assert report("clean_with_absent_columns", csv_lines=lines) == [
        "a 1 2 10",
        "b 1 0 7",
        "c 0 0 -",
    ]


def test_revenue_bridge_reconciles_to_gold_revenue(report):
    feed = [
        order("A", revenue_usd="90"),
        order("A", revenue_usd="20"),
        order("B", brand=None, revenue_usd="5"),
    ]
    steps = report(
        "revenue_bridge", "step_number", "amount_usd", "balance_usd", order_feed=feed
    )
    assert steps == [
        "0 115 115",
        "1 -20 95",
        "2 0 95",
        "3 -5 90",
        "4 0 90",
        "5 0 90",
        "6 0 90",
        "7 0 90",
        "8 10 100",
    ]
    assert report("export_brand_performance", kpis.REVENUE, order_feed=feed) == ["100"]


def test_offline_losses_count_duplicate_orders_once(report):
    feed = [
        order(schemas.PLACEHOLDER_ORDER_ID, units_sold=units)
        for units in ("1", "1", "3", "3", "two")
    ]
    assert report("offline_till_losses", order_feed=feed) == [
        "2021 Avalon 1 100 1 300 0.75"
    ]


def test_merge_impact_equals_change_in_gold_kpis(report):
    tables = {
        "silver_orders": [sale(70, country="Old"), sale(order_id="B")],
        "bronze_orders": [sale(), sale(order_id="B"), sale(order_id="C", units_sold=2)],
    }

    def get_country_kpis(name, *measures):
        rows = report(name, "gold_table", "group_key", *measures, **tables)
        return [
            row.partition(" ")[2] for row in rows if row.startswith(kpis.COUNTRY.name)
        ]

    assert get_country_kpis("publish_gold_kpis", kpis.ORDERS, kpis.REVENUE) == [
        "Avalon 1 100",
        "Old 1 70",
    ]
    assert get_country_kpis(
        "merge_kpi_impact", "order_change", "revenue_change_usd"
    ) == ["Avalon 2 300", "Old -1 -70"]
    assert get_country_kpis("gold_incremental_refresh", kpis.ORDERS, kpis.REVENUE) == [
        "Avalon 3 400"
    ]


def test_duplicates_conflict_on_number_format_but_not_missing_tokens(report):
    amended = order("B", file_name="b.csv", units_sold="1.0", brand=None)
    feed = [
        order("A"),
        order("B"),
        order("A", color="N/A"),
        amended,
        order(None),
        order("NA"),
        order("C"),
    ]
    assert report("duplicate_order_conflicts", order_feed=feed) == [
        "A 2 1 1 1 3 ",
        "B 2 2 2 2 4 brand,units_sold",
    ]


def test_order_is_reported_lost_only_if_later_duplicate_is_valid(report):
    feed = [
        order("A", brand=None),
        order("A", units_sold="x"),
        order("A", units_sold="2"),
        order("A"),
    ]
    feed += [order("B", brand=None), order("B", brand=None), order("C"), order("C")]
    assert report("orders_lost_to_bad_first_copy", order_feed=feed) == [
        "A 1 missing brand 2 3 200"
    ]


def test_reason_trend_fills_zeros_and_deduplicates_retries(report):
    dead_letters = [
        make_dead_letter(1),
        make_dead_letter(1),
        make_dead_letter(2, 5, "s"),
        make_dead_letter(3, 5, "s"),
    ]
    columns = (
        "run_id",
        "rejection_reason",
        "rejected_rows",
        "share_of_run",
        "change_from_previous",
    )
    actual = report("dead_letter_reason_trend", *columns, dead_letters=dead_letters)
    assert actual == ["1 r 1 1 -", "1 s 0 0 -", "5 r 0 0 -1", "5 s 2 1 2"]


def test_backlog_age_is_relative_to_latest_dead_letter_overall(report):
    dead_letters = [
        make_dead_letter(1, order_id="B"),
        *[make_dead_letter(2, reason="s", order_id="B", revenue_usd="1e2")] * 2,
    ]
    dead_letters += [make_dead_letter(3, at=NOW, order_id="A"), make_dead_letter(4)]
    assert report(
        "dead_letter_backlog", dead_letters=dead_letters, silver_orders=[sale()]
    ) == ["B 2 2026-01-01 31 s 100"]


def test_fix_audit_reports_first_matching_effect(report):
    fix_specs = [
        (9, "?", EARLIER),
        (1, "Brand", EARLIER),
        (1, "brand", NOW),
        (1, "brand", EARLIER),
        (1, "color", EARLIER),
    ]
    fixes = [
        dict(zip(schemas.FIXES, (n, *target, "x", fixed_at)))
        for n, (*target, fixed_at) in enumerate(fix_specs)
    ]
    actual = report(
        "reject_fix_audit",
        "fix_id",
        "effect",
        dead_letters=[make_dead_letter(1, color="x")] * 2,
        reject_fixes=fixes,
    )
    assert actual == [
        "0 unknown letter",
        "1 unknown column",
        "2 applied",
        "3 overridden",
        "4 no change",
    ]


def test_compaction_distinguishes_null_from_empty_string(report):
    dead_letters = [
        make_dead_letter(1),
        make_dead_letter(1),
        make_dead_letter(2, 2, at=NOW),
        make_dead_letter(3, color=""),
    ]
    columns = (
        "first_letter_id",
        "letter_count",
        "run_count",
        "first_rejected_at",
        "last_rejected_at",
    )
    actual = report("dead_letter_compaction", *columns, dead_letters=dead_letters)
    assert actual == ["1 2 2 2026-01-01 2026-02-01", "3 1 1 2026-01-01 2026-01-01"]


def test_all_rule_violations_are_listed(report):
    feed = [
        order(None, units_sold=None),
        order("NA", units_sold="x", base_price_usd=None, discount_percent="100.01"),
    ]
    actual = report(
        "union_rejected",
        "row_id",
        "rule_number",
        "is_first",
        order_feed=[*feed, order("A")],
    )
    assert actual == [
        "1 2 True",
        "1 4 False",
        "2 1 True",
        "2 2 False",
        "2 5 False",
        "2 6 False",
        "2 7 False",
    ]


def test_cube_distinguishes_null_group_from_total(report):
    cube = report(
        "kpi_cube",
        silver_orders=[
            sale(10, customer_rating=4.01),
            sale(None, country=None, units_sold=2),
        ],
    )
    expected = {
        "0 Alpha 2021 Online - - 2 1 4 2",
        "1 Alpha 2021 Online - 10 3 2 4.01 1.5",
    }
    assert len(cube) == 24 and {*expected, "15 - - - - 10 3 2 4.01 1.5"} <= set(cube)


def test_reload_diff_compares_recomputed_amounts(report):
    silver = [sale(order_id=order_id) for order_id in "ABC"]
    bronze = [
        sale(1, discount_percent=None),
        sale(order_id="B", units_sold=2, color="Red"),
        sale(order_id="D"),
    ]
    assert report("silver_reload_diff", silver_orders=silver, bronze_orders=bronze) == [
        "B changed color,units_sold,revenue_usd 100 200",
        "C removed - 100 -",
        "D added - - 100",
    ]


def test_reconciliation_tolerates_rounding_but_not_nan(report):
    shared_fields = {
        name: sale()[name]
        for name in ("order_date", "brand", "sales_channel", "country", "units_sold")
    }
    revenues = [
        ("A", 100.00004),
        ("B", 100.0001),
        ("C", float("nan")),
        ("D", 100),
        ("D", 100),
        ("X", 1),
        (None, 1),
    ]
    warehouse = [
        shared_fields
        | {"order_id": order_id, "revenue_usd": revenue, "customer_rating": 4}
        for order_id, revenue in revenues
    ]
    actual = report(
        "warehouse_reconciliation",
        silver_orders=[sale(order_id=order_id) for order_id in "ABCDE"],
        warehouse_orders=warehouse,
    )
    assert actual == [
        *("- null id 1 -", "B values differ 1 100", "C values differ 1 100"),
        *("D repeated 2 100", "E not in warehouse 0 100", "X not in silver 1 -"),
    ]


def test_reverting_to_earlier_values_creates_new_version(report):
    feed = [
        order("A", arrived_at=NOW),
        order("A"),
        order("A", units_sold="1.0"),
        order("A", country=None),
    ]
    actual = report(
        "order_version_history",
        "version_number",
        "row_id",
        "valid_to",
        "is_current",
        order_feed=feed,
    )
    assert actual == ["1 2 2026-01-01 False", "2 4 2026-02-01 False", "3 1 - True"]
