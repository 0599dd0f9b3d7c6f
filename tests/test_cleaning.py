"""Test validation, enrichment and table constraints."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from orderkiln.operators import kpis
from orderkiln.operators.constraints import (
    KeyViolationError,
    conform_schema,
    enforce_schema,
    validate_primary_key,
)
from orderkiln.operators.enrichment import enrich, transform_silver
from orderkiln.operators.rules import ROW_LEVEL_RULES, Rule
from orderkiln.operators.validation import (
    REASON_COLUMN,
    tag_orders,
    tag_rejected,
    filter_valid_rows,
    validate_split,
)
from orderkiln.schemas import INT, RATING, SOURCE, to_struct_type
from orderkiln.sources.dataset import read_feed, read_silver
from tests.orders import NOW, make_feed, order, silver
from tests.support import collect_sorted


def test_validation_split_preserves_all_rows_and_values(spark, awkward_data):
    feed_df = read_feed(spark, awkward_data)
    valid_df, rejected_df = validate_split(feed_df, NOW)
    assert collect_sorted(
        valid_df.unionByName(rejected_df.drop(REASON_COLUMN, "rejected_at")),
        *feed_df.columns,
    ) == collect_sorted(feed_df)
    assert collect_sorted(rejected_df.select("rejected_at").distinct()) == [(NOW,)]
    assert collect_sorted(filter_valid_rows(feed_df)) == collect_sorted(valid_df)


def test_valid_rows_satisfy_primary_key_and_pass_revalidation(spark, awkward_data):
    valid_df = filter_valid_rows(read_feed(spark, awkward_data))
    validate_primary_key(valid_df, ["order_id"], "valid rows")
    assert validate_split(valid_df, NOW).rejected.isEmpty()


def test_validation_is_independent_of_physical_row_order(spark, awkward_data):
    feed_df = read_feed(spark, awkward_data)
    shuffled_df = feed_df.repartition(7).sortWithinPartitions(F.desc("row_id"))
    assert collect_sorted(tag_orders(shuffled_df)) == collect_sorted(
        tag_orders(feed_df)
    )


def test_skips_steps_with_missing_input_columns(spark):
    feed_df = make_feed(
        spark,
        order("A", final_price_usd="7.5", units_sold="2"),
        order("A", units_sold="two"),
    )
    partial_df = feed_df.select(
        "row_id",
        "base_price_usd",
        "final_price_usd",
        "units_sold",
        F.lit("x").alias("promo_code"),
    )
    valid_df, rejected_df = validate_split(partial_df, NOW)
    assert collect_sorted(rejected_df, "row_id", REASON_COLUMN) == [
        (2, "non-numeric value in units_sold")
    ]
    assert transform_silver(valid_df).first().asDict() == {
        "rowId": 1,
        "basePriceUsd": 100,
        "finalPriceUsd": Decimal("7.5"),
        "unitsSold": 2,
        "promoCode": "x",
        "revenueUsd": 15,
    }


def test_null_order_date_produces_null_calendar_columns(spark):
    assert collect_sorted(
        enrich(make_feed(spark, order("A", order_date=None)).repartition(2)),
        "year",
        "month",
        "day_of_week",
    ) == [(None, None, None)]


def test_supports_custom_rules(spark):
    country_rule = Rule(
        "unknown country", "country", lambda df: F.col("country") != "Avalon"
    )
    feed_df = make_feed(
        spark,
        order("A"),
        order("B", country="Mu"),
        order("C", country="Mu", brand=None),
    )
    tagged_df = tag_rejected(feed_df, [*ROW_LEVEL_RULES, country_rule])
    assert collect_sorted(tagged_df, "order_id", REASON_COLUMN) == [
        ("A", None),
        ("B", "unknown country"),
        ("C", "missing brand"),
    ]


def test_conform_schema_casts_valid_rows_and_rejects_violations(spark):
    conforming_order = order("A", units_sold="2.5", gender="👟" * 50)
    feed_df = make_feed(
        spark, conforming_order, order("B", customer_rating="9.995", gender=" " * 51)
    )
    conforming_df, violations_df = conform_schema(feed_df)
    assert conforming_df.drop("row_id").schema == to_struct_type(SOURCE)
    assert collect_sorted(conforming_df, "order_id", "units_sold") == [("A", 3)]
    assert collect_sorted(violations_df) == [
        (2, "customer_rating", "overflow", "9.995"),
        (2, "gender", "too long", " " * 51),
    ]


def test_enforce_schema_reorders_columns_and_rounds_values(spark):
    feed_df = make_feed(spark, order("A", customer_rating="4.005"))
    assert collect_sorted(
        enforce_schema(feed_df, {"customer_rating": RATING, "units_sold": INT})
    ) == [(Decimal("4.01"), 1)]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"brand": VarcharType(4)}, "too long"),
        ({"base_price_usd": RATING}, "overflow"),
        ({"brand": INT}, "not a number"),
    ],
)
def test_enforce_schema_raises_on_violation(spark, columns, problem):
    with pytest.raises(Exception, match=problem):
        enforce_schema(make_feed(spark, order("A")), columns).collect()


@pytest.mark.parametrize("ids", [["A", "A"], ["A", None]])
def test_duplicate_or_null_primary_key_raises(spark, ids):
    with pytest.raises(KeyViolationError):
        validate_primary_key(make_feed(spark, *map(order, ids)), ["order_id"], "orders")


def test_grouped_kpis_sum_to_overall_totals(spark, awkward_data):
    orders_df = read_silver(spark, awkward_data)
    kpi_dfs = [kpis.build_kpi_table(orders_df, table) for table in kpis.GOLD_TABLES]
    assert (
        len({df.agg(F.sum(kpis.REVENUE), F.sum(kpis.ORDERS)).first() for df in kpi_dfs})
        == 1
    )


def test_means_are_rounded_exactly_at_ties(spark):
    # The mean rating is 4.0049995, which rounds to 4.005 at six decimal places; mean units sold is -0.00005.
    orders_df = spark.range(20_000).selectExpr(
        "'Online' AS sales_channel",
        "0.0 AS revenue_usd",
        "if(id < 9999, 4.01, 4.00) AS customer_rating",
        "if(id = 0, -1, 0) AS units_sold",
    )
    assert kpis.overall_metrics(orders_df).first().avg_customer_rating == Decimal(
        "4.01"
    )
    assert kpis.channel_performance(orders_df).first().avg_units_per_order == Decimal(
        "-0.0001"
    )


def test_kpi_tables_are_sorted(spark):
    orders_df = silver(
        spark,
        order("A", order_date="01/01/2021", country="b"),
        order("B", order_date="01/04/2021", country="C"),
        order("C", order_date=None, country=None),
        order("D", order_date="01/05/2020", country="A", base_price_usd=None),
        order("E", order_date="01/05/2020", country="z", units_sold="2"),
    )
    months = [tuple(row[:2]) for row in kpis.monthly_sales(orders_df).collect()]
    assert months == [(None, None), (2020, "May"), (2021, "April"), (2021, "January")]
    assert [row.country for row in kpis.country_performance(orders_df).collect()] == [
        "z",
        None,
        "C",
        "b",
        "A",
    ]
