"""Test that queries expressible in SQL match their reference SQL on sample, edge-case and empty tables."""

import pytest

from orderkiln.catalog import QUERIES
from tests.support import assert_matches_statement

# Approximations, models and Unicode normalization are tested separately. All other queries need reference SQL.
NON_SQL_QUERIES = [
    "approx_distinct_orders",
    "approx_frequent_values",
    "approx_order_value_quantiles",
    "brand_orders_forecast",
    "canonical_gold_kpis",
    "dead_letter_review_sample",
    "dimension_spelling_variants",
    "discount_recommendation",
    "discount_response_fit",
    "missing_channel_imputation",
    "model_name_clusters",
    "model_segments",
    "rating_prediction",
]
SQL_QUERIES = [name for name in QUERIES if name not in NON_SQL_QUERIES]


@pytest.mark.parametrize("name", NON_SQL_QUERIES)
def test_non_sql_queries_handle_empty_tables(spark, name, empty_data):
    overall_row = ("gold_overall_metrics", "1", None, None, 0, None, None)
    assert QUERIES[name](spark, empty_data).collect() == (
        [overall_row] if name == "canonical_gold_kpis" else []
    )


@pytest.mark.parametrize(
    "name",
    [
        "dead_letter_reprocess",
        "delivery_drift",
        "duplicate_order_conflicts",
        "linked_order_groups",
        "list_price_outliers",
        "model_abc_classes",
        "order_value_percentiles",
        "order_version_history",
        "reject_fix_audit",
    ],
)
def test_large_data_plan_matches_reference_sql(spark, name, awkward_data, as_if_large):
    assert_matches_statement(spark, QUERIES[name], awkward_data)
