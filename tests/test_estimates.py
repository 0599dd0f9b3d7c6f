"""Tests that compare approximate aggregates and samples with exact results."""

from collections import Counter, defaultdict

import pytest

from orderkiln.reports import queries
from orderkiln.reports.rejects import review_sample
from orderkiln.schemas import SOURCE
from orderkiln.sources.dataset import read_feed, read_silver, read_table
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def data_in_many_files(spark, medium_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    for table_name in ("order_feed", "silver_orders", "dead_letters"):
        read_table(spark, medium_data, table_name).repartition(9).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(params=["medium_data", "data_in_many_files", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_orders_are_within_five_percent(spark, data):
    ids_by_period = defaultdict(list)
    for arrived_at, order_id in collect_sorted(
        read_feed(spark, data).dropna(subset="order_id"), "arrived_at", "order_id"
    ):
        for period in (f"{arrived_at:%Y-%m}", f"{arrived_at:%Y}", "all"):
            ids_by_period[period].append(order_id)
    assert collect_sorted(queries.approx_distinct_orders(spark, data)) == [
        (period, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for period, ids in sorted(ids_by_period.items())
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    revenues_by_group = defaultdict(list)
    for row in read_silver(spark, data).dropna(subset="revenue_usd").collect():
        revenues_by_group[row.country, row.year].append(row.revenue_usd)
    estimates = collect_sorted(queries.approx_order_value_quantiles(spark, data))
    assert len(estimates) == len(revenues_by_group)
    for country, year, count, *quantiles in estimates:
        revenues = revenues_by_group[country, year]
        assert (
            count == len(revenues)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(revenues)
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(revenue < quantile for revenue in revenues)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(revenue <= quantile for revenue in revenues)
                >= (probability - 0.005) * count - 1
            )


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data
):
    rows = read_feed(spark, data).collect()
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in SOURCE
        if row[column] is not None
    )
    estimates = {
        (column, value): count
        for column, value, count in queries.approx_frequent_values(
            spark, data
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_review_sample_is_stratified_uniform_and_deterministic(spark, data):
    dead_letters = read_table(spark, data, "dead_letters")
    sample = review_sample(dead_letters)
    assert collect_sorted(
        review_sample(dead_letters.union(dead_letters).repartition(5))
    ) == collect_sorted(sample)
    assert collect_sorted(review_sample(dead_letters, seed=1)) != collect_sorted(sample)
    ids_by_reason = defaultdict(list)
    sampled_rows = sample.collect()
    for reason, letter_id in collect_sorted(
        dead_letters.select("rejection_reason", "letter_id").distinct()
    ):
        ids_by_reason[reason].append(letter_id)
    for reason, stratum_ids in ids_by_reason.items():
        sampled_by_id = {
            row.letter_id: row for row in sampled_rows if row.rejection_reason == reason
        }
        assert len(sampled_by_id) == min(50, len(stratum_ids)) and set(
            sampled_by_id
        ) <= set(stratum_ids)
        weights = {
            (row.reason_letters, row.sample_weight) for row in sampled_by_id.values()
        }
        assert weights == {(len(stratum_ids), len(stratum_ids) / len(sampled_by_id))}
        assert (
            len(stratum_ids) < 200
            or 10
            <= len(set(sampled_by_id) & set(stratum_ids[: len(stratum_ids) // 2]))
            <= 40
        )
