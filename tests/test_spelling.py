"""Test spelling reports against brute-force pairwise comparison, using synthetic misspellings."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

from orderkiln.operators.kpis import aggregate_kpi_totals
from orderkiln.reports.spelling import (
    canonical_totals,
    dimension_spelling_variants,
    model_name_clusters,
)
from orderkiln.schemas import SILVER
from orderkiln.sources.dataset import read_silver
from tests.support import merge_overlapping_sets, make_df, collect_sorted


def most_frequent_spelling(counts):
    return min(counts, key=lambda spelling: (-counts[spelling], spelling))


def within_one_edit(first, second):
    shorter, longer = sorted(
        (first.strip(" ").lower(), second.strip(" ").lower()), key=len
    )
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_clusters(silver_df):
    order_counts = Counter(
        collect_sorted(
            silver_df.dropna(subset=["brand", "model_name"]), "brand", "model_name"
        )
    )
    pairs = combinations_with_replacement(order_counts, 2)
    edges = [(a, b) for a, b in pairs if a[0] == b[0] and within_one_edit(a[1], b[1])]
    clusters = [
        {model: order_counts[model] for model in models}
        for models in merge_overlapping_sets(edges)
    ]
    return sorted(
        (
            *model,
            most_frequent_spelling(cluster)[1],
            len(cluster),
            sum(cluster.values()),
        )
        for cluster in clusters
        for model in cluster
    )


def test_spelling_variants_match_python_reference(spark, any_data):
    silver_df = read_silver(spark, any_data)
    variant_counts = defaultdict(Counter)
    revenue = Counter()
    for row in silver_df.collect():
        for column in ("brand", "country", "sales_channel"):
            if row[column] is not None:
                normalized = re.sub(
                    "[ \t\r\n]+",
                    " ",
                    unicodedata.normalize("NFKC", row[column]).lower(),
                ).strip(" ")
                variant_counts[column, normalized][row[column]] += 1
                revenue[column, row[column]] += row.revenue_usd or 0
    assert collect_sorted(dimension_spelling_variants(silver_df)) == sorted(
        (
            column,
            spelling,
            most_frequent_spelling(counts),
            order_count,
            revenue[column, spelling],
        )
        for (column, _), counts in variant_counts.items()
        if len(counts) > 1
        for spelling, order_count in counts.items()
    )


def test_canonical_totals_match_totals_after_replacing_variants(spark, awkward_data):
    silver_df = canonical_df = read_silver(spark, awkward_data)
    variants = dimension_spelling_variants(silver_df).collect()
    for column in {row.column_name for row in variants}:
        mapping = {
            row.spelling: row.canonical_spelling
            for row in variants
            if row.column_name == column
        }
        canonical_df = canonical_df.replace(mapping, subset=column)
    assert (
        collect_sorted(canonical_totals(silver_df))
        == collect_sorted(aggregate_kpi_totals(canonical_df))
        != collect_sorted(aggregate_kpi_totals(silver_df))
    )


def test_clusters_match_pairwise_reference(spark, any_data):
    silver_df = read_silver(spark, any_data)
    assert collect_sorted(model_name_clusters(silver_df)) == expected_clusters(
        silver_df
    )


def test_clustering_handles_transposed_empty_and_very_long_names(spark):
    rng = random.Random(5)
    long_name = "".join(rng.choices("abcdef", k=20_000))
    names = ["".join(rng.choices("aAb👟 ", k=rng.randrange(5, 9))) for _ in range(200)]
    models = [(rng.choice("XY"), name) for name in names]
    models += [("Z", name) for name in ("", " ", "q", "wxyz", "xwyz")]
    models += [
        ("Z", name)
        for name in (
            long_name,
            long_name + "x",
            long_name + "yz",
            long_name[:-9] + "G" * 9,
        )
    ]
    silver_df = make_df(
        spark, SILVER, [{"brand": brand, "model_name": name} for brand, name in models]
    )
    assert collect_sorted(model_name_clusters(silver_df)) == expected_clusters(
        silver_df
    )
