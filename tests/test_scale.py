"""Scalability tests for data skew, physical plans and shared scratch storage."""

import random
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderkiln.catalog import QUERIES
from orderkiln.operators.components import components_by_shared_key
from orderkiln.operators.dedup import flag_duplicates
from orderkiln.operators.lookup import join_lookup
from orderkiln.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_total,
    lag_value,
    running_total,
)
from orderkiln.runtime.scratch import materialize, scratch_scope, shared_folder
from orderkiln.runtime.session import get_conf_bytes, session_settings
from orderkiln.schemas import LONG
from tests.support import (
    assert_matches_statement,
    merge_overlapping_sets,
    make_df,
    physical_plan,
    collect_sorted,
)


def make_skewed_df(spark, n_rows=30_000):
    """Build a DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(n_rows, numPartitions=12).select(
        F.col("id").alias("row_id"), key.alias("key")
    )


def largest_task_share(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def test_flag_duplicates_spreads_hot_key_across_partitions(spark, as_if_large):
    assert largest_task_share(flag_duplicates(make_skewed_df(spark), ["key"])) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join_without_skew(spark, as_if_large, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.15


def test_broadcast_threshold_applies_to_uncompressed_lookup_size(spark):
    df = make_skewed_df(spark, 30)
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000)
    )
    for threshold, threshold_bytes, expect_split in [
        ("1MB", 2**20, False),
        ("64k", 2**16, True),
    ]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
                == threshold_bytes
            )
            assert (
                "Union" in physical_plan(join_lookup(df, lookup_df, ["key"]))
            ) == expect_split


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_functions_match_native_windows(spark, as_if_large, keys):
    df = make_skewed_df(spark, 3000)
    predicate = ~F.col("row_id").between(500, 2200)
    groups = OrderedGroups.of(df, keys, ["row_id"])
    sliced = groups.where(predicate).with_columns(
        a=running_total("row_id"),
        b=group_total("row_id"),
        c=lag_value("row_id"),
        d=lead_value("row_id"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("row_id")
    native_columns = [
        F.sum("row_id").over(ordered_window),
        F.sum("row_id").over(group_window),
        F.lag("row_id").over(ordered_window),
    ]
    assert collect_sorted(sliced.rows) == collect_sorted(
        df.where(predicate).select(
            "*", *native_columns, F.lead("row_id").over(ordered_window)
        )
    )
    assert (
        largest_task_share(groups.with_columns(a=running_total("row_id")).rows) < 0.15
    )


@pytest.mark.parametrize("n_rows", [1_600_000, 3_200_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, n_rows):
    numbered_df = (
        OrderedGroups.of(spark.range(n_rows), [], ["id"])
        .with_columns(number=running_total(F.lit(1)))
        .rows
    )
    mismatch_count = F.count_if(F.col("number") != F.col("id") + 1)
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), mismatch_count)
        .collect()
    )
    _, sizes, errors = zip(*partition_stats)
    assert (sum(sizes), sum(errors)) == (n_rows, 0)
    assert max(sizes) < 375_000


def test_connected_components_handle_long_chains_and_large_groups(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 100)
    groups = [
        *zip(chain, chain[1:]),
        *zip(range(40), range(1, 41)),
        range(5000, 8000),
        [9000],
    ]
    groups += [rng.sample(range(100, 500), 2) for _ in range(200)]
    memberships = [
        {"key": key, "node": node} for key, nodes in enumerate(groups) for node in nodes
    ]
    actual_df = components_by_shared_key(
        make_df(spark, {"key": LONG, "node": LONG}, memberships)
    )
    expected_components = [
        nodes for nodes in merge_overlapping_sets(groups) if len(nodes) > 1
    ]
    assert collect_sorted(actual_df) == sorted(
        (node, min(nodes)) for nodes in expected_components for node in nodes
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("transform_silver", 0),
        ("coerce_types", 0),
        ("tag_rejected", 0),
        ("brand_performance", 1),
        ("kpi_cube", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, small_data, name, shuffles
):
    plan = physical_plan(QUERIES[name](spark, small_data))
    assert "Python" not in plan
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["dedup_keep_first", "run_row_counts", "dead_letter_backlog"]
)
def test_unbounded_join_inputs_are_not_broadcast_even_when_small(
    spark, small_data, name
):
    assert "Broadcast" not in physical_plan(QUERIES[name](spark, small_data))


def test_row_counts_use_single_scan_and_no_join(spark, small_data):
    plan = physical_plan(QUERIES["run_row_counts"](spark, small_data))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_validation_split_writes_each_row_once(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "orderkiln.runtime.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    split_df = QUERIES["validate_split"](spark, small_data)
    (table_path,) = tmp_path.iterdir()
    assert spark.read.parquet(str(table_path)).count() == split_df.count()
    assert sorted(partition.name for partition in table_path.glob("*=*")) == [
        "split_side=rejected",
        "split_side=valid",
    ]


def test_kpi_query_prunes_unused_columns(spark, small_data):
    plan = physical_plan(QUERIES["country_performance"](spark, small_data))
    assert "ReadSchema: struct<revenue_usd:decimal(15,4),country:string>" in plan


@pytest.mark.parametrize("name", ["top_models_by_country", "dead_letter_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, name):
    lines = physical_plan(QUERIES[name](spark, small_data)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize(
    "name", ["linked_order_groups", "order_version_history", "silver_upsert"]
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, awkward_data, as_if_large, name
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    done = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(3):
            if not done.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        assert_matches_statement(spark, QUERIES[name], awkward_data)
    finally:
        done.set()
        fault_injector.join()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        paths = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
            for path in paths
        )
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        shared_folder(local_session)
        == shared_folder(local_session)
        == str(*tmp_path.iterdir())
    )
