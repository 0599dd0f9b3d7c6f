"""Change detection for orders: merge deltas, reload diffs, reconciliation and version history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.comparison import concat_flagged_names
from orderkiln.operators.bitsets import BloomFilter
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.lookup import broadcast_if_small, disable_broadcast
from orderkiln.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_total,
)
from orderkiln.operators.validation import filter_by_row_rules
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import ORDER_DETAILS, SILVER

# The order columns that the KPIs depend on.
KPI_COLUMNS = (
    "order_date",
    "brand",
    "sales_channel",
    "country",
    "units_sold",
    "revenue_usd",
    "customer_rating",
)

# The warehouse may store these as floats, so the tolerance is half a unit in the last stored decimal place.
_APPROXIMATE_COLUMNS = ("revenue_usd", "customer_rating")
_TOLERANCE = 0.00005


def _pack_into_struct(df: DataFrame, columns: list[str], alias: str) -> DataFrame:
    return df.select("order_id", F.struct(*columns).alias(alias))


def compute_merge_changes(silver_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the changes from upserting a batch into silver: `sign` is 1 for rows to add, -1 for rows to remove.

    Differences in the validation timestamp alone are ignored. Silver is first filtered to the
    batch's ids, which avoids shuffling it for a small batch. Orders that the Bloom filter
    identifies as new skip the join.
    """
    value_columns = [name for name in SILVER if name != "order_id"]
    existing_df = materialize(
        silver_df.join(
            broadcast_if_small(batch_df.select("order_id")), "order_id", "left_semi"
        )
    )
    bloom_filter = BloomFilter(existing_df, "order_id")
    inserts_df = bloom_filter.strangers(batch_df, "order_id").select(
        "order_id", *value_columns, F.lit(1).alias("sign")
    )
    candidates_df = bloom_filter.narrow(batch_df, "order_id")
    joined_df = _pack_into_struct(candidates_df, value_columns, "new").join(
        disable_broadcast(_pack_into_struct(existing_df, value_columns, "old")),
        "order_id",
        "left",
    )
    new, old = F.col("new"), F.col("old")
    has_changed = ~new.dropFields("validation_timestamp").eqNullSafe(
        old.dropFields("validation_timestamp")
    )
    signed_row = F.explode(
        F.array(new.withField("sign", F.lit(1)), old.withField("sign", F.lit(-1)))
    )
    changes_df = joined_df.where(has_changed).select(
        "order_id", signed_row.alias("row")
    )
    return (
        changes_df.where(F.col("row").isNotNull())
        .select("order_id", "row.*")
        .unionByName(inserts_df)
    )


def compute_reload_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between two silver snapshots."""
    joined_df = _pack_into_struct(old_df, ORDER_DETAILS, "old").join(
        _pack_into_struct(new_df, ORDER_DETAILS, "new"), "order_id", "full"
    )
    before, after = F.col("old"), F.col("new")
    changed_columns = concat_flagged_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in ORDER_DETAILS}
    )
    return joined_df.where(~before.eqNullSafe(after)).select(
        "order_id",
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        F.when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        before["revenue_usd"].alias("old_revenue_usd"),
        after["revenue_usd"].alias("new_revenue_usd"),
    )


def reconcile(silver_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return one row per order id that is null, extra, missing, duplicated or mismatched in the warehouse.

    The warehouse has no primary key, so it is aggregated to one row per id before the join. Values
    are compared only for ids with a single warehouse row.
    """
    warehouse_by_id_df = warehouse_df.groupBy("order_id").agg(
        F.count("*").alias("copies"), F.any_value(F.struct(*KPI_COLUMNS)).alias("copy")
    )

    def is_mismatch(name: str) -> Column:
        expected = F.col("own")[name]
        actual = F.col("copy")[name]
        if name not in _APPROXIMATE_COLUMNS:
            return ~expected.eqNullSafe(actual)
        diff = F.abs(expected.cast("double") - actual)
        return F.when(diff.isNull(), expected.isNull() != actual.isNull()).otherwise(
            F.isnan(diff) | (diff > _TOLERANCE)
        )

    finding = (
        F.when(F.col("order_id").isNull(), "null id")
        .when(F.col("own").isNull(), "not in silver")
        .when(F.col("copies").isNull(), "not in warehouse")
        .when(F.col("copies") > 1, "repeated")
        .when(reduce(or_, map(is_mismatch, KPI_COLUMNS)), "values differ")
    )
    joined_df = _pack_into_struct(silver_df, list(KPI_COLUMNS), "own").join(
        warehouse_by_id_df, "order_id", "full"
    )
    return joined_df.where(finding.isNotNull()).select(
        "order_id",
        finding.alias("finding"),
        F.coalesce("copies", F.lit(0)).alias("warehouse_rows"),
        F.col("own.revenue_usd").alias("silver_revenue_usd"),
    )


def build_version_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's KPI values, with validity intervals by arrival time.

    A valid record starts a new version if it differs from the previous one. The placeholder id has
    about as many versions as rows, so the window functions run on slices of an order's history to
    avoid skew.
    """
    sort_columns = ["arrived_at", "row_id"]

    def select_kpi_values(df: DataFrame) -> DataFrame:
        return enrich(df).select(
            "order_id", *sort_columns, F.struct(*KPI_COLUMNS).alias("now")
        )

    versions = (
        OrderedGroups.of(
            filter_by_row_rules(feed_df), ["order_id"], sort_columns, select_kpi_values
        )
        .with_columns(before=lag_value("now"))
        .where(~F.col("now").eqNullSafe(F.col("before")))
        .with_columns(
            version_number=running_total(F.lit(1)), valid_to=lead_value("arrived_at")
        )
    )
    return versions.rows.select(
        "order_id",
        "version_number",
        "row_id",
        "now.*",
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
