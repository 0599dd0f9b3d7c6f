"""The five KPI tables and the additive aggregates they are derived from.

Every measure is computed from sums and counts. These are additive across tasks, batches and
retractions, so full, incremental and streaming loads share one definition.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderkiln.functions.measures import exact_mean, sum_or_zero
from orderkiln.functions.naming import camel_case
from orderkiln.operators.constraints import any_null
from orderkiln.schemas import (
    INT,
    LONG,
    MEAN_UNITS,
    RATING,
    SILVER,
    TEXT,
    TOTAL_MONEY,
    Columns,
    to_struct_type,
)

MEASURES: Columns = {
    "total_revenue_usd": TOTAL_MONEY,
    "total_units_sold": LONG,
    "total_orders": LONG,
    "avg_customer_rating": RATING,
    "avg_units_per_order": MEAN_UNITS,
}
REVENUE, UNITS, ORDERS, MEAN_RATING, UNITS_PER_ORDER = MEASURES

PARTIAL_AGGREGATES: Columns = {
    "orders": LONG,
    "revenue_sum": DecimalType(35, 4),
    "revenue_count": LONG,
    "units_sum": LONG,
    "units_count": LONG,
    "rating_sum": DecimalType(18, 2),
    "rating_count": LONG,
}
DIMENSIONS = ("brand", "year", "month", "sales_channel", "country")
TOTALS_SCHEMA: Columns = {
    "gold_table": TEXT,
    **{name: SILVER[name] for name in DIMENSIONS},
    **PARTIAL_AGGREGATES,
}
STACKED_SCHEMA: Columns = {"gold_table": TEXT, "group_key": TEXT, **MEASURES}


@dataclass(frozen=True)
class GoldTable:
    """Definition of a KPI table: its silver grouping columns and its measures."""

    name: str
    group_by: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def key(self) -> Columns:
        """The published primary key. An ungrouped table has a single row with `id` 1."""
        return {camel_case(name): SILVER[name] for name in self.group_by} or {"id": INT}

    @property
    def columns(self) -> Columns:
        """All published columns with their declared types."""
        return self.key | {name: MEASURES[name] for name in self.measures}


BRAND = GoldTable(
    "gold_brand_performance", ("brand",), (REVENUE, UNITS, ORDERS, MEAN_RATING)
)
MONTHLY = GoldTable("gold_monthly_sales", ("year", "month"), (REVENUE, UNITS, ORDERS))
CHANNEL = GoldTable(
    "gold_channel_performance", ("sales_channel",), (REVENUE, ORDERS, UNITS_PER_ORDER)
)
COUNTRY = GoldTable("gold_country_performance", ("country",), (REVENUE, ORDERS))
OVERALL = GoldTable("gold_overall_metrics", (), (REVENUE, UNITS, ORDERS, MEAN_RATING))
GOLD_TABLES = (BRAND, MONTHLY, CHANNEL, COUNTRY, OVERALL)


def _parts() -> list[Column]:
    # Widen the rating because Spark's sum of a decimal(3,2) has only eleven integer digits.
    inputs = {
        "revenue": "revenue_usd",
        "units": "units_sold",
        "rating": "cast(customer_rating as decimal(8,2))",
    }
    agg_exprs = [
        f"{func}({expr}) AS {name}_{func}"
        for name, expr in inputs.items()
        for func in ("sum", "count")
    ]
    return [F.expr(expr) for expr in ("count(*) AS orders", *agg_exprs)]


def _sum_partial_aggregates() -> list[Column]:
    return [
        F.expr(f"cast(sum({name}) AS {dtype.simpleString()}) AS {name}")
        for name, dtype in PARTIAL_AGGREGATES.items()
    ]


def _total(name: str) -> Column:
    return F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum"))


def _mean(name: str, decimal_type: str) -> Column:
    return exact_mean(F.col(f"{name}_sum").cast(decimal_type), F.col(f"{name}_count"))


_MEASURE_FORMULAS = {
    REVENUE: lambda: _total("revenue").cast(TOTAL_MONEY),
    UNITS: lambda: _total("units"),
    ORDERS: lambda: F.coalesce("orders", F.lit(0)),
    MEAN_RATING: lambda: F.round(_mean("rating", "decimal(18,2)"), 6).cast(RATING),
    UNITS_PER_ORDER: lambda: _mean("units", "decimal(19,0)").try_cast(MEAN_UNITS),
}


def _build_measure_columns(names: Iterable[str]) -> list[Column]:
    return [_MEASURE_FORMULAS[name]().alias(name) for name in names]


def _select_gold_columns(aggregated_df: DataFrame, table: GoldTable) -> DataFrame:
    key_columns = [F.col(name).alias(camel_case(name)) for name in table.group_by] or [
        F.lit(1).alias("id")
    ]
    return aggregated_df.select(*key_columns, *_build_measure_columns(table.measures))


def build_kpi_table(silver_df: DataFrame, table: GoldTable) -> DataFrame:
    """Build a KPI table directly from silver, including groups with a null key."""
    return _select_gold_columns(
        silver_df.groupBy(*table.group_by).agg(*_parts()), table
    )


def brand_performance(silver_df: DataFrame) -> DataFrame:
    """Compute revenue, units, order count and mean rating per brand."""
    return build_kpi_table(silver_df, BRAND)


def monthly_sales(silver_df: DataFrame) -> DataFrame:
    """Compute revenue, units and order count per month, sorted by year and then month name."""
    return build_kpi_table(silver_df, MONTHLY).orderBy("year", "month")


def channel_performance(silver_df: DataFrame) -> DataFrame:
    """Compute revenue, order count and mean units per order for each sales channel."""
    return build_kpi_table(silver_df, CHANNEL)


def country_performance(silver_df: DataFrame) -> DataFrame:
    """Compute revenue and order count per country, sorted by descending revenue and then country."""
    return build_kpi_table(silver_df, COUNTRY).orderBy(
        F.desc_nulls_last(REVENUE), "country"
    )


def overall_metrics(silver_df: DataFrame) -> DataFrame:
    """Return one row of revenue, units, order count and mean rating, even for empty input."""
    return build_kpi_table(silver_df, OVERALL)


def kpi_cube(
    silver_df: DataFrame,
    dimensions: Iterable[str] = ("brand", "year", "sales_channel", "country"),
) -> DataFrame:
    """Compute all measures for every subset of `dimensions`.

    `grouping_level` has one bit set per rolled-up column. Orders are pre-aggregated to the finest
    grain, so the cube expands groups rather than individual orders.
    """
    dimensions = list(dimensions)
    partials_df = silver_df.groupBy(*dimensions).agg(*_parts())
    cube_df = partials_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"), *_sum_partial_aggregates()
    )
    return cube_df.select(
        "grouping_level", *dimensions, *_build_measure_columns(MEASURES)
    )


def aggregate_kpi_totals(silver_df: DataFrame, sign: str | None = None) -> DataFrame:
    """Compute the sums and counts for all five tables in one scan, conforming to `TOTALS_SCHEMA`.

    `sign` names a column that is 1 for rows to add and -1 for rows to retract.
    """
    partials_df = silver_df.groupBy(*DIMENSIONS, *([sign] if sign else [])).agg(
        *_parts()
    )
    if sign:
        partials_df = partials_df.withColumns(
            {
                name: F.when(F.col(sign) < 0, -F.col(name)).otherwise(F.col(name))
                for name in PARTIAL_AGGREGATES
            }
        )
    table_labels = [
        F.when(F.grouping(table.group_by[0]) == 0, table.name)
        for table in GOLD_TABLES
        if table.group_by
    ]
    grouping_sets = partials_df.groupingSets(
        [list(table.group_by) for table in GOLD_TABLES], *DIMENSIONS
    )
    totals_df = grouping_sets.agg(
        F.coalesce(*table_labels, F.lit(OVERALL.name)).alias("gold_table"),
        *_sum_partial_aggregates(),
    )
    return totals_df.selectExpr(*TOTALS_SCHEMA)


def merge_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Sum the totals per group, dropping groups whose net order count is zero."""
    merged_df = (
        reduce(DataFrame.unionByName, totals_dfs)
        .groupBy("gold_table", *DIMENSIONS)
        .agg(*_sum_partial_aggregates())
    )
    return merged_df.where(F.col("orders") != 0)


def has_null_key() -> Column:
    """Return whether a totals row has a null in any of its table's key columns."""
    null_checks = [
        F.when(F.col("gold_table") == table.name, any_null(table.group_by))
        for table in GOLD_TABLES
    ]
    return F.coalesce(*null_checks)


def group_key() -> Column:
    """Return the key of a totals row as a string, in the format used by `union_gold_tables`."""
    key_string = F.concat_ws(" ", *[F.col(name).cast(TEXT) for name in DIMENSIONS])
    return F.when(F.col("gold_table") == OVERALL.name, "1").otherwise(key_string)


def gold_table(totals_df: DataFrame, table: GoldTable) -> DataFrame:
    """Build a publishable gold table from the totals, excluding groups with a null key."""
    groups_df = totals_df.where(
        (F.col("gold_table") == table.name) & ~any_null(table.group_by)
    )
    return _select_gold_columns(
        groups_df if table.group_by else groups_df.agg(*_sum_partial_aggregates()),
        table,
    )


def null_key_groups(totals_df: DataFrame) -> DataFrame:
    """Return all measures for the groups that cannot be published because of a null key."""
    return totals_df.where(has_null_key()).select(
        "gold_table", *DIMENSIONS, *_build_measure_columns(MEASURES)
    )


def null_key_report(totals_df: DataFrame) -> DataFrame:
    """Return one row per gold table with counts of all groups, null-key groups and null-key orders."""
    is_null_key = F.col("lacks_key")
    report_rows = []
    for table in GOLD_TABLES:
        matches_table = F.col("gold_table") == table.name
        report_rows.append(
            F.struct(
                F.lit(table.name).alias("gold_table"),
                (
                    F.count_if(matches_table) if table.group_by else F.lit(1).cast(LONG)
                ).alias("candidate_rows"),
                F.count_if(matches_table & is_null_key).alias("null_key_rows"),
                sum_or_zero(F.when(matches_table & is_null_key, F.col("orders"))).alias(
                    "null_key_orders"
                ),
            )
        )
    return (
        totals_df.withColumn("lacks_key", has_null_key())
        .agg(F.array(*report_rows).alias("lines"))
        .select(F.inline("lines"))
    )


def union_gold_tables(tables: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Union the gold tables, keyed by `gold_table` and `group_key`. Missing measures are null."""
    labelled_dfs = [
        df.select(
            F.lit(table.name).alias("gold_table"),
            F.concat_ws(" ", *[F.col(name).cast("string") for name in table.key]).alias(
                "group_key"
            ),
            *table.measures,
        ).to(to_struct_type(STACKED_SCHEMA))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)
