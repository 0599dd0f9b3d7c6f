"""Batch jobs exposed as queries over the tables in a data directory.

The directory is never modified. Each job runs against a new lake in the shared scratch directory,
and the query returns what the job wrote there.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkiln.operators import constraints, kpis, validation
from orderkiln.operators.changes import build_version_history
from orderkiln.operators.lookup import disable_broadcast
from orderkiln.operators.repair import RECOVERED, compact_dead_letters
from orderkiln.operators.validation import REASON_COLUMN
from orderkiln.plans import dead_letters, gold, silver
from orderkiln.schemas import TOTAL_MONEY
from orderkiln.sources import csv_lines
from orderkiln.sources.dataset import RUN_TIME, read_feed, read_silver, read_table
from orderkiln.sources.lake import Lake


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the export's valid and rejected rows and return both; valid rows have a null reason."""
    valid, rejected = validation.materialize_split(
        validation.tag_orders(read_feed(spark, data_dir)), RUN_TIME
    )
    return valid.unionByName(rejected, allowMissingColumns=True).select(
        "row_id", "order_id", REASON_COLUMN
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export to its schema, write the conforming rows and return the type violations."""
    conforming, violations = constraints.conform_schema(read_feed(spark, data_dir))
    Lake.scratch(spark).table("conforming_rows").replace(conforming)
    return violations


def clean_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and load bronze into silver, dead-letter the rejected rows, and return silver."""
    lake = Lake.scratch(spark)
    silver.clean_bronze(read_table(spark, data_dir, "bronze_orders"), lake, 1, RUN_TIME)
    return lake.silver.read_as_stored()


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary key, overwrite the silver partitions and return silver as stored."""
    lake = Lake.scratch(spark)
    silver.load_silver(read_silver(spark, data_dir), lake.silver)
    return lake.silver.read_as_stored()


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full silver layer with its declared schema."""
    return _create_lake_with_silver(spark, data_dir).silver.read()


def silver_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 11, 15),
    last: date = date(2025, 1, 15),
) -> DataFrame:
    """Read the silver orders in a date range, pruning the partitions of other years."""
    orders = _create_lake_with_silver(spark, data_dir).silver.read_between(first, last)
    return orders.select(
        "order_id",
        "order_date",
        "brand",
        "model_name",
        "sales_channel",
        "country",
        "units_sold",
        "revenue_usd",
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned bronze batch into silver by order ID and return silver."""
    lake = _create_lake_with_silver(spark, data_dir)
    silver.merge_bronze(read_table(spark, data_dir, "bronze_orders"), lake, 1, RUN_TIME)
    return lake.silver.read()


def silver_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Backfill one year of silver from bronze and return orders, units and revenue per year."""
    lake = _create_lake_with_silver(spark, data_dir)
    silver.backfill_year(
        read_table(spark, data_dir, "bronze_orders"), lake.silver, year, RUN_TIME
    )
    order_year = F.year("order_date")
    return (
        lake.silver.read()
        .groupBy(order_year.alias("order_year"))
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(order_year == year).alias("reloaded_orders"),
            F.sum("units_sold").alias("total_units_sold"),
            F.sum("revenue_usd").cast(TOTAL_MONEY).alias("total_revenue_usd"),
        )
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every order's version history with validity intervals (SCD Type 2)."""
    history = Lake.scratch(spark).table("order_history")
    history.replace(build_version_history(read_feed(spark, data_dir)))
    return history.read()


def warehouse_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse table's data and schema with silver and return the table."""
    warehouse = Lake.scratch(spark).warehouse
    warehouse.replace(read_table(spark, data_dir, "warehouse_orders"))
    silver.copy_to_warehouse(read_silver(spark, data_dir), warehouse)
    return warehouse.read()


def dead_letter_append(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Idempotently append the export's rejected rows as a new run and return the dead-letter history."""
    lake = Lake.scratch(spark)
    history = read_table(spark, data_dir, "dead_letters")
    dead_letters.import_dead_letters(history, lake)
    run_id = dead_letters.next_run_id(history)
    rejected = validation.validate_split(read_feed(spark, data_dir), RUN_TIME).rejected
    for _ in range(attempts):
        dead_letters.dead_letter_append(rejected, lake, run_id)
    return lake.dead_letters.read()


def dead_letter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the dead-letter history, leaving the original unchanged."""
    compacted_table = Lake.scratch(spark).table("compact_dead_letters")
    compacted_table.replace(
        compact_dead_letters(read_table(spark, data_dir, "dead_letters"))
    )
    return compacted_table.read()


def dead_letter_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each corrected dead letter, with the silver revenue of recovered rows."""
    lake = _create_lake_with_silver(spark, data_dir)
    history = read_table(spark, data_dir, "dead_letters")
    fixes = read_table(spark, data_dir, "reject_fixes")
    run_id = dead_letters.next_run_id(history)
    outcomes = dead_letters.reprocess_dead_letters(
        history, fixes, lake, run_id, RUN_TIME
    )
    outcomes = outcomes.select("letter_id", "order_id", "outcome", REASON_COLUMN)
    is_recovered = F.col("outcome") == RECOVERED
    silver_revenue = disable_broadcast(
        lake.silver.read().select("order_id", "revenue_usd")
    )
    recovered = outcomes.where(is_recovered).join(silver_revenue, "order_id")
    return outcomes.where(~is_recovered).unionByName(
        recovered, allowMissingColumns=True
    )


def publish_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five gold tables and return their union. Null-key groups are quarantined."""
    gold_layer = Lake.scratch(spark).gold
    gold.publish_gold(
        kpis.aggregate_kpi_totals(read_silver(spark, data_dir)), gold_layer
    )
    return gold_layer.read_stacked()


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold and report the groups computed, quarantined and written for each table."""
    return gold.publish_and_report(
        read_silver(spark, data_dir), Lake.scratch(spark).gold
    )


def gold_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on two all-or-nothing publish attempts: orders with no null keys, then all orders."""
    gold_layer = Lake.scratch(spark).gold
    orders = read_silver(spark, data_dir)
    non_null_report, all_orders_report = (
        gold.publish_and_report(df, gold_layer, refuse_null_keys=True).select(
            F.lit(attempt).alias("attempt"), "*"
        )
        for attempt, df in enumerate([orders.dropna(subset=kpis.DIMENSIONS), orders], 1)
    )
    return non_null_report.union(all_orders_report)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze, incrementally refresh the five gold tables and return their union."""
    lake = _create_lake_with_silver(spark, data_dir)
    gold.republish_gold(lake)
    gold.merge_and_refresh(
        read_table(spark, data_dir, "bronze_orders"), lake, 1, RUN_TIME
    )
    return lake.gold.read_stacked()


def merge_series_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed by arrival year, then merge and roll back bronze; return every gold version."""
    lake = _create_lake_with_silver(spark, data_dir)
    feed = read_feed(spark, data_dir)
    arrival_year = F.year("arrived_at")
    gold.republish_gold(lake)
    batches = [
        feed.where(arrival_year == year)
        for year in sorted(feed.agg(F.collect_set(arrival_year)).first()[0])
    ]
    batches.append(read_table(spark, data_dir, "bronze_orders"))
    for run_id, batch in enumerate(batches, 1):
        gold.merge_and_refresh(batch, lake, run_id, RUN_TIME)
    gold.undo_and_refresh(lake, len(batches) + 1)
    versions = [
        lake.gold.read_stacked(version + 1).select(
            F.lit(version).alias("version_number"), "*"
        )
        for version in range(lake.gold.live().number)
    ]
    return reduce(DataFrame.union, versions)


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.silver.replace(read_silver(spark, data_dir))
    return lake
