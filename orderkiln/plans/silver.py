"""Clean bronze and load it into silver with a full reload, an upsert or a single-year backfill."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.changes import compute_merge_changes
from orderkiln.operators.constraints import validate_primary_key
from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.lookup import broadcast_if_small
from orderkiln.operators.validation import (
    materialize_split,
    tag_orders,
    filter_valid_rows,
)
from orderkiln.plans.dead_letters import dead_letter_append
from orderkiln.runtime.scratch import materialize, scratch_scope
from orderkiln.sources.jdbc import JdbcTable
from orderkiln.sources.lake import Lake
from orderkiln.sources.parquet import ParquetTable
from orderkiln.sources.silver_layer import SilverLayer, collect_partition_years

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Row counts for a bronze-to-silver run."""

    read: int
    rejected: int
    written: int


def load_silver(orders: DataFrame, silver: SilverLayer) -> int:
    """Overwrite silver and return the row count. A null or duplicate ID raises before any write."""
    validate_primary_key(orders, ["order_id"], "silver")
    return silver.replace(orders)


@scratch_scope()
def clean_bronze(bronze: DataFrame, lake: Lake, run_id: int, at: datetime) -> RowCounts:
    """Append rejected rows to the dead-letter table and overwrite silver with the enriched valid rows."""
    lake.claim("dead_letters", "silver")
    valid, rejected = materialize_split(tag_orders(bronze), at)
    rejected_count = dead_letter_append(rejected, lake, run_id)
    written_count = load_silver(build_silver_rows(valid, at), lake.silver)
    counts = RowCounts(rejected_count + written_count, rejected_count, written_count)
    log.info("run %d read %d rows, rejected %d and wrote %d", run_id, *counts)
    return counts


@scratch_scope()
def merge_bronze(bronze: DataFrame, lake: Lake, run_id: int, at: datetime) -> DataFrame:
    """Clean a batch and upsert it into silver by order ID; return the signed change rows.

    Only changed rows are written. Retrying a merged run is idempotent and returns the same changes.
    """
    lake.claim("dead_letters", "silver")
    if run_id not in lake.silver.merged_runs():
        valid, rejected = materialize_split(tag_orders(bronze), at)
        validate_primary_key(valid, ["order_id"], "silver")
        dead_letter_append(rejected, lake, run_id)
        lake.silver.merge(
            compute_merge_changes(
                lake.silver.read_candidates(valid), build_silver_rows(valid, at)
            ),
            run_id,
        )
    return lake.silver.changes(run_id)


def undo_last_merge(lake: Lake, run_id: int) -> DataFrame:
    """Roll back the last merge before this run by applying its inverse; return the signed change rows."""
    lake.claim("silver")
    if not (
        previous_runs := [run for run in lake.silver.merged_runs() if run < run_id]
    ):
        raise LookupError(
            "silver has no merge to undo since it was last replaced or compacted"
        )
    lake.silver.merge(
        lake.silver.changes(previous_runs[-1]).withColumn("sign", -F.col("sign")),
        run_id,
    )
    return lake.silver.changes(run_id)


@scratch_scope()
def backfill_year(
    bronze: DataFrame, silver: SilverLayer, year: int, at: datetime
) -> int:
    """Overwrite one year of silver with its valid bronze orders; return the number of rows written.

    An order whose date has moved into the year is removed from its old partition, which is rewritten.
    Deduplication covers all of bronze, so a first occurrence in another year still takes precedence.
    Pending merges are compacted first.
    """
    reloaded = materialize(
        build_silver_rows(filter_valid_rows(bronze), at).where(F.col("year") == year)
    )
    validate_primary_key(reloaded, ["order_id"], "silver")
    silver.compact()
    reloaded_ids = broadcast_if_small(reloaded.select("order_id"))
    stale_years = collect_partition_years(
        silver.read().join(reloaded_ids, "order_id", "left_semi")
    ) - {year}
    retained_orders = silver.read_years(stale_years).join(
        reloaded_ids, "order_id", "left_anti"
    )
    return silver.replace_years(
        stale_years | {year}, retained_orders.unionByName(reloaded)
    )


def copy_to_warehouse(silver: DataFrame, warehouse: ParquetTable | JdbcTable) -> int:
    """Overwrite the warehouse table's data and schema; return the number of rows copied."""
    if warehouse.columns is not None:
        raise ValueError(
            "a warehouse copy takes silver's schema, so its table must declare none"
        )
    return warehouse.replace(silver)
