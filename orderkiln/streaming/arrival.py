"""Ingest CSV files from a landing directory, either into bronze only or through to gold.

The stream discovers new files and tracks them in its checkpoint, so each file must have a unique
path and appear atomically. Each micro-batch then parses its files by their own headers, whereas
the CSV streaming source would apply one column order to all of them. Each batch writes only to
its own partitions, so replays are idempotent.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderkiln.operators.bitsets import BloomFilter
from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.kpis import aggregate_kpi_totals
from orderkiln.operators.lookup import disable_broadcast
from orderkiln.operators.screening import screen_dates
from orderkiln.operators.validation import split_stored_rows
from orderkiln.plans.bronze import broken_records, bronze_load
from orderkiln.plans.dead_letters import dead_letter_append
from orderkiln.plans.gold import apply_gold_delta
from orderkiln.plans.silver import load_silver, copy_to_warehouse
from orderkiln.schemas import LONG, TEXT
from orderkiln.sources.csv_files import read_export
from orderkiln.sources.lake import Lake
from orderkiln.streaming.runner import (
    FILE_SOURCE_OPTIONS,
    batch_time,
    start_foreach_batch,
)

FILES_PER_BATCH = 10_000
_ROW_IDS_PER_BATCH = 2**40
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_folder(
    landing_dir: str,
    lake: Lake,
    every: str | None = None,
    at: datetime | None = None,
    multiline: bool = True,
) -> StreamingQuery:
    """Ingest each file into bronze exactly once, rejecting the entire file if it has a malformed date.

    Corrupt records are quarantined. Rows are timestamped with `at`, which defaults to the batch time.
    """
    return _start_file_stream(
        landing_dir, lake, lake.checkpoint("arrival", "bronze"), every, at, multiline
    )


def follow_folder(
    landing_dir: str,
    lake: Lake,
    every: str | None = None,
    at: datetime | None = None,
    multiline: bool = True,
) -> StreamingQuery:
    """Ingest files like `watch_folder`, then update the dead-letter, silver, warehouse and gold tables.

    All ingested files are treated as one export, ordered by batch, path and record position. Each
    batch writes only its own rows and reads only the bronze order ids from earlier batches.
    """

    def load_downstream(batch_id: int, now: datetime) -> None:
        bronze_df = lake.bronze.partition("batch_id", batch_id).read()
        silver = lake.silver.batch(batch_id)
        valid_df, rejected_df = split_stored_rows(
            bronze_df, now, _first_rows_of_new_ids(bronze_df, lake, batch_id)
        )
        dead_letter_append(rejected_df, lake, batch_id)
        load_silver(build_silver_rows(valid_df, now), silver)
        copy_to_warehouse(
            silver.read_as_stored(), lake.warehouse.partition("batch_id", batch_id)
        )
        apply_gold_delta(aggregate_kpi_totals(silver.read()), lake.gold, batch_id)

    checkpoint = lake.checkpoint(
        "files_to_gold", "bronze", "dead_letters", "silver", "gold"
    )
    return _start_file_stream(
        landing_dir, lake, checkpoint, every, at, multiline, load_downstream
    )


def _start_file_stream(
    landing_dir: str,
    lake: Lake,
    checkpoint: str,
    every: str | None,
    at: datetime | None,
    multiline: bool,
    on_batch_loaded: Callable[[int, datetime], None] | None = None,
) -> StreamingQuery:
    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = files_df.agg(F.collect_list("path")).first()[0]
        now = batch_time(at)
        records = read_export(
            lake.spark, landing_dir, multiline, paths, batch_id * _ROW_IDS_PER_BATCH + 1
        )
        accepted_df, report_df = screen_dates(records)
        bronze_load(accepted_df, lake.bronze.partition("batch_id", batch_id), now)
        lake.quarantine.partition("batch_id", batch_id).replace(broken_records(records))
        lake.file_report.partition("batch_id", batch_id).replace(report_df)
        if on_batch_loaded:
            on_batch_loaded(batch_id, now)

    reader = lake.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.load(
        landing_dir, maxFilesPerTrigger=FILES_PER_BATCH, **FILE_SOURCE_OPTIONS
    ).select("path")
    return start_foreach_batch(file_stream, load_batch, checkpoint, every)


def _first_rows_of_new_ids(
    bronze_df: DataFrame, lake: Lake, batch_id: int
) -> DataFrame:
    """Return the lowest `row_id` of each order id not seen in earlier batches. Null ids compare equal."""
    history_df = (
        lake.table("bronze", {"order_id": TEXT, "batch_id": LONG})
        .read()
        .where(F.col("batch_id") < batch_id)
    )
    seen_ids = (
        BloomFilter(bronze_df, "order_id")
        .narrow(history_df, "order_id")
        .select("order_id", F.lit(False).alias("is_new"))
    )
    all_ids = bronze_df.select(
        "order_id", "row_id", F.lit(True).alias("is_new")
    ).unionByName(seen_ids, allowMissingColumns=True)
    first_occurrences = all_ids.groupBy("order_id").agg(
        F.min("row_id").alias("row_id"), F.every("is_new").alias("is_new")
    )
    return disable_broadcast(first_occurrences.where("is_new"))


def arrival_report(lake: Lake) -> DataFrame:
    """Return each processed file's status with its row count and order date range in bronze."""
    bronze_stats = (
        lake.bronze.read()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    processed_files = lake.file_report.read().select(
        "file_name", "status", "rows_in_file"
    )
    return processed_files.join(bronze_stats, "file_name", "left").fillna(
        0, "bronze_rows"
    )
