"""Ingest each incoming file as a full snapshot of the orders.

The stream must contain the raw lines of complete files, and the lake must track `file_name` for lineage.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderkiln.functions.parsing import is_malformed_date
from orderkiln.operators.coercion import coerce_date
from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.screening import REFUSED, screen_files
from orderkiln.operators.validation import split_tagged, tag_orders
from orderkiln.plans.bronze import bronze_load
from orderkiln.plans.dead_letters import dead_letter_append
from orderkiln.plans.silver import load_silver
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import LONG, TEXT, TOTAL_MONEY, UTC_TIME, Columns
from orderkiln.sources.csv_lines import to_export_rows, parse_lines, get_malformed_lines
from orderkiln.sources.lake import Lake
from orderkiln.sources.parquet import ParquetTable
from orderkiln.streaming.runner import batch_time, start_foreach_batch

SNAPSHOT_LOG: Columns = {
    "file_name": TEXT,
    "arrived_at": UTC_TIME,
    "status": TEXT,
    "batch_id": LONG,
}


def _snapshot_log(lake: Lake) -> ParquetTable:
    return lake.table("snapshots", SNAPSHOT_LOG, "batch_id")


def _latest_accepted_arrival() -> Column:
    arrival = F.struct("arrived_at", "file_name", "batch_id")
    return F.max(F.when(~F.col("status").eqNullSafe(REFUSED), arrival))


def follow_snapshots(
    lines: DataFrame, lake: Lake, every: str | None = None, at: datetime | None = None
) -> StreamingQuery:
    """Sync bronze and silver to the latest accepted file, and dead-letter invalid rows from all accepted files.

    A file with a malformed date is refused and is not loaded. Files in a batch are validated
    independently in parallel, and only the latest is written, since it would overwrite the rest.
    """
    snapshot_log = _snapshot_log(lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        now = batch_time(at)
        parsed = materialize(parse_lines(batch))
        lake.quarantine.partition("batch_id", batch_id).replace(
            get_malformed_lines(parsed)
        )
        accepted, report = screen_files(
            to_export_rows(parsed), is_malformed_date(F.col("order_date"))
        )
        arrivals = batch.groupBy("file_name").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        snapshot_log.partition("batch_id", batch_id).replace(
            arrivals.join(report, "file_name", "left")
        )
        latest_file = snapshot_log.read().agg(_latest_accepted_arrival()).first()[0]
        valid, rejected = split_tagged(tag_orders(accepted, within=["file_name"]), now)
        dead_letter_append(rejected, lake, batch_id)
        if latest_file and latest_file.batch_id == batch_id:
            is_latest_file = F.col("file_name") == latest_file.file_name
            bronze_load(coerce_date(accepted.where(is_latest_file)), lake.bronze, now)
            load_silver(
                build_silver_rows(valid.where(is_latest_file), now, keep=lake.trace),
                lake.silver,
            )

    return start_foreach_batch(
        lines,
        process_batch,
        lake.checkpoint("snapshots", "bronze", "dead_letters", "silver"),
        every,
    )


def snapshot_report(lake: Lake) -> DataFrame:
    """Return each file's status ('refused', 'current' or 'replaced') with its stored row counts and revenue."""
    snapshots = _snapshot_log(lake).read()
    current_file = snapshots.agg(_latest_accepted_arrival()["file_name"]).scalar()
    dead_letter_counts = (
        lake.dead_letters.read()
        .groupBy("file_name")
        .agg(F.count("*").alias("dead_letter_rows"))
    )
    silver_totals = (
        lake.silver.read()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("silver_rows"),
            F.sum("revenue_usd").cast(TOTAL_MONEY).alias("total_revenue_usd"),
        )
    )
    status = F.when(F.col("status") == REFUSED, REFUSED).when(
        F.col("file_name") == current_file, "current"
    )
    return (
        snapshots.select("file_name", status.otherwise("replaced").alias("status"))
        .join(dead_letter_counts, "file_name", "left")
        .join(silver_totals, "file_name", "left")
        .fillna(0, ["dead_letter_rows", "silver_rows"])
    )
