"""Maintain silver, gold and the latest record for each order from a stream of orders.

Input streams have a unique `row_id` and the source columns, with null for missing values.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderkiln.operators.changes import KPI_COLUMNS
from orderkiln.operators.enrichment import enrich, build_silver_rows
from orderkiln.operators.kpis import aggregate_kpi_totals
from orderkiln.operators.validation import (
    REASON_COLUMN,
    split_stored_rows,
    materialize_split,
    tag_rejected,
)
from orderkiln.plans.dead_letters import dead_letter_append
from orderkiln.plans.gold import apply_gold_delta
from orderkiln.schemas import LONG, SOURCE, TEXT, UTC_TIME, Columns
from orderkiln.sources.lake import Lake
from orderkiln.sources.releases import ReleaseStore
from orderkiln.streaming.merged_table import MergedTable
from orderkiln.streaming.runner import batch_time, start_foreach_batch
from orderkiln.streaming.tagging import start_tagged_stream, start_dedup_stream

_LATEST_RECORD: Columns = {
    "row_id": LONG,
    "arrived_at": UTC_TIME,
    **{name: SOURCE[name] for name in KPI_COLUMNS},
}
LATEST_ORDERS: Columns = {"order_id": TEXT, **_LATEST_RECORD, "sound_copies": LONG}


def route_orders(
    orders: DataFrame, lake: Lake, every: str | None = None, at: datetime | None = None
) -> StreamingQuery:
    """Route each row exactly once to silver or the dead-letter table, which uses the batch id as its run id."""

    def route_batch(
        batch_df: DataFrame, first_occurrences: DataFrame, batch_id: int
    ) -> None:
        now = batch_time(at)
        valid_df, rejected_df = split_stored_rows(batch_df, now, first_occurrences)
        dead_letter_append(rejected_df, lake, batch_id)
        lake.silver.batch(batch_id).replace(
            build_silver_rows(valid_df, now, keep=lake.trace)
        )

    return start_dedup_stream(
        orders, route_batch, lake.checkpoint("routing", "dead_letters", "silver"), every
    )


def routing_report(lake: Lake) -> DataFrame:
    """Return each row's destination. The lake must have `row_id` as a lineage column."""
    valid_df = lake.silver.read().select(
        "row_id", "order_id", F.lit("silver").alias("destination"), "revenue_usd"
    )
    rejected_df = lake.dead_letters.read().select(
        "row_id", "order_id", F.lit("dead_letters").alias("destination"), REASON_COLUMN
    )
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def maintain_gold(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally refresh and publish the five gold tables from each batch's valid orders.

    There is no watermark: an order counts toward the month of its order date, however late it arrives.
    """

    def refresh_gold(tagged_df: DataFrame, batch_id: int) -> None:
        apply_gold_delta(
            aggregate_kpi_totals(
                enrich(tagged_df.where(F.col(REASON_COLUMN).isNull()))
            ),
            lake.gold,
            batch_id,
        )

    return start_tagged_stream(
        orders, refresh_gold, lake.checkpoint("kpi", "gold"), every
    )


def latest_orders_table(lake: Lake) -> MergedTable:
    """Return the table of each order's latest valid record by arrival time, with row id as the tiebreaker."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("order_id").agg(
            F.max_by(F.struct(*_LATEST_RECORD), F.struct("arrived_at", "row_id")).alias(
                "latest"
            ),
            F.sum("sound_copies").alias("sound_copies"),
        )
        return latest_df.select("order_id", "latest.*", "sound_copies")

    return MergedTable(
        ReleaseStore(lake.spark, f"{lake.root}/latest_orders"),
        LATEST_ORDERS,
        get_latest_records,
    )


def maintain_latest_orders(
    orders: DataFrame, lake: Lake, every: str | None = None, at: datetime | None = None
) -> StreamingQuery:
    """Upsert orders into `latest_orders_table`, tolerating out-of-order updates. Invalid rows are dead-lettered."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = materialize_split(batch_df, batch_time(at))
        dead_letter_append(rejected_df, lake, batch_id)
        updates_df = enrich(valid_df).selectExpr(
            "order_id", *_LATEST_RECORD, "1L AS sound_copies"
        )
        latest_orders_table(lake).merge(updates_df, batch_id)

    return start_foreach_batch(
        tag_rejected(orders),
        upsert_batch,
        lake.checkpoint("latest_orders", "dead_letters"),
        every,
    )
