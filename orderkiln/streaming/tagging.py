"""Validate a stream of orders and detect duplicates across micro-batches and restarts.

Spark's streaming deduplication drops duplicates, which must be dead-lettered here, and sends
all rows for a hot key to one task. Instead, the state is a running count per order ID, which
benefits from partial aggregation. Count updates arrive in the same batch as the rows: an ID is
new if and only if its running count equals its count in this batch. The cost per batch scales
with the batch size rather than the size of the history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderkiln.operators.dedup import flag_duplicates_by_join
from orderkiln.operators.lookup import disable_broadcast
from orderkiln.operators.rules import ORDER_RULES
from orderkiln.operators.validation import tag_rejected
from orderkiln.runtime.scratch import materialize
from orderkiln.runtime.session import session_settings
from orderkiln.streaming.runner import BatchHandler, start_foreach_batch

_SEEN_COUNT_COLUMN = "_rows_so_far"
# A batch may arrive as a few large files. Staging it in small row groups lets all tasks read it back,
# provided the open cost of the many small count files staged with it does not inflate the split size.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "50000"}
_LOW_OPEN_COST_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def start_tagged_stream(
    orders: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that adds `rejection_reason` to each micro-batch and passes it to `handler`."""

    def tag_batch(
        batch: DataFrame, first_occurrences: DataFrame, batch_id: int
    ) -> None:
        handler(
            tag_rejected(
                flag_duplicates_by_join(batch, first_occurrences, "row_id"), ORDER_RULES
            ),
            batch_id,
        )

    return start_dedup_stream(orders, tag_batch, checkpoint, interval)


def start_dedup_stream(
    orders: DataFrame,
    handler: Callable[[DataFrame, DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes `handler` each staged batch, the first `row_id` per new order ID, and the batch ID."""
    running_counts = orders.groupBy("order_id").agg(
        F.count("*").alias(_SEEN_COUNT_COLUMN)
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Materialize so the state is updated exactly once, even if `handler` reads the batch twice or not at all.
        with session_settings(updates.sparkSession, SMALL_ROW_GROUP_OPTIONS):
            batch = materialize(updates)
        first_occurrences = batch.groupBy("order_id").agg(
            F.min("row_id").alias("row_id"),
            (F.count("row_id") == F.max(_SEEN_COUNT_COLUMN)).alias("is_new"),
        )
        order_rows = batch.where(F.col(_SEEN_COUNT_COLUMN).isNull()).drop(
            _SEEN_COUNT_COLUMN
        )
        with session_settings(updates.sparkSession, _LOW_OPEN_COST_SETTINGS):
            handler(
                order_rows,
                disable_broadcast(first_occurrences.where("is_new")),
                batch_id,
            )

    orders_with_counts = orders.unionByName(running_counts, allowMissingColumns=True)
    return start_foreach_batch(
        orders_with_counts, process_batch, checkpoint, interval, "update"
    )
