"""Helpers for starting streaming queries with a checkpoint, a trigger and an off-heap RocksDB state store."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderkiln.runtime.scratch import is_local, scratch_scope
from orderkiln.runtime.session import session_settings
from orderkiln.schemas import Columns, to_struct_type

BatchHandler = Callable[[DataFrame, int], None]

# Raise maxFileAge: by default, Spark skips new files modified over a week before the latest file.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits rows on a watermark advance alone, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_parquet_stream(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read Parquet files from a directory and its subdirectories as a stream."""
    return (
        spark.readStream.schema(to_struct_type(columns))
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(path)
    )


def batch_time(fixed_time: datetime | None) -> datetime:
    """Return the timestamp for a batch: `fixed_time` if provided, otherwise the current UTC time."""
    return fixed_time or datetime.now(timezone.utc)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as '30 seconds', or with `availableNow` if none is given.

    Settings already configured on the session are not overridden.
    """
    defaults = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    unset = {
        key: value
        for key, value in (defaults | _STATE_SETTINGS).items()
        if spark.conf.get(key, None) is None
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, unset):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its ID, then cleans up its scratch data."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(handler)
    )
    return start(stream.sparkSession, writer, checkpoint, interval)
