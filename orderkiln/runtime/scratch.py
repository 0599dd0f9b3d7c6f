"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as tables, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType

from orderkiln.runtime.files import resolve_hadoop_path

_SLOT_BYTES = 16
_SCOPED_PATHS: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made_in_scope", default=None
)


class SizedDataFrame(NamedTuple):
    """A DataFrame with an upper-bound estimate of its in-memory size in bytes."""

    rows: DataFrame
    size_bytes: int


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only one machine may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderkiln-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this block or decorated function.

    Only those directories are deleted. DataFrames that read them must not be used outside the scope.
    """
    created_paths = []
    token = _SCOPED_PATHS.set(created_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for spark, path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    if (created_paths := _SCOPED_PATHS.get()) is not None:
        created_paths.append((spark, path))
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_size(df: DataFrame) -> SizedDataFrame:
    """Materialize a DataFrame and estimate its uncompressed size in the same pass."""
    column_sizes = [
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, F.sum(sum(column_sizes, F.lit(_SLOT_BYTES))).alias("bytes")
        )
    )
    return SizedDataFrame(materialized, observation.get["bytes"] or 0)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, AtomicType):
        value = F.to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return F.lit(_SLOT_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _SLOT_BYTES
