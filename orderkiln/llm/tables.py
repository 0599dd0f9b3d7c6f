"""Materialise intermediate results in the shared scratch directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderkiln.runtime.files import resolve_hadoop_path
from orderkiln.runtime.scratch import materialize, new_scratch_path
from orderkiln.runtime.session import session_settings

_MATERIALISE_SETTINGS = {
    # Materialised results are never recomputed, so shuffle cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Avoid sorting by using a shuffled hash join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Size the first-level aggregation hash map to hold all the lines of a task.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
}


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once and return the stored result with its lineage truncated."""
    with session_settings(df.sparkSession, _MATERIALISE_SETTINGS):
        return materialize(df)


def materialise_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise `df` and count its rows, or only those matching `condition`, in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(
            observation,
            F.count_if(F.lit(True) if condition is None else condition).alias("rows"),
        )
    )
    return materialised_df, observation.get["rows"]


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large intermediate result in a temporary directory that is deleted when the `with` block exits."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    try:
        with session_settings(spark, _MATERIALISE_SETTINGS):
            df.write.parquet(scratch_dir)
        yield spark.read.schema(df.schema).parquet(scratch_dir)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
