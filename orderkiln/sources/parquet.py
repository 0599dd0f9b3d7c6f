"""Tables stored as plain Parquet directories that any Spark job can read."""

import dataclasses
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderkiln.runtime import files
from orderkiln.runtime.session import compilable_stages
from orderkiln.schemas import Columns, to_struct_type

log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).drop("id").to(to_struct_type(columns))


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows during the write, avoiding a second pass."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


@dataclasses.dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with a declared schema, or an inferred one if `columns` is None.

    Every write returns the number of rows written.
    """

    spark: SparkSession
    path: str
    columns: Columns | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read all rows. A table with a declared schema reads as empty before its first write."""
        if self.columns is None:
            return self.spark.read.parquet(self.path)
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.columns)
        df = self.spark.read.schema(to_struct_type(self.columns)).parquet(self.path)
        return df.selectExpr(*self.columns)

    def partition(self, name: str, value: int) -> "ParquetTable":
        """Return one partition as a table. Overwriting it keeps a run or batch idempotent."""
        return dataclasses.replace(
            self,
            path=f"{self.path}/{name}={value:d}",
            columns=self.columns
            and {
                column: data_type
                for column, data_type in self.columns.items()
                if column != name
            },
            partition_by=tuple(
                column for column in self.partition_by if column != name
            ),
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table with `df`."""
        if self.columns is not None:
            df = df.selectExpr(*self.columns).to(to_struct_type(self.columns))
        df, observation = observe_row_count(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        with compilable_stages(df.sparkSession):
            df.write.mode("overwrite").options(**options).partitionBy(
                *self.partition_by
            ).parquet(self.path)
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count
