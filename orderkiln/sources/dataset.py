"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderkiln import schemas
from orderkiln.operators.coercion import nullify_missing_tokens

# Fixed UTC timestamp that queries over a data directory add to their rows, for reproducible results.
RUN_TIME = datetime(2026, 2, 1)

# The warehouse copy has no declared schema because its types depend on the last writer.
TABLES = {
    "order_feed": schemas.FEED,
    "csv_lines": schemas.LINES,
    "export_lines": schemas.EXPORT_LINES,
    "bronze_orders": schemas.BRONZE_BATCH,
    "silver_orders": schemas.SILVER,
    "warehouse_orders": None,
    "dead_letters": schemas.NUMBERED_DEAD_LETTERS,
    "reject_fixes": schemas.FIXES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, applying its declared schema if it has one."""
    columns = TABLES[name]
    reader = (
        spark.read.schema(schemas.to_struct_type(columns)) if columns else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export and convert missing-value tokens to null, as the operators expect."""
    return nullify_missing_tokens(read_table(spark, data_dir, "order_feed"))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned orders."""
    return read_table(spark, data_dir, "silver_orders")
