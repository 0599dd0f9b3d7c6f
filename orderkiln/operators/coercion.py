"""Coerce source strings to typed values.

Each step skips missing columns and accepts columns that are already typed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from orderkiln.functions.parsing import (
    round_and_cast,
    parse_day_first_date,
    parse_number,
    null_if_missing,
)
from orderkiln.schemas import DATE, NUMBERS, SOURCE, TEXT, to_storage_type


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column exists and has a string type."""
    return name in df.columns and isinstance(df.schema[name].dataType, StringType)


def try_cast_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column to its declared type. Unparseable or overflowing values become null."""
    value = F.col(name)
    data_type = to_storage_type(data_type)
    if df.schema[name].dataType == data_type:
        return value
    if data_type.typeName() in ("decimal", "integer", "long"):
        return (
            parse_number(value, data_type)
            if is_string_column(df, name)
            else round_and_cast(value, data_type)
        )
    if data_type == DATE and is_string_column(df, name):
        return parse_day_first_date(value)
    return value.try_cast(data_type)


def nullify_missing_tokens(df: DataFrame, columns: Iterable[str] = SOURCE) -> DataFrame:
    """Replace missing-value tokens with null. After this step, null is the only missing value."""
    return df.withColumns(
        {name: null_if_missing(name) for name in columns if is_string_column(df, name)}
    )


def coerce_numeric(
    df: DataFrame, column_types: dict[str, DataType] = NUMBERS
) -> DataFrame:
    """Parse the numeric columns. Unparseable values become null; no rows are dropped."""
    present_columns = [name for name in column_types if name in df.columns]
    return df.withColumns(
        {
            name: try_cast_column(df, name, column_types[name])
            for name in present_columns
        }
    )


def coerce_date(df: DataFrame, name: str = "order_date") -> DataFrame:
    """Parse a day-first date column. Unparseable values become null; no rows are dropped."""
    return (
        df.withColumn(name, try_cast_column(df, name, DATE))
        if name in df.columns
        else df
    )


def parse_source_date(df: DataFrame, name: str = "order_date") -> DataFrame:
    """Parse a day-first date column strictly: nulls pass through, and a malformed date fails the job."""
    raw_value = F.col(name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"malformed date in {name}: "), raw_value)
    )
    return df.withColumn(
        name,
        F.when(
            raw_value.isNotNull(),
            F.coalesce(parse_day_first_date(raw_value), parse_error),
        ),
    )


def format_as_source_text(df: DataFrame) -> DataFrame:
    """Convert typed source columns to strings in the export format, so they can be re-ingested."""
    typed_columns = [
        name for name in SOURCE if name in df.columns and not is_string_column(df, name)
    ]
    return df.withColumns(
        {
            name: (
                F.date_format(name, "dd/MM/yyyy")
                if SOURCE[name] == DATE
                else F.col(name).cast(TEXT)
            )
            for name in typed_columns
        }
    )
