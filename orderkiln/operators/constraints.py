"""Column type and primary key constraints, which Parquet does not enforce as a database would."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, VarcharType

from orderkiln.functions.parsing import is_number
from orderkiln.operators.coercion import try_cast_column
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import SOURCE, TEXT, Columns

PROBLEMS_COLUMN = "problems"


class KeyViolationError(ValueError):
    """Raised when a table cannot be written because its primary key has nulls or duplicates."""


class SchemaValidationResult(NamedTuple):
    """The rows that conform to the schema, and one error row per invalid value."""

    rows: DataFrame
    problems: DataFrame


def _classify_type_error(
    raw_value: Column, cast_value: Column, data_type: DataType
) -> Column:
    """Return why a value violates its declared type, or null if it is valid. Nulls and rounding are allowed."""
    if isinstance(data_type, VarcharType):
        # The byte length check is cheap and short-circuits the character count for nearly every value.
        return F.when(
            (F.octet_length(cast_value) > data_type.length)
            & (F.length(cast_value) > data_type.length),
            "too long",
        )
    cast_failed = raw_value.isNotNull() & cast_value.isNull()
    if isinstance(data_type, NumericType):
        return F.when(
            cast_failed,
            F.when(is_number(raw_value.cast("string")), "overflow").otherwise(
                "not a number"
            ),
        )
    return F.when(cast_failed, "bad date")


def check_types(
    df: DataFrame,
    schema: Columns = SOURCE,
    passthrough_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return `passthrough_columns`, the schema's columns cast to their types, and a `problems` array.

    Each entry has `column_name`, `problem` and `raw_value` fields. The array is null for valid rows.
    """
    casts = {
        f"_{name}": try_cast_column(df, name, data_type)
        for name, data_type in schema.items()
    }
    errors = {
        name: _classify_type_error(F.col(name), F.col(f"_{name}"), data_type)
        for name, data_type in schema.items()
    }
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            error.alias("problem"),
            F.col(name).cast(TEXT).alias("raw_value"),
        )
        for name, error in errors.items()
    ]
    failed_checks = F.filter(
        F.array(*checks), lambda check: check["problem"].isNotNull()
    )
    return df.withColumns(casts).select(
        *passthrough_columns,
        *[F.col(f"_{name}").alias(name) for name in schema],
        F.when(F.coalesce(*errors.values()).isNotNull(), failed_checks).alias(
            PROBLEMS_COLUMN
        ),
    )


def conform_schema(
    df: DataFrame, schema: Columns = SOURCE, id_columns: Sequence[str] = ("row_id",)
) -> SchemaValidationResult:
    """Split the input into valid rows and type errors, parsing each value once. `id_columns` identify a row."""
    checked_df = materialize(check_types(df, schema, id_columns))
    valid_df = checked_df.where(F.col(PROBLEMS_COLUMN).isNull()).drop(PROBLEMS_COLUMN)
    return SchemaValidationResult(
        valid_df, checked_df.select(*id_columns, F.inline(PROBLEMS_COLUMN))
    )


def enforce_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the schema's columns, cast to their types. An invalid value fails the job."""

    def cast_or_raise(name: str, data_type: DataType) -> Column:
        cast_value = try_cast_column(df, name, data_type)
        error = _classify_type_error(F.col(name), cast_value, data_type)
        failure = F.raise_error(
            F.concat(F.lit(f"{name} is no {data_type.simpleString()}: "), error)
        )
        return F.when(error.isNull(), cast_value).otherwise(failure).alias(name)

    return df.select(
        *[cast_or_raise(name, data_type) for name, data_type in schema.items()]
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, [F.col(name).isNull() for name in columns], F.lit(False))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key value, with its `violation` and `row_count`."""
    violation = F.when(any_null(keys), "null key").when(
        F.col("row_count") > 1, "repeated key"
    )
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts_df.where(violation.isNotNull()).select(
        *keys, violation.alias("violation"), "row_count"
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `KeyViolationError` unless `keys` form a unique, non-null key."""
    if violation := find_key_violations(df, keys).first():
        raise KeyViolationError(
            f"{table_name} breaks its key, for example with {violation.asDict()}"
        )
