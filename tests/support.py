"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderkiln.schemas import Columns, to_struct_type
from orderkiln.sources.dataset import TABLES
from orderkiln.sql_statements import get_sql_statement


def arrow_table(rows: list[dict], columns: Columns) -> pa.Table:
    """Build an Arrow table with the given columns, filling missing values with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(to_struct_type(columns)))


def make_df(spark: SparkSession, columns: Columns, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the given columns, filling missing values with null."""
    return spark.createDataFrame(
        arrow_table(list(rows), columns), to_struct_type(columns)
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*column_names) if column_names else df).collect()),
        key=_row_sort_key,
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_statement(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that a query returns the same columns, types and rows as its reference SQL statement."""
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_sql_statement(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_row_sort_key)
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def merge_overlapping_sets(groups: Iterable[Iterable]) -> list[set]:
    """Merge groups that overlap, directly or transitively, into disjoint sets."""
    components = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [
            component for component in components if not component & group
        ] + [group.union(*overlapping)]
    return components
