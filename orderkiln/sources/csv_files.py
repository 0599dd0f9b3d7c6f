"""Read and write order exports as CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderkiln.operators.coercion import nullify_missing_tokens
from orderkiln.operators.constraints import validate_primary_key
from orderkiln.operators.lookup import join_lookup
from orderkiln.runtime import files
from orderkiln.runtime.scratch import materialize, materialize_with_size
from orderkiln.runtime.session import compilable_stages, session_settings
from orderkiln.schemas import (
    CORRUPT_RECORD_COLUMN,
    EXPORT,
    FIXES,
    SOURCE,
    to_struct_type,
)
from orderkiln.sources.csv_lines import header_positions, split_fields
from orderkiln.sources.csv_records import (
    SPLIT,
    is_filled_line,
    split_starts,
    state_after,
    trace_lines,
    without_line_end,
)

# Quotes are escaped by doubling them, no other character is special, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LAYOUT_COLUMNS = ("file", "width", "places")
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def write_export(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows to a new CSV directory in a format that round-trips through `read_export`."""
    rows.write.partitionBy(*partition_by).options(**_DIALECT).csv(path)


def read_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Read manual corrections from CSV files with exactly the `FIXES` columns. Fail on malformed lines."""
    reader = spark.read.schema(to_struct_type(FIXES)).options(
        multiLine=True, **_DIALECT
    )
    return reader.csv(source, enforceSchema=False, mode="FAILFAST")


def read_export(
    spark: SparkSession,
    source: str,
    multiline: bool = True,
    file_paths: Sequence[str] | None = None,
    first_row_id: int = 1,
) -> DataFrame:
    """Read all CSV records from a file, directory or glob, optionally restricted to `file_paths`.

    The result has `row_id`, `file_name`, the source columns as strings, and `broken_record`. Each
    file's first non-empty line is its header and maps columns by name. Missing columns and values
    are null. Empty lines and exact repeats of the header are skipped.

    A field that starts with a quote extends to its closing quote, across lines if `multiline`;
    other quotes are literal. Outside quotes, LF, CRLF and CR terminate a record. A record is corrupt
    if it has more fields than its header, an unclosed quote, or text after a closing quote. Only
    its raw text is kept, in `broken_record`.

    `file_name` is the path relative to the source, and `row_id` is assigned by path and position.
    An export may instead supply its own `file_name`, and its own `row_id` if every file has that
    column. Supplied row ids must be unique, or `KeyViolationError` is raised.
    """
    paths = (
        source
        if file_paths is None
        else [files.escape_glob(path) for path in file_paths]
    )
    raw_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    if not files.has_files(raw_df):
        raise FileNotFoundError(f"there are no files at {source}")

    # Both passes must see the same input splits, even if the cluster is resized between them.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, {_MIN_PARTITIONS_KEY: min_partitions}
    ), compilable_stages(spark):
        lines = trace_lines(raw_df, multiline)
        header_observation = Observation()
        starts = split_starts(lines).withColumn("names", split_fields(F.col("header")))
        layouts = starts.withColumns(
            {
                "file": files.relative_path(
                    F.col("path"), files.get_base_dir(spark, source)
                ),
                "width": F.array_size("names"),
                "places": header_positions(F.col("names"), list(EXPORT)),
            }
        )
        splits = materialize_with_size(
            layouts.observe(
                header_observation,
                F.every(F.array_contains("names", "row_id")).alias("ids"),
            )
        )
        has_row_ids = bool(header_observation.get["ids"])
        records = _parse_records(
            join_lookup(lines, splits, SPLIT), has_row_ids, first_row_id
        )
    if has_row_ids:
        validate_primary_key(
            records.where(F.col(CORRUPT_RECORD_COLUMN).isNull()),
            ["row_id"],
            "the export's row_id",
        )
    return records


def _parse_records(lines: DataFrame, has_row_ids: bool, first_row_id: int) -> DataFrame:
    """Parse and materialize the records once, then reassemble the few that span multiple lines."""
    state = state_after(F.col("start"), F.col("states"))
    text = F.col("text")
    is_complete = ~state["inside"] & ~state["was_inside"]
    line, header = F.col("line"), F.col("header")
    is_header = line.startswith(header) & (without_line_end(line) == header)
    numbered_df = lines.where(
        (is_filled_line(line) & ~is_header) | ~is_complete
    ).withColumns(
        {
            "position": state["records"] + (first_row_id - 1),
            "text": F.when(is_complete, without_line_end(line)),
        }
    )
    fragment = F.when(
        text.isNull(),
        F.struct(
            "position",
            *_LAYOUT_COLUMNS,
            F.struct("offset", "serial", "line").alias("piece"),
        ),
    )
    materialized_df = materialize(
        _map_to_export_columns(numbered_df, has_row_ids, part=fragment)
    )

    record_text = without_line_end(
        F.array_join(F.sort_array(F.collect_list("piece"))["line"], "")
    ).alias("text")
    fragments_df = materialized_df.where(F.col("part").isNotNull()).select("part.*")
    multiline_df = materialize(
        _map_to_export_columns(
            fragments_df.groupBy("position", *_LAYOUT_COLUMNS).agg(record_text),
            has_row_ids,
        )
    )
    return (
        materialized_df.where(F.col("part.position").isNull())
        .drop("part")
        .union(multiline_df)
    )


def _map_to_export_columns(
    records: DataFrame, has_row_ids: bool, **extra_columns: Column
) -> DataFrame:
    """Split each record's `text` and map the fields to export columns using its file's layout."""
    is_valid = F.coalesce(F.array_size("fields") <= F.col("width"), F.lit(False))
    parsed_df = records.withColumns(
        {"fields": split_fields(F.col("text")), **extra_columns}
    ).withColumns(
        {
            "fields": F.when(is_valid, F.col("fields")),
            CORRUPT_RECORD_COLUMN: F.when(~is_valid, F.col("text")),
        }
    )
    field_exprs = {
        name: f"get(fields, get(places, {index}))" for index, name in enumerate(EXPORT)
    }
    row_id = (
        f"if(fields IS NULL, position, try_cast({field_exprs['row_id']} AS long))"
        if has_row_ids
        else "position"
    )
    columns = [
        f"{row_id} AS row_id",
        f"coalesce({field_exprs['file_name']}, file) AS file_name",
    ]
    return nullify_missing_tokens(
        parsed_df.selectExpr(
            *columns,
            *[f"{field_exprs[name]} AS {name}" for name in SOURCE],
            CORRUPT_RECORD_COLUMN,
            *extra_columns,
        )
    )
