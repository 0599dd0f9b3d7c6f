"""Parse untrusted CSV files line by line, so that a malformed line does not affect other records.

The input has one row per line: `line_id`, `file_name` and `line_text`. Lines are not shuffled;
only each file's header is sent to the tasks that read it, so a huge file is not a bottleneck.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.parsing import MISSING_TOKENS
from orderkiln.operators.lookup import join_lookup
from orderkiln.schemas import LONG, SOURCE, TEXT, Columns

QUARANTINE: Columns = {"line_id": LONG, "file_name": TEXT, "line_text": TEXT}

_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Earlier fields may have text after their closing quote."""
    return line.rlike(rf"\A(?:{_FIELD}[^,]*+,)*+{_OPEN_FIELD}\z")


def header_positions(header: Column, names: list[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if absent."""
    return F.transform(
        F.lit(names), lambda name: F.array_position(header, name).cast("int") - 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null for an unclosed quote or text after a closing quote."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(fields, unquote)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines, adding their file's `header` and the source columns mapped by name.

    Header lines are kept and flagged `is_header`, so that files without records still appear.
    A record is `malformed` if it or its header has invalid quoting or it has too many fields,
    and `is_short` if it is well-formed but has too few.
    """
    text = F.col("line_text")
    non_empty_lines = lines.where(~text.isin("", "\r")).withColumn(
        "_line", strip_trailing_cr(text)
    )

    first_lines = non_empty_lines.groupBy("file_name").agg(
        F.min("line_id").alias("_header_id"),
        F.min_by("_line", "line_id").alias("_line"),
    )
    names = split_fields(F.regexp_replace("_line", "\\A\ufeff", ""))
    positions = header_positions(F.col("header"), list(SOURCE))
    headers = first_lines.select(
        "file_name", "_header_id", names.alias("header")
    ).withColumn("_places", positions)

    is_record = F.col("line_id") != F.col("_header_id")
    field_count_diff = F.array_size("_fields") - F.array_size("header")
    normalized_fields = F.transform(
        "_fields", lambda field: F.when(~field.isin(*MISSING_TOKENS), field)
    )
    validated_df = (
        join_lookup(non_empty_lines, headers, ["file_name"])
        .withColumn("_fields", split_fields(F.col("_line")))
        .withColumns(
            {
                "is_header": ~is_record,
                "malformed": is_record & F.coalesce(field_count_diff > 0, F.lit(True)),
                "is_short": is_record & F.coalesce(field_count_diff < 0, F.lit(False)),
                "_values": F.when(
                    is_record & (field_count_diff <= 0), normalized_fields
                ),
            }
        )
    )
    source_exprs = [
        f"get(_values, get(_places, {index})) AS {name}"
        for index, name in enumerate(SOURCE)
    ]
    return validated_df.selectExpr(
        *lines.columns, "header", "is_header", "malformed", "is_short", *source_exprs
    )


def is_well_formed() -> Column:
    """Check whether a parsed line is a well-formed data record."""
    return ~F.col("is_header") & ~F.col("malformed")


def csv_scan(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data record. Malformed records have null source columns."""
    return parsed_df.where(~F.col("is_header")).selectExpr(
        "line_id", "file_name", "malformed", *SOURCE
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text."""
    return parsed_df.where("malformed").selectExpr(*QUARANTINE)


def to_export_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records in the export schema."""
    return parsed_df.where(is_well_formed()).selectExpr(
        "line_id AS row_id", "file_name", *SOURCE
    )
