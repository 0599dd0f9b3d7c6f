"""Reports on source files, built from the output of `csv_lines.parse_lines`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.pricing import to_money
from orderkiln.operators.dedup import flag_duplicates
from orderkiln.operators.enrichment import final_price, coerce_order_types
from orderkiln.operators.rules import ORDER_RULES
from orderkiln.operators.validation import REASON_COLUMN, tag_rejected
from orderkiln.schemas import SOURCE, TOTAL_MONEY
from orderkiln.sources.csv_lines import is_well_formed


def header_drift(parsed: DataFrame) -> DataFrame:
    """Report each file's missing, unknown and reordered columns, and its malformed and short record counts."""
    counts = parsed.groupBy("file_name", "header").agg(
        F.count_if(~F.col("is_header")).alias("record_count"),
        F.count_if("malformed").alias("malformed_records"),
        F.count_if("is_short").alias("short_records"),
    )
    expected = F.lit(list(SOURCE))
    actual = F.coalesce("header", F.array().cast("array<string>"))
    unknown = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return counts.select(
        "file_name",
        F.array_join(F.array_except(expected, actual), ",").alias("absent_columns"),
        F.array_join(unknown, ",").alias("unknown_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        *counts.columns[2:],
    )


def clean_by_own_header(parsed: DataFrame) -> DataFrame:
    """Clean each file independently and return its valid and rejected row counts and revenue.

    A rule or calculation is skipped for a file whose header lacks one of its input columns. Each
    record includes its header, so all files are cleaned in one query plan regardless of schema.
    """

    def has_column(name: str) -> Column:
        return F.array_contains("header", name)

    lines = parsed.withColumn("is_record", is_well_formed())
    flagged = flag_duplicates(lines, ["file_name", "is_record", "order_id"], "line_id")
    tagged = tag_rejected(
        flagged, [rule.only_where(has_column(rule.column)) for rule in ORDER_RULES]
    )
    priced = final_price(
        coerce_order_types(tagged).withColumn(
            "supplied_price", F.col("final_price_usd")
        )
    )

    can_compute_price = has_column("base_price_usd") & has_column("discount_percent")
    price = F.when(can_compute_price, F.col("final_price_usd")).otherwise(
        F.col("supplied_price")
    )
    can_compute_revenue = has_column("units_sold") & (
        can_compute_price | has_column("final_price_usd")
    )
    revenue = F.when(
        can_compute_revenue, to_money(price * F.col("units_sold"))
    ).otherwise(F.col("revenue_usd"))
    is_record = F.col("is_record")
    is_valid = F.col(REASON_COLUMN).isNull()
    return priced.groupBy("file_name").agg(
        F.count_if(is_record & is_valid).alias("valid_rows"),
        F.count_if(is_record & ~is_valid).alias("rejected_rows"),
        F.sum(F.when(is_record & is_valid, revenue))
        .cast(TOTAL_MONEY)
        .alias("total_revenue_usd"),
    )
