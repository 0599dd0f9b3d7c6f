"""Data quality audits of the raw export and of rows that pass validation.

A feed has a unique `row_id` and the source columns as strings, with null for missing values.
"""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.measures import ratio, sum_or_zero
from orderkiln.operators.coercion import nullify_missing_tokens
from orderkiln.operators.dedup import dedup_keep_first
from orderkiln.operators.enrichment import enrich
from orderkiln.operators.lookup import join_lookup
from orderkiln.operators.rules import ROW_LEVEL_RULES
from orderkiln.operators.validation import first_failed_rule, filter_valid_rows
from orderkiln.runtime.scratch import SizedDataFrame, materialize, materialize_with_size
from orderkiln.schemas import DOCUMENTED_RANGES, DOCUMENTED_VALUES, SOURCE, TOTAL_MONEY

HOTSPOT_DIMENSIONS = (
    "file_name",
    "country",
    "sales_channel",
    "payment_method",
    "category",
)
DRIFT_COLUMNS = ("brand", "country", *DOCUMENTED_VALUES)
CENT = Decimal("0.01")


def column_profile(feed: DataFrame) -> DataFrame:
    """Profile each source column: null, non-null and distinct counts, lengths and most frequent value."""
    position = F.col("place")
    value = F.col("value")
    row_count = F.col("count")
    value_counts = (
        feed.select(F.posexplode(F.array(*SOURCE)).alias("place", "value"))
        .groupBy(position, value)
        .count()
    )
    # Add a zero count per column so that every column gets a row even when the feed is empty.
    zero_counts = feed.sparkSession.range(len(SOURCE), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    non_null_count = F.when(value.isNotNull(), row_count)
    profile = (
        value_counts.union(zero_counts)
        .groupBy(position)
        .agg(
            sum_or_zero(F.when(value.isNull(), row_count)).alias("missing_count"),
            sum_or_zero(non_null_count).alias("present_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
        )
    )
    return profile.select(
        F.get(F.lit(list(SOURCE)), position).alias("column_name"), *profile.columns[1:]
    )


def dictionary_violations(silver: DataFrame) -> DataFrame:
    """Return one row per silver value that violates the data dictionary. Nulls are allowed."""
    checks = {
        name: F.col(name).isin(*values) for name, values in DOCUMENTED_VALUES.items()
    }
    checks |= {
        name: F.col(name).between(*bounds) for name, bounds in DOCUMENTED_RANGES.items()
    }
    violations = [
        F.when(~is_allowed, F.col(name).cast("string")).alias(name)
        for name, is_allowed in checks.items()
    ]
    unpivoted = silver.select("order_id", *violations).unpivot(
        "order_id", list(checks), "column_name", "found_value"
    )
    return unpivoted.where(F.col("found_value").isNotNull())


def price_recalculation_audit(bronze: DataFrame) -> DataFrame:
    """Reconcile supplied and recalculated amounts for valid orders in typed bronze.

    Return the orders that differ by more than one cent per unit or cannot be compared.
    """
    supplied_columns = {
        f"supplied_{name}": F.col(name) for name in ("final_price_usd", "revenue_usd")
    }
    price_diff = F.col("supplied_final_price_usd") - F.col("final_price_usd")
    revenue_diff = F.col("supplied_revenue_usd") - F.col("revenue_usd")
    finding = (
        F.when(price_diff.isNull() | revenue_diff.isNull(), "not comparable")
        .when(F.abs(price_diff) > CENT, "price differs")
        .when(
            F.abs(revenue_diff) > F.abs(F.col("units_sold") * CENT), "revenue differs"
        )
    )
    audited = enrich(filter_valid_rows(bronze).withColumns(supplied_columns)).select(
        "order_id",
        finding.alias("finding"),
        "supplied_final_price_usd",
        "final_price_usd",
        "supplied_revenue_usd",
        "revenue_usd",
        revenue_diff.cast(TOTAL_MONEY).alias("revenue_gap_usd"),
    )
    return audited.where(F.col("finding").isNotNull())


def reject_hotspots(
    feed: DataFrame,
    max_dimensions: int = 3,
    min_rejected: int = 5,
    min_share: Decimal = Decimal("0.005"),
    min_lift: int = 2,
) -> DataFrame:
    """Find segments of up to `max_dimensions` dimension values with unusually high rejection rates.

    Only the first occurrence of each order is counted. `lift` is a segment's rejection rate divided
    by the overall rate. A segment also needs at least `min_rejected` rejected rows and `min_share`
    of all rejected rows.
    """
    dimensions = HOTSPOT_DIMENSIONS
    validated = feed.select(
        "row_id",
        "order_id",
        *dimensions,
        first_failed_rule(feed, ROW_LEVEL_RULES).alias("broken"),
    )
    grouped = dedup_keep_first(
        nullify_missing_tokens(validated, ["file_name"])
    ).groupBy(*dimensions)
    counts = materialize(
        grouped.agg(F.count("*").alias("rows"), F.count("broken").alias("rejects"))
    )
    grouping_sets = [
        list(names)
        for size in range(1, max_dimensions + 1)
        for names in combinations(dimensions, size)
    ]
    has_null_key = F.greatest(
        *[(F.grouping(name) == 0) & F.col(name).isNull() for name in dimensions]
    )
    segments = counts.groupingSets(grouping_sets, *dimensions).agg(
        F.sum("rows").alias("matching_rows"),
        F.sum("rejects").alias("rejected_rows"),
        has_null_key.alias("void"),
    )
    overall = counts.agg(
        F.struct(F.sum("rows").alias("rows"), F.sum("rejects").alias("rejects"))
    ).scalar()
    rejected_count = F.col("rejected_rows")
    observed = rejected_count.cast("decimal(19,0)") * F.col("overall.rows")
    expected = F.col("matching_rows").cast("decimal(19,0)") * F.col("overall.rejects")
    return (
        segments.where(~F.col("void") & (rejected_count >= min_rejected))
        .withColumn("overall", overall)
        .where(
            (rejected_count >= F.col("overall.rejects") * min_share)
            & (observed >= expected * min_lift)
        )
        .select(
            *dimensions,
            "matching_rows",
            rejected_count,
            ratio(observed, expected).alias("lift"),
        )
    )


def delivery_drift(
    feed: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure per-column distribution drift between each file and the full export.

    A file can pass every rule and still be wrong, for example if it contains only one country.
    `distance` is the total variation distance: the share of the file's rows that would have to
    change value to match the overall distribution. `inflated_value` is the most overrepresented
    value, with null meaning missing.
    """
    # The empty string is otherwise unused, so it is a safe null sentinel that also matches in joins.
    unpivoted = feed.fillna("", list(columns)).unpivot(
        "file_name", list(columns), "column_name", "value"
    )
    counts, size_bytes = materialize_with_size(
        unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("rows"))
    )
    first_column_counts = counts.where(F.col("column_name") == columns[0])
    file_row_counts = first_column_counts.groupBy("file_name").agg(
        F.sum("rows").alias("rows_in_file")
    )
    baseline_counts = counts.groupBy("column_name", "value").agg(
        F.sum("rows").alias("usual_rows")
    )

    joined = join_lookup(
        counts, SizedDataFrame(baseline_counts, size_bytes), ["column_name", "value"]
    )
    joined = join_lookup(
        joined, SizedDataFrame(file_row_counts, size_bytes), ["file_name"]
    )
    excess = (
        F.col("rows") / F.col("rows_in_file")
        - F.col("usual_rows") / first_column_counts.agg(F.sum("rows")).scalar()
    )
    return (
        joined.withColumn("excess", F.greatest(excess, F.lit(0.0)))
        .groupBy("file_name", "column_name", "rows_in_file")
        .agg(
            F.sum("excess").alias("distance"),
            F.nullif(
                F.min_by("value", F.struct(-F.col("excess"), "value")), F.lit("")
            ).alias("inflated_value"),
            F.max("excess").alias("excess_share"),
        )
    )
