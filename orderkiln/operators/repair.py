"""Operators that format, compact and correct the dead-letter history."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.comparison import fingerprint
from orderkiln.operators.coercion import format_as_source_text, nullify_missing_tokens
from orderkiln.operators.lookup import join_lookup, disable_broadcast
from orderkiln.operators.validation import REASON_COLUMN, tag_rejected
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import SOURCE

RECOVERED = "recovered"


def dead_letter_projection(
    rejected_df: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Format rejected rows for storage: source values as strings, rejection reason and timestamp."""
    return format_as_source_text(rejected_df).selectExpr(
        *SOURCE, REASON_COLUMN, "rejected_at", *extra_columns
    )


def add_dead_letter_ids(dead_letters_df: DataFrame) -> DataFrame:
    """Add a `letter_id` that fixes can use to reference a stored dead letter.

    The id is a hash of the run id and row contents, so it is deterministic and needs no counter.
    It does not indicate which of two dead letters is newer.
    """
    content_hash = fingerprint(*SOURCE, REASON_COLUMN)
    return dead_letters_df.select(
        F.xxhash64("run_id", content_hash).alias("letter_id"), "*"
    )


def deduplicate_dead_letters(dead_letters_df: DataFrame, *columns: str) -> DataFrame:
    """Select `letter_id` and `columns`, dropping exact duplicates caused by retries."""
    return dead_letters_df.selectExpr("letter_id", *columns).distinct()


def compact_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Return one row per distinct rejected record and reason, with rejection counts and timestamps."""
    deduplicated_df = deduplicate_dead_letters(
        dead_letters_df, "run_id", "rejected_at", *SOURCE, REASON_COLUMN
    )
    aggregates = {
        "letter_count": F.count("*"),
        "run_count": F.count_distinct("run_id"),
        "first_rejected_at": F.min("rejected_at"),
        "last_rejected_at": F.max("rejected_at"),
    }
    compacted_df = deduplicated_df.groupBy(*SOURCE, REASON_COLUMN).agg(
        F.min("letter_id").alias("first_letter_id"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return compacted_df.selectExpr(
        "first_letter_id", *SOURCE, REASON_COLUMN, *aggregates
    )


def get_latest_fixes(fixes_df: DataFrame) -> DataFrame:
    """Return the latest fix per dead letter and source column, breaking ties by highest `fix_id`."""
    valid_fixes_df = fixes_df.where(
        F.col("letter_id").isNotNull() & F.col("column_name").isin(list(SOURCE))
    )
    latest_df = valid_fixes_df.groupBy("letter_id", "column_name").agg(
        F.max(F.struct("fixed_at", "fix_id", "new_value")).alias("latest")
    )
    return latest_df.select("letter_id", "column_name", "latest.*")


def apply_fixes(
    dead_letters_df: DataFrame, fixes_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the dead letters that have fixes, applying each column's latest fix even if it is null."""
    # Each dead letter's patch has at most one entry per source column.
    patches_df = (
        get_latest_fixes(fixes_df)
        .groupBy("letter_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "new_value"))
            ).alias("patch")
        )
    )
    patch_exprs = [
        f"if(map_contains_key(patch, '{name}'), patch['{name}'], {name}) AS {name}"
        for name in SOURCE
    ]
    with_patch_df = deduplicate_dead_letters(
        dead_letters_df, *extra_columns, *SOURCE
    ).join(disable_broadcast(patches_df), "letter_id")
    return with_patch_df.selectExpr("letter_id", *extra_columns, *patch_exprs)


def triage_fixed_dead_letters(
    dead_letters_df: DataFrame,
    fixes_df: DataFrame,
    silver_df: DataFrame,
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Fix and revalidate dead letters, adding the new `rejection_reason`, if any, and an `outcome`.

    For each order missing from silver, the valid dead letter with the highest `newer_by` and then
    `letter_id` is recovered. The order's other valid dead letters are superseded.
    """
    fixed_df = tag_rejected(
        nullify_missing_tokens(
            materialize(apply_fixes(dead_letters_df, fixes_df, newer_by))
        )
    )
    sort_key = F.struct(*newer_by, "letter_id")
    orders_df = (
        fixed_df.where(F.col(REASON_COLUMN).isNull())
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("_latest"))
        .join(
            disable_broadcast(
                silver_df.select("order_id", F.lit(True).alias("_stored"))
            ),
            "order_id",
            "left",
        )
    )
    outcome = (
        F.when(F.col(REASON_COLUMN).isNotNull(), "still invalid")
        .when(F.col("_stored"), "already in silver")
        .when(sort_key < F.col("_latest"), "superseded")
        .otherwise(RECOVERED)
    )
    return (
        join_lookup(fixed_df, orders_df, ["order_id"], "left")
        .withColumn("outcome", outcome)
        .drop("_latest", "_stored")
    )
