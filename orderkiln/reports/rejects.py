"""Reports on the dead-letter history. Duplicate records written by retries are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.functions.parsing import parse_number
from orderkiln.operators.lookup import join_lookup, disable_broadcast
from orderkiln.operators.ranking import top_n_per_group
from orderkiln.operators.repair import deduplicate_dead_letters, get_latest_fixes
from orderkiln.operators.validation import REASON_COLUMN
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import DATE, MONEY, SOURCE


def reason_trend(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per run and reason, with their share of the run and change from the previous run.

    Zero counts are included. There is one reason per rule, so each run's counts fit in a small map.
    """
    counts = materialize(
        deduplicate_dead_letters(dead_letters, "run_id", REASON_COLUMN, "rejected_at")
        .groupBy("run_id", REASON_COLUMN)
        .agg(F.count("*").alias("letters"), F.min("rejected_at").alias("rejected_at"))
    )
    run_totals = counts.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct(REASON_COLUMN, "letters"))).alias(
            "by_reason"
        ),
        F.sum("letters").alias("run_letters"),
        F.min("rejected_at").alias("first_rejected_at"),
    )
    rejected_count = F.col("rejected_rows")
    previous_count = F.lag(rejected_count).over(
        Window.partitionBy(REASON_COLUMN).orderBy("run_id")
    )
    return (
        run_totals.withColumn(
            "reasons", counts.agg(F.collect_set(REASON_COLUMN)).scalar()
        )
        .withColumn(REASON_COLUMN, F.explode("reasons"))
        .withColumn(
            "rejected_rows",
            F.coalesce(F.try_element_at("by_reason", REASON_COLUMN), F.lit(0)),
        )
        .select(
            "run_id",
            REASON_COLUMN,
            "first_rejected_at",
            rejected_count,
            (rejected_count / F.col("run_letters")).alias("share_of_run"),
            (rejected_count - previous_count).alias("change_from_previous"),
        )
    )


def backlog(dead_letters: DataFrame, silver: DataFrame) -> DataFrame:
    """Return rejected orders missing from silver, with their age and latest reason and reported revenue.

    Age is relative to the latest rejection in the whole history, so it does not depend on the current time.
    """
    rejected_orders = (
        deduplicate_dead_letters(
            dead_letters.where(F.col("order_id").isNotNull()),
            "order_id",
            "rejected_at",
            REASON_COLUMN,
            "revenue_usd",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("letter_count"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max(
                F.struct("rejected_at", "letter_id", REASON_COLUMN, "revenue_usd")
            ).alias("last"),
        )
    )
    as_of_date = dead_letters.agg(F.max("rejected_at").cast(DATE)).scalar()
    # Avoid an anti join: Spark may push it below the aggregate, where the placeholder id is still a hot key.
    silver_ids = disable_broadcast(
        silver.select("order_id", F.lit(True).alias("is_stored"))
    )
    unmatched_orders = rejected_orders.join(silver_ids, "order_id", "left").where(
        F.col("is_stored").isNull()
    )
    return unmatched_orders.select(
        "order_id",
        "letter_count",
        "first_rejected_at",
        F.datediff(as_of_date, F.col("first_rejected_at").cast(DATE)).alias("age_days"),
        F.col("last")[REASON_COLUMN].alias("last_reason"),
        parse_number(F.col("last.revenue_usd"), MONEY).alias("claimed_revenue_usd"),
    )


def review_sample(
    dead_letters: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` dead letters per reason, with sample weights.

    The records with the lowest hashes are selected, so the sample is deterministic for a given
    seed regardless of row order or partitioning.
    """
    deduplicated = deduplicate_dead_letters(
        dead_letters, "run_id", "order_id", REASON_COLUMN
    )
    sampled = top_n_per_group(
        deduplicated,
        [REASON_COLUMN],
        [F.xxhash64("letter_id", F.lit(seed)), "letter_id"],
        sample_size,
        "draw",
    )
    reason_counts = dead_letters.groupBy(REASON_COLUMN).agg(
        F.count_distinct("letter_id").alias("reason_letters")
    )
    weight = F.col("reason_letters") / F.least("reason_letters", F.lit(sample_size))
    return sampled.join(reason_counts, REASON_COLUMN).select(
        *deduplicated.columns, "reason_letters", weight.alias("sample_weight")
    )


def fix_audit(dead_letters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Report the effect of each manual fix on reprocessing, alongside the original value.

    `effect` is the first match among 'unknown letter', 'unknown column', 'overridden' (by a
    later fix), 'no change' and 'applied'.
    """
    join_keys = ["letter_id", "column_name"]
    old_value = F.try_element_at(
        F.map_from_arrays(F.lit(list(SOURCE)), F.array(*SOURCE)), "column_name"
    )
    latest_fixes = get_latest_fixes(fixes).select(
        *join_keys, F.col("fix_id").alias("winning_fix_id")
    )
    target_ids = disable_broadcast(fixes.select("letter_id").distinct())
    target_records = deduplicate_dead_letters(dead_letters, *SOURCE).join(
        target_ids, "letter_id"
    )
    joined = join_lookup(
        fixes, target_records.withColumn("exists", F.lit(True)), ["letter_id"], "left"
    )
    joined = joined.select(*fixes.columns, "exists", old_value.alias("old_value"))
    effect = (
        F.when(F.col("exists").isNull(), "unknown letter")
        .when(F.col("winning_fix_id").isNull(), "unknown column")
        .when(F.col("winning_fix_id") != F.col("fix_id"), "overridden")
        .when(F.col("new_value").eqNullSafe(F.col("old_value")), "no change")
        .otherwise("applied")
    )
    audited = join_lookup(joined, latest_fixes, join_keys, "left")
    return audited.select(
        "fix_id", *join_keys, "old_value", "new_value", effect.alias("effect")
    )
