"""Jobs that store rejected rows as dead letters and reprocess them to recover orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.repair import (
    RECOVERED,
    dead_letter_projection,
    triage_fixed_dead_letters,
)
from orderkiln.operators.validation import split_tagged
from orderkiln.runtime.scratch import materialize
from orderkiln.sources.lake import Lake


def import_dead_letters(history_df: DataFrame, lake: Lake) -> int:
    """Overwrite the lake's dead-letter table with an existing history, including duplicates.

    There is no shuffle, so a large run or a heavily duplicated row cannot skew a single task.
    """
    lake.claim("dead_letters")
    return lake.dead_letters.replace(history_df)


def next_run_id(dead_letters_df: DataFrame) -> int:
    """Return the highest run id in the dead-letter history plus one, or 1 if it is empty."""
    return dead_letters_df.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]


def dead_letter_append(rejected: DataFrame, lake: Lake, run_id: int) -> int:
    """Write a run's rejected rows and return their count. A retry overwrites only that run's partition."""
    return lake.dead_letters.partition("run_id", run_id).replace(
        dead_letter_projection(rejected, lake.trace)
    )


def reprocess_dead_letters(
    dead_letters_df: DataFrame,
    fixes_df: DataFrame,
    lake: Lake,
    run_id: int,
    run_time: datetime,
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Apply manual fixes, merge recovered orders into silver, and return each fixed row's outcome.

    Rows that are still invalid become dead letters of this run, with their new rejection reason.
    Existing orders are never updated, and a rerun finds the recovered orders already in silver.
    """
    lake.claim("dead_letters", "silver")
    triaged_df = materialize(
        triage_fixed_dead_letters(
            dead_letters_df, fixes_df, lake.silver.read(), newer_by
        )
    )
    dead_letter_append(split_tagged(triaged_df, run_time).rejected, lake, run_id)
    recovered_df = build_silver_rows(
        triaged_df.where(F.col("outcome") == RECOVERED), run_time
    )
    lake.silver.merge(recovered_df.withColumn("sign", F.lit(1)), run_id)
    return triaged_df
