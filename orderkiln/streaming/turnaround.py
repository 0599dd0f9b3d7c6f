"""Join a stream of dead letters with the stream of their fixes.

A stream-stream join would need a watermark, which drops late data. Instead, both streams are
persisted to log tables, and each micro-batch is joined with the other stream's log. A match is
emitted as soon as both records have arrived, regardless of the delay between them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderkiln.functions.dates import to_instant
from orderkiln.operators.lookup import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
)
from orderkiln.operators.validation import REASON_COLUMN
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import LONG, TEXT, UTC_TIME, Columns
from orderkiln.sources.lake import Lake
from orderkiln.sources.parquet import ParquetTable
from orderkiln.streaming.runner import start_foreach_batch

_DEAD_LETTER_COLUMNS: Columns = {
    "letter_id": LONG,
    REASON_COLUMN: TEXT,
    "rejected_at": UTC_TIME,
}
_FIX_COLUMNS: Columns = {"fix_id": LONG, "letter_id": LONG, "fixed_at": UTC_TIME}
MATCHES: Columns = {
    "letter_id": LONG,
    "fix_id": LONG,
    REASON_COLUMN: TEXT,
    "wait_seconds": LONG,
}

_MICROS_PER_SECOND = 1_000_000


def _get_log_tables(lake: Lake) -> list[ParquetTable]:
    """Return the log tables for deduplicated dead letters, fixes, and matches within the time limit."""
    log_schemas = {
        "seen_letters": _DEAD_LETTER_COLUMNS,
        "seen_fixes": _FIX_COLUMNS,
        "timely_fixes": MATCHES,
    }
    return [
        lake.table(name, columns | {"batch_id": LONG}, "batch_id")
        for name, columns in log_schemas.items()
    ]


def match_fixes(
    letters: DataFrame,
    fixes: DataFrame,
    lake: Lake,
    every: str | None = None,
    within_hours: int = 168,
) -> StreamingQuery:
    """Log each dead letter and match it to fixes made up to `within_hours` after its rejection.

    Rows may arrive out of order. Fixes for a hot `letter_id` stay distributed across tasks to avoid skew.
    """
    letter_log, fix_log, match_log = _get_log_tables(lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        is_prior_batch = F.col("batch_id") < batch_id
        is_fix = F.col("is_fix")
        batch_letter_ids = broadcast_if_small(batch.select("letter_id").distinct())
        seen_letters = (
            letter_log.read()
            .where(is_prior_batch)
            .join(batch_letter_ids, "letter_id", "left_semi")
        )
        seen_letters = materialize(seen_letters.select(*_DEAD_LETTER_COLUMNS))
        incoming_letters = (
            batch.where(~is_fix)
            .select(*_DEAD_LETTER_COLUMNS)
            .dropDuplicates(["letter_id"])
        )
        new_letters = letter_log.partition("batch_id", batch_id)
        new_fixes = batch.where(is_fix).select(*_FIX_COLUMNS)
        new_letters.replace(
            incoming_letters.join(
                disable_broadcast(seen_letters), "letter_id", "left_anti"
            )
        )
        fix_log.partition("batch_id", batch_id).replace(new_fixes)

        prior_fix_matches = join_lookup(
            fix_log.read().where(is_prior_batch).select(*_FIX_COLUMNS),
            new_letters.read(),
            ["letter_id"],
        )
        matches = prior_fix_matches.union(
            join_lookup(
                new_fixes, seen_letters.union(new_letters.read()), ["letter_id"]
            )
        )
        wait_micros = F.unix_micros(to_instant(F.col("fixed_at"))) - F.unix_micros(
            to_instant(F.col("rejected_at"))
        )
        timely_matches = matches.where(
            wait_micros.between(0, within_hours * 3600 * _MICROS_PER_SECOND)
        )
        wait_seconds = F.call_function("div", wait_micros, F.lit(_MICROS_PER_SECOND))
        match_log.partition("batch_id", batch_id).replace(
            timely_matches.withColumn("wait_seconds", wait_seconds)
        )

    keyed_fixes = fixes.where(F.col("letter_id").isNotNull()).select(
        *_FIX_COLUMNS, F.lit(True).alias("is_fix")
    )
    events = letters.select(
        *_DEAD_LETTER_COLUMNS, F.lit(False).alias("is_fix")
    ).unionByName(keyed_fixes, allowMissingColumns=True)
    return start_foreach_batch(
        events, process_batch, lake.checkpoint("fix_turnaround"), every
    )


def turnaround_report(lake: Lake) -> DataFrame:
    """Return all fixes made within the time limit, plus one row with a null `fix_id` per unmatched dead letter."""
    letters, _, matches = (log.read() for log in _get_log_tables(lake))
    unmatched = letters.join(
        disable_broadcast(matches.select("letter_id").distinct()),
        "letter_id",
        "left_anti",
    )
    return matches.select(*MATCHES).unionByName(
        unmatched.select("letter_id", REASON_COLUMN), allowMissingColumns=True
    )
