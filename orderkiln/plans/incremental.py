"""Incremental jobs: merge, rollback, backfill and recovery. Each is resumable, like a full load.

None refreshes the warehouse copy, which would cost as much as a full load.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from orderkiln.operators.repair import RECOVERED, add_dead_letter_ids
from orderkiln.plans.bronze import Source, Stop, ingest_export, records_of
from orderkiln.plans.dead_letters import reprocess_dead_letters
from orderkiln.plans.gold import merge_and_refresh, republish_gold, undo_and_refresh
from orderkiln.plans.run_log import RunLog
from orderkiln.plans.silver import backfill_year
from orderkiln.runtime.scratch import scratch_scope
from orderkiln.sources.lake import Lake


@scratch_scope()
def run_merge(source: Source, lake: Lake, run_id: int, at: datetime) -> dict[str, int]:
    """Merge an export into silver and incrementally refresh gold; return row counts by stage."""
    run_log = RunLog(lake, run_id, "merge", ("baseline", "bronze", "changes"))
    _restore_baseline(run_log, lake)
    if run_log.is_due("bronze"):
        run_log.record(
            {"bronze": ingest_export(records_of(lake.spark, source), lake, at)}
        )
    if run_log.is_due("changes"):
        merge_and_refresh(lake.bronze.read(), lake, run_id, at)
        run_log.record({"changes": lake.silver.changes(run_id).count()})
    return run_log.finished


def run_undo(lake: Lake, run_id: int) -> dict[str, int]:
    """Roll back the last merge or recovery in silver and gold; return row counts by stage."""
    run_log = RunLog(lake, run_id, "rollback", ("baseline", "changes"))
    _restore_baseline(run_log, lake)
    if run_log.is_due("changes"):
        undo_and_refresh(lake, run_id)
        run_log.record({"changes": lake.silver.changes(run_id).count()})
    return run_log.finished


def _restore_baseline(run_log: RunLog, lake: Lake) -> None:
    """Rebuild gold after an abandoned run, since deltas require gold to be in sync with silver."""
    if run_log.follows_abandoned_run and run_log.is_due("baseline"):
        run_log.record({"baseline": sum(republish_gold(lake).values())})


@scratch_scope()
def run_backfill(
    source: Source, lake: Lake, run_id: int, at: datetime, year: int
) -> dict[str, int]:
    """Backfill one year of silver from an export and republish gold; return row counts by stage.

    A rejected file fails the run, because its orders would otherwise be dropped from that year.
    """
    lake.claim("silver")
    run_log = RunLog(lake, run_id, f"backfill of {year}", ("bronze", "silver", "gold"))
    if run_log.is_due("bronze"):
        run_log.record(
            {
                "bronze": ingest_export(
                    records_of(lake.spark, source), lake, at, stop=Stop.ON_ANY_REFUSAL
                )
            }
        )
    if run_log.is_due("silver"):
        run_log.record(
            {"silver": backfill_year(lake.bronze.read(), lake.silver, year, at)}
        )
    if run_log.is_due("gold"):
        run_log.record({"gold": sum(republish_gold(lake).values())})
    return run_log.finished


@scratch_scope()
def run_recovery(
    fixes: DataFrame, lake: Lake, run_id: int, at: datetime
) -> dict[str, int]:
    """Reprocess the lake's dead letters with `fixes` and republish gold; return row counts by stage."""
    run_log = RunLog(lake, run_id, "recovery", ("silver", "gold"))
    if run_log.is_due("silver"):
        dead_letters = add_dead_letter_ids(lake.dead_letters.read())
        outcomes = reprocess_dead_letters(
            dead_letters, fixes, lake, run_id, at, newer_by=["run_id"]
        )
        run_log.record(
            {"silver": outcomes.where(outcomes["outcome"] == RECOVERED).count()}
        )
    if run_log.is_due("gold"):
        run_log.record({"gold": sum(republish_gold(lake).values())})
    return run_log.finished
