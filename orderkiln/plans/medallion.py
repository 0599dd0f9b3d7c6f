"""Full load of an export into bronze, the dead-letter table, silver, the warehouse copy and gold."""

from datetime import datetime

from pyspark.sql import SparkSession

from orderkiln.operators import kpis
from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.validation import split_stored_rows
from orderkiln.plans.bronze import Source, Stop, ingest_export, records_of
from orderkiln.plans.dead_letters import dead_letter_append
from orderkiln.plans.gold import Publication
from orderkiln.plans.run_log import RunLog
from orderkiln.plans.silver import load_silver, copy_to_warehouse
from orderkiln.runtime import files
from orderkiln.runtime.scratch import scratch_scope
from orderkiln.schemas import Columns
from orderkiln.sources.jdbc import JdbcTable
from orderkiln.sources.lake import Lake

_GOLD_STAGES = (
    "gold_key_check",
    *(table.name for table in kpis.GOLD_TABLES),
    "gold_switch",
)
STAGES = ("bronze", "dead_letters", "silver", "warehouse", *_GOLD_STAGES)


@scratch_scope()
def run_medallion(
    spark: SparkSession,
    source: Source | None,
    target: str,
    run_id: int,
    at: datetime,
    *,
    stop: Stop = Stop.IF_NOTHING_LOADS,
    strict: bool = False,
    warehouse: JdbcTable | None = None,
    trace: Columns | None = None,
    stop_after: str | None = None,
) -> dict[str, int]:
    """Load an export into the tables under `target`; return the row count of each completed stage.

    Bronze, silver, the warehouse copy and gold are overwritten, and rejected rows are appended to
    the dead-letter table under `run_id`. Without a `source`, the load starts from the existing
    bronze table. Rerunning with the same `run_id` resumes from the first incomplete stage.

    A file with a malformed date is skipped unless the `stop` policy fails the run, and KPI groups
    with a null key are quarantined. With `strict`, bronze is typed and either problem fails the run
    before the layer is overwritten. `warehouse` writes the copy to a database, `trace` is passed to
    `Lake`, and `stop_after` names the last of `STAGES` to run.
    """
    lake = Lake(spark, target, trace)
    bronze = lake.typed_bronze if strict else lake.bronze
    if source is None and not files.exists(spark, bronze.path):
        raise FileNotFoundError(f"there is no source and no table at {bronze.path}")
    lake.claim("dead_letters", "silver", "gold")
    run_log = RunLog(
        lake, run_id, "strict load" if strict else "whole load", STAGES, stop_after
    )

    if source is not None and run_log.is_due("bronze"):
        records = records_of(spark, source)
        run_log.record(
            {
                "bronze": ingest_export(
                    records, lake, at, strict, Stop.ON_ANY_REFUSAL if strict else stop
                )
            }
        )

    if run_log.is_due("dead_letters", "silver"):
        valid, rejected = split_stored_rows(bronze.read(), at)
        if run_log.is_due("dead_letters"):
            run_log.record({"dead_letters": dead_letter_append(rejected, lake, run_id)})
        if run_log.is_due("silver"):
            run_log.record(
                {
                    "silver": load_silver(
                        build_silver_rows(valid, at, keep=lake.trace), lake.silver
                    )
                }
            )

    if run_log.is_due("warehouse"):
        run_log.record(
            {
                "warehouse": copy_to_warehouse(
                    lake.silver.read_as_stored(), warehouse or lake.warehouse
                )
            }
        )

    if run_log.is_due(*_GOLD_STAGES):
        publication = Publication(lake.gold, run_id)
        if not publication.is_begun():
            run_log.forget(*_GOLD_STAGES)
        if run_log.is_due("gold_key_check"):
            run_log.record(
                {
                    "gold_key_check": publication.prepare(
                        kpis.aggregate_kpi_totals(lake.silver.read()), strict
                    )
                }
            )
        run_log.record(
            publication.write(
                table for table in kpis.GOLD_TABLES if run_log.is_due(table.name)
            )
        )
        if run_log.is_due("gold_switch"):
            publication.go_live()
            run_log.record({"gold_switch": 0})

    return run_log.finished
