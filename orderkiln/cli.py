"""Load order exports into bronze, silver and gold tables, and query them."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderkiln.catalog import QUERIES
from orderkiln.operators.coercion import nullify_missing_tokens
from orderkiln.operators.repair import add_dead_letter_ids
from orderkiln.plans import database
from orderkiln.plans.bronze import RefusedExportError, Stop, intake_summary
from orderkiln.plans.incremental import run_backfill, run_merge, run_recovery, run_undo
from orderkiln.plans.medallion import STAGES, run_medallion
from orderkiln.reports.inventory import stored_totals
from orderkiln.runtime.session import build_session
from orderkiln.schemas import FEED
from orderkiln.sources.csv_files import read_export, read_fixes, write_export
from orderkiln.sources.jdbc import Database, JdbcTable
from orderkiln.sources.lake import Lake
from orderkiln.streaming import monitors, orders
from orderkiln.streaming.arrival import follow_folder, watch_folder
from orderkiln.streaming.runner import read_parquet_stream

STREAM_JOBS = {
    "route": orders.route_orders,
    "gold": orders.maintain_gold,
    "latest": orders.maintain_latest_orders,
    "weekly": monitors.maintain_weekly_sales,
    "alerts": monitors.maintain_fault_rates,
}


def run(spark: SparkSession, options: Namespace) -> None:
    """Replace every layer with an export, or resume the run with that id."""
    warehouse = None
    if options.warehouse_table:
        warehouse = JdbcTable(
            spark, _configured(database.WAREHOUSE_SETTINGS), options.warehouse_table
        )
    finished = run_medallion(
        spark,
        partial(_records, spark, options) if options.source else None,
        options.target,
        options.run_id,
        options.at,
        stop=options.stop,
        strict=options.strict,
        warehouse=warehouse,
        stop_after=options.stop_after,
    )
    _print_load_summary(finished, Lake(spark, options.target))


def database_run(spark: SparkSession, options: Namespace) -> None:
    """Like run, with every layer in the staging and warehouse databases."""
    databases = map(
        _configured, (database.STAGING_SETTINGS, database.WAREHOUSE_SETTINGS)
    )
    layers = database.DatabaseLayers.of(spark, *databases, options.prefix)
    lake = Lake(spark, options.target)
    source = partial(_records, spark, options)
    _print_load_summary(
        database.run_database_load(
            source, layers, lake, options.run_id, options.at, options.stop
        ),
        lake,
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Load an export into bronze, merge it into silver and update gold from the changes."""
    source = partial(_records, spark, options)
    lake = Lake(spark, options.target)
    _print_load_summary(run_merge(source, lake, options.run_id, options.at), lake)


def undo(spark: SparkSession, options: Namespace) -> None:
    """Take the last merge or recovery back out of silver and gold."""
    print(json.dumps(run_undo(Lake(spark, options.target), options.run_id)))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Fold the merges into silver's own files, after which they can no longer be undone."""
    print(json.dumps({"silver": Lake(spark, options.target).silver.compact()}))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Load an export into bronze, reload one year of silver from it and publish gold again."""
    source = partial(_records, spark, options)
    lake = Lake(spark, options.target)
    _print_load_summary(
        run_backfill(source, lake, options.run_id, options.at, options.year), lake
    )


def letters(spark: SparkSession, options: Namespace) -> None:
    """Write the dead letters as CSV files, with the ids by which `recover` corrects them."""
    write_export(
        add_dead_letter_ids(Lake(spark, options.target).dead_letters.read()),
        options.output,
    )


def recover(spark: SparkSession, options: Namespace) -> None:
    """Apply CSV files of corrections to the dead letters and add the mended orders to silver and gold."""
    fixes = read_fixes(spark, options.source)
    lake = Lake(spark, options.target)
    print(json.dumps(run_recovery(fixes, lake, options.run_id, options.at)))


def watch(spark: SparkSession, options: Namespace) -> None:
    """Add the CSV files that land in a folder to bronze, each once, or carry them on to gold."""
    job = follow_folder if options.to_gold else watch_folder
    lake = Lake(spark, options.target)
    job(
        options.source, lake, options.every, multiline=options.reader == "multiline"
    ).awaitTermination()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files of raw orders that land in a folder."""
    arriving = nullify_missing_tokens(read_parquet_stream(spark, options.source, FEED))
    STREAM_JOBS[options.job](
        arriving, Lake(spark, options.target), options.every
    ).awaitTermination()


def status(spark: SparkSession, options: Namespace) -> None:
    """Show the rows and revenue of every table of a target."""
    stored_totals(Lake(spark, options.target)).show(truncate=False)


def database_kpis(spark: SparkSession, options: Namespace) -> None:
    """Replace the gold tables of the warehouse database, from silver in a target or a database."""
    if options.target:
        silver = Lake(spark, options.target).silver.read()
    else:
        table = JdbcTable(
            spark, _configured(database.STAGING_SETTINGS), options.silver_table
        )
        silver = database.read_silver(table, options.split_by)
    targets = database.gold_tables(
        spark, _configured(database.WAREHOUSE_SETTINGS), options.prefix
    )
    print(json.dumps(database.publish_to_database(silver, targets, options.strict)))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _records(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_export(spark, options.source, multiline=options.reader == "multiline")


def _print_load_summary(finished: dict[str, int], lake: Lake) -> None:
    print(json.dumps(finished | intake_summary(lake.file_report.read())))


def _configured(settings: str) -> Database:
    if connection := Database.from_environment(settings):
        return connection
    raise SystemExit(f"set {settings}_URL to the database's JDBC URL")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderkiln", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with that many threads"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    source, target, export, numbered, polling, guarded = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--source", required=True, help="a file, a folder or a pattern")
    target.add_argument("--target", required=True, help="the folder of the tables")
    numbered.add_argument(
        "--run-id",
        required=True,
        type=int,
        help="higher than any before, or the same to retry",
    )
    polling.add_argument(
        "--every", help="an interval such as '30 seconds'; without it, stop when done"
    )
    numbered.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time to stamp on rows",
    )
    export.add_argument(
        "--reader",
        choices=("multiline", "by-line"),
        default="multiline",
        help="quoted values may hold line breaks, or they never do, so that a lost quote spoils one line only",
    )
    guarded.add_argument(
        "--stop",
        type=Stop,
        choices=list(Stop),
        default=Stop.IF_NOTHING_LOADS,
        help="when bad files end the load",
    )

    load = command(run, target, numbered, export, guarded)
    load.add_argument(
        "--source",
        help="CSV files; without it, start from the bronze that `watch` has loaded",
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on a bad file or a null KPI key"
    )
    load.add_argument(
        "--stop-after", choices=STAGES, metavar="STAGE", help="one of %(choices)s"
    )
    load.add_argument(
        "--warehouse-table", help="copy silver to this table of the warehouse database"
    )
    command(database_run, source, target, numbered, export, guarded).add_argument(
        "--prefix", default=""
    )
    command(merge, source, target, numbered, export)
    command(undo, target, numbered)
    command(compact, target)
    command(backfill, source, target, numbered, export).add_argument(
        "--year", required=True, type=int
    )
    command(letters, target).add_argument(
        "--output", required=True, help="a new folder"
    )
    command(recover, source, target, numbered)
    command(watch, source, target, polling, export).add_argument(
        "--to-gold", action="store_true"
    )
    command(stream, source, target, polling).add_argument("job", choices=STREAM_JOBS)
    command(status, target)

    kpis = command(database_kpis)
    silver = kpis.add_mutually_exclusive_group(required=True)
    silver.add_argument("--target", help="read silver from this folder of tables")
    silver.add_argument(
        "--silver-table", help="read silver from this table of the staging database"
    )
    kpis.add_argument(
        "--split-by",
        default="orderDate",
        help="the column by which to read the table in parallel",
    )
    kpis.add_argument(
        "--prefix",
        default="",
        help="put before the gold table names, such as 'analytics.'",
    )
    kpis.add_argument("--strict", action="store_true", help="fail on a null KPI key")

    named = command(query)
    named.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    named.add_argument("--data", required=True, help="the folder of the input tables")
    named.add_argument(
        "--output",
        help="a new folder for the whole result; without it, show the first rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderkiln").setLevel(logging.INFO)
    try:
        options.action(build_session(options.cores), options)
    except RefusedExportError as refusal:
        raise SystemExit(str(refusal)) from refusal
