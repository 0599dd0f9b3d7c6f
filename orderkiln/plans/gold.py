"""Publish the five gold tables with a full or incremental refresh.

Silver is scanned once and aggregated into totals, on which all keys are validated. The tables are
staged alongside the live ones, and readers are switched over only after all five are written.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.operators import kpis
from orderkiln.operators.constraints import KeyViolationError
from orderkiln.plans.silver import merge_bronze, undo_last_merge
from orderkiln.runtime import files
from orderkiln.runtime.scratch import materialize
from orderkiln.runtime.session import run_concurrently
from orderkiln.sources.gold_layer import GoldLayer
from orderkiln.sources.lake import Lake
from orderkiln.sources.releases import Release


class Publication:
    """The next gold publication, split into steps so that jobs can resume between them."""

    def __init__(self, gold: GoldLayer, batch_id: int | None = None):
        """`batch_id` is the last batch or run the tables will include; it defaults to the live one."""
        live_release = gold.live()
        self._gold = gold
        self._release = Release(
            live_release.number + 1,
            live_release.batch_id if batch_id is None else batch_id,
        )
        self.folder = gold.publication(self._release.number)
        self._label = f"{self.folder.path}/release.json"

    def is_begun(self) -> bool:
        """Return whether the release metadata in the directory matches this publication."""
        return (
            files.read_metadata(self._gold.spark, self._label)
            == self._release._asdict()
        )

    def prepare(self, totals: DataFrame, refuse_null_keys: bool = False) -> int:
        """Write the totals, validate all five tables' keys, and return the quarantined group count.

        Grouping guarantees uniqueness, so only nulls can violate a key. Null-key groups are written
        to a quarantine table. With `refuse_null_keys`, they also raise `KeyViolationError`.
        """
        files.write_note(self._gold.spark, self._label, self._release._asdict())
        self.folder.totals.replace(totals)
        null_key_count = self.folder.held_back.replace(
            kpis.null_key_groups(self.folder.totals.read())
        )
        if null_key_count and refuse_null_keys:
            raise KeyViolationError(
                f"{null_key_count} gold groups have a null key; see {self.folder.held_back.path}"
            )
        return null_key_count

    def write(
        self, tables: Iterable[kpis.GoldTable] = kpis.GOLD_TABLES
    ) -> dict[str, int]:
        """Write the given tables from the stored totals and return the row count per table."""
        totals = self.folder.totals.read()
        write_tasks = {
            table.name: partial(
                self.folder.table(table).replace, kpis.gold_table(totals, table)
            )
            for table in tables
        }
        return run_concurrently(self._gold.spark, write_tasks)

    def go_live(self) -> None:
        """Switch readers to the staged tables."""
        self._gold.switch_to(self._release)


def publish_gold(
    totals: DataFrame,
    gold: GoldLayer,
    refuse_null_keys: bool = False,
    batch_id: int | None = None,
) -> dict[str, int]:
    """Atomically replace all five tables and return their row counts. On failure, none is replaced."""
    publication = Publication(gold, batch_id)
    publication.prepare(totals, refuse_null_keys)
    row_counts = publication.write()
    publication.go_live()
    return row_counts


def republish_gold(lake: Lake) -> dict[str, int]:
    """Fully refresh gold from silver, as required after a backfill or recovery."""
    lake.claim("gold")
    return publish_gold(kpis.aggregate_kpi_totals(lake.silver.read()), lake.gold)


def publish_and_report(
    silver: DataFrame, gold: GoldLayer, refuse_null_keys: bool = False
) -> DataFrame:
    """Attempt to publish gold and return a per-table report instead of raising on null keys.

    Each row has the table's key check results, a `published` flag, and its live row and order counts.
    """
    publication = Publication(gold)
    null_key_count = publication.prepare(kpis.aggregate_kpi_totals(silver))
    published = not (null_key_count and refuse_null_keys)
    if published:
        publication.write()
        publication.go_live()
    live_counts = (
        gold.read_stacked()
        .groupBy("gold_table")
        .agg(
            F.count("*").alias("stored_rows"), F.sum(kpis.ORDERS).alias("stored_orders")
        )
    )
    key_checks = kpis.null_key_report(publication.folder.totals.read()).withColumn(
        "published", F.lit(published)
    )
    return materialize(key_checks.join(live_counts, "gold_table", "left").fillna(0))


def apply_gold_delta(delta: DataFrame, gold: GoldLayer, batch_id: int) -> None:
    """Add a batch's totals to gold unless already applied. Batch IDs must be strictly increasing."""
    if batch_id > gold.live().batch_id:
        publish_gold(
            kpis.merge_totals(gold.read_totals(), delta), gold, batch_id=batch_id
        )


def merge_and_refresh(bronze: DataFrame, lake: Lake, run_id: int, at: datetime) -> None:
    """Merge a batch into silver and incrementally refresh gold from the changed orders.

    If gold does not exist yet, it is first built from silver. A run that has already been applied
    to gold is a no-op.
    """
    lake.claim("gold")
    if not lake.gold.live().number:
        republish_gold(lake)
    if run_id > lake.gold.live().batch_id:
        changes = merge_bronze(bronze, lake, run_id, at)
        apply_gold_delta(
            kpis.aggregate_kpi_totals(changes, sign="sign"), lake.gold, run_id
        )


def undo_and_refresh(lake: Lake, run_id: int) -> None:
    """Roll back the last merge in silver and gold by writing a new version of each."""
    lake.claim("gold")
    apply_gold_delta(
        kpis.aggregate_kpi_totals(undo_last_merge(lake, run_id), sign="sign"),
        lake.gold,
        run_id,
    )
