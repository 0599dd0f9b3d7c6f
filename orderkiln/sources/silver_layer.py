"""Silver layer storage: camelCase columns, partitioned by order year, files sorted by order date.

The layer is merge-on-read. A merge leaves the base files untouched, writes signed rows to a change
log and then atomically commits its run id, so its cost scales with the batch and a failure has no
visible effect. Readers apply committed merges until `compact` writes them into the year partitions.

Rewritten partitions are staged first, and readers use the staged copies while the originals are
overwritten. If a job fails at any point, readers see either all old rows or all new rows.

Inputs and outputs use the snake_case column names that the operators expect.
"""

import dataclasses
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderkiln.functions.naming import camel_case
from orderkiln.operators.bitsets import BloomFilter
from orderkiln.operators.enrichment import camel_case_columns, snake_case_columns
from orderkiln.runtime import files
from orderkiln.schemas import INT, LONG, SILVER, Columns
from orderkiln.sources.parquet import ParquetTable, create_empty_df

_PARTITION_COLUMN = "orderYear"
_UNDATED_PARTITION = 0


def partition_year() -> Column:
    """Derive the partition year from `order_date`, never from the `year` column. Null dates map to 0."""
    return F.coalesce(F.year("order_date"), F.lit(_UNDATED_PARTITION))


def collect_partition_years(orders: DataFrame) -> set[int]:
    """Collect the distinct partition years of the given orders."""
    return set(orders.agg(F.collect_set(partition_year())).first()[0])


@dataclasses.dataclass(frozen=True)
class SilverLayer:
    """The silver table and a change log of the rows each merge inserted (`sign` 1) or deleted (-1)."""

    table: ParquetTable
    change_log: ParquetTable

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, columns: Columns = SILVER
    ) -> "SilverLayer":
        """Return the silver layer stored at `path`."""
        storage_schema = {
            camel_case(name): data_type for name, data_type in columns.items()
        } | {_PARTITION_COLUMN: INT}
        change_log = ParquetTable(
            spark,
            f"{path}_changes",
            {"run_id": LONG, **columns, "sign": INT},
            ("run_id",),
        )
        return cls(
            ParquetTable(
                spark,
                path,
                storage_schema,
                partition_by=(_PARTITION_COLUMN,),
                sort_by=("orderDate",),
            ),
            change_log,
        )

    def merged_runs(self) -> list[int]:
        """Return the run ids merged since the last overwrite or compaction, oldest first."""
        return self._state()["runs"]

    def changes(self, run_id: int) -> DataFrame:
        """Read the signed change rows of one merge."""
        return self.change_log.partition("run_id", run_id).read()

    def read_as_stored(self) -> DataFrame:
        """Read all orders with their stored camelCase column names."""
        return self._with_merges(self.merged_runs()).drop(_PARTITION_COLUMN)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current orders, or the snapshot after the first `version` entries of `merged_runs`."""
        return snake_case_columns(
            self._with_merges(self.merged_runs()[:version]).drop(_PARTITION_COLUMN)
        )

    def read_candidates(self, orders: DataFrame) -> DataFrame:
        """Read stored orders with ids in `orders`, plus Bloom filter false positives. Other rows are not shuffled."""
        candidates_df = self._with_merges(
            self.merged_runs(), BloomFilter(orders, "order_id")
        )
        return snake_case_columns(candidates_df.drop(_PARTITION_COLUMN))

    def read_years(self, years: Collection[int]) -> DataFrame:
        """Read the given year partitions. All other partitions are pruned."""
        return self._read_folders(F.col(_PARTITION_COLUMN).isin(list(years)))

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read orders in an inclusive date range, pruning other partitions and row groups."""
        pruned_df = self._read_folders(
            F.col(_PARTITION_COLUMN).between(start_date.year, end_date.year)
        )
        return pruned_df.where(F.col("order_date").between(start_date, end_date))

    def batch(self, batch_id: int) -> "SilverLayer":
        """Return the layer scoped to one micro-batch's partition."""
        return dataclasses.replace(
            self, table=self.table.partition("batch_id", batch_id)
        )

    def replace(self, orders: DataFrame) -> int:
        """Overwrite the layer, discarding all merges, and return the number of rows written."""
        return self.table.replace(_to_storage_schema(orders))

    def merge(self, changes: DataFrame, run_id: int) -> None:
        """Commit signed changes, at most one row per sign and order. No-op if the run is already merged."""
        runs = self.merged_runs()
        if run_id in runs:
            return
        if runs and run_id < runs[-1]:
            raise ValueError(f"run {runs[-1]} is merged already; use a higher run id")
        self.change_log.partition("run_id", run_id).replace(changes)
        self._update_state(runs=[*runs, run_id])

    def compact(self) -> int:
        """Compact merges into the affected year partitions and return the number of rows written.

        Earlier versions become unreadable. Partitions left staged by an interrupted job are promoted first.
        """
        self._install_staged_years()
        if not (runs := self.merged_runs()):
            return 0
        years = collect_partition_years(self._changes_of(runs))
        if not years:
            self._update_state(runs=[])
            return 0
        return self._swap_years(years, self.read_years(years), runs=[])

    def replace_years(self, years: Collection[int], orders: DataFrame) -> int:
        """Atomically overwrite year partitions and return the row count. Existing merges still apply on top."""
        if self._staged_years():
            raise ValueError("a stopped job left years staged; compact the layer first")
        return self._swap_years(years, orders, self.merged_runs())

    def _swap_years(
        self, years: Collection[int], orders: DataFrame, runs: list[int]
    ) -> int:
        observation = Observation()
        orders = orders.observe(
            observation, F.collect_set(partition_year()).alias("years")
        )
        row_count = self._staged.replace(_to_storage_schema(orders))
        self._update_state(
            runs=runs, staged_years=sorted({*years, *observation.get["years"]})
        )
        self._install_staged_years()
        return row_count

    def _install_staged_years(self) -> None:
        """Overwrite the base partitions with their staged copies, then switch readers back to the base table."""
        if not (years := self._staged_years()):
            return
        for year in years:
            self.table.partition(_PARTITION_COLUMN, year).replace(
                self._staged.partition(_PARTITION_COLUMN, year).read()
            )
        self._update_state(staged_years=[])
        self._staged.replace(create_empty_df(self.table.spark, self.table.columns))

    def _staged_years(self) -> list[int]:
        return self._state().get("staged_years", [])

    def _state(self) -> dict[str, list[int]]:
        return files.read_metadata(self.table.spark, self._merge_list) or {"runs": []}

    def _update_state(self, **updates: list[int]) -> None:
        files.write_note(self.table.spark, self._merge_list, self._state() | updates)

    @property
    def _staged(self) -> ParquetTable:
        return dataclasses.replace(self.table, path=f"{self.table.path}_staged")

    @property
    def _merge_list(self) -> str:
        """Path of the merge manifest, inside the table directory so that a full overwrite also deletes it."""
        return f"{self.table.path}/_merges.json"

    def _changes_of(self, runs: list[int]) -> DataFrame:
        return self.change_log.read().where(F.col("run_id").isin(runs))

    def _with_merges(
        self, runs: list[int], id_filter: BloomFilter | None = None
    ) -> DataFrame:
        base_df = self.table.read()
        if staged_years := self._staged_years():
            base_df = base_df.where(
                ~F.col(_PARTITION_COLUMN).isin(staged_years)
            ).unionByName(self._staged.read())
        if id_filter:
            base_df = id_filter.narrow(base_df, "orderId")
        if not runs:
            return base_df
        changes = (
            id_filter.narrow(self._changes_of(runs), "order_id")
            if id_filter
            else self._changes_of(runs)
        )
        latest_df = changes.groupBy("order_id").agg(
            F.max_by(F.struct("*"), F.struct("run_id", "sign")).alias("row")
        )
        upserts_df = (
            latest_df.select("row.*").where(F.col("sign") > 0).drop("run_id", "sign")
        )
        unchanged_df = base_df.join(
            changes.select(F.col("order_id").alias("orderId")), "orderId", "left_anti"
        )
        return unchanged_df.unionByName(_to_storage_schema(upserts_df))

    def _read_folders(self, partition_filter: Column) -> DataFrame:
        return snake_case_columns(
            self._with_merges(self.merged_runs())
            .where(partition_filter)
            .drop(_PARTITION_COLUMN)
        )


def _to_storage_schema(orders: DataFrame) -> DataFrame:
    return camel_case_columns(orders.withColumn(_PARTITION_COLUMN, partition_year()))
