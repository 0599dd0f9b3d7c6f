"""Gold layer storage: five KPI tables that are always read from one consistent snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderkiln.operators import kpis
from orderkiln.sources.parquet import ParquetTable, create_empty_df
from orderkiln.sources.releases import ReleaseStore


@dataclass(frozen=True)
class GoldSnapshot:
    """The tables of a single gold release."""

    spark: SparkSession
    path: str

    def table(self, table: kpis.GoldTable) -> ParquetTable:
        """Return one of the five KPI tables."""
        return ParquetTable(self.spark, f"{self.path}/{table.name}", table.columns)

    @property
    def totals(self) -> ParquetTable:
        """The exact sums and counts underlying the KPI tables, used for incremental refreshes."""
        return ParquetTable(self.spark, f"{self.path}/totals", kpis.TOTALS_SCHEMA)

    @property
    def held_back(self) -> ParquetTable:
        """The groups that were not published because their grouping key contains a null."""
        return ParquetTable(self.spark, f"{self.path}/held_back")


class GoldLayer(ReleaseStore):
    """Versioned gold tables under one root. They are small, so many earlier releases are retained."""

    kept = 1000

    def publication(self, version: int) -> GoldSnapshot:
        """Return the snapshot for a release version."""
        return GoldSnapshot(self.spark, self.folder(version))

    def read_totals(self) -> DataFrame:
        """Read the current totals, which are empty before the first release."""
        version = self.live().number
        return (
            self.publication(version).totals.read()
            if version
            else create_empty_df(self.spark, kpis.TOTALS_SCHEMA)
        )

    def read(self, version: int | None = None) -> dict[kpis.GoldTable, DataFrame]:
        """Read the KPI tables of the current or given release. Before the first release, build them from empty totals."""
        current_version = self.live().number
        if (
            version is not None
            and not max(current_version + 1 - self.kept, 0) < version <= current_version
        ):
            raise LookupError(
                f"gold release {version} is not stored; the live one is {current_version}"
            )
        if version := version or current_version:
            return {
                table: self.publication(version).table(table).read()
                for table in kpis.GOLD_TABLES
            }
        return {
            table: kpis.gold_table(self.read_totals(), table)
            for table in kpis.GOLD_TABLES
        }

    def read_stacked(self, version: int | None = None) -> DataFrame:
        """Return the union of the five KPI tables, keyed by `gold_table` and `group_key`."""
        return kpis.union_gold_tables(self.read(version))
