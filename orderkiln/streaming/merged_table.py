"""A keyed merge-on-read table with idempotent batch merges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.schemas import LONG, Columns
from orderkiln.sources.parquet import ParquetTable, create_empty_df
from orderkiln.sources.releases import Release, ReleaseStore

COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class MergedTable:
    """A table reduced to one row per key by `combine`, which must be associative and commutative.

    Rewriting the table for every small batch would get more expensive as it grows. Instead, each
    batch is appended as a delta partition and merged on read. The table is compacted only once
    the delta rows reach `COMPACTION_THRESHOLD` times the base row count.
    """

    releases: ReleaseStore
    columns: Columns
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return one row per key as of the last committed batch."""
        release = self.releases.live()
        stored_df = self._stored(release)
        return (
            self.combine(stored_df)
            if release.number and release.notes["added_rows"]
            else stored_df
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch unless it is already committed. Batch ids must increase."""
        release = self.releases.live()
        if batch_id <= release.batch_id:
            return
        if (
            release.number
            and release.notes["added_rows"]
            < release.notes["base_rows"] * COMPACTION_THRESHOLD
        ):
            added_count = (
                self._table(release.number)
                .partition("batch_id", batch_id)
                .replace(self.combine(batch_df))
            )
            new_release = Release(
                release.number,
                batch_id,
                release.notes
                | {"added_rows": release.notes["added_rows"] + added_count},
            )
        else:
            compacted_df = self.combine(self._stored(release).unionByName(batch_df))
            base_count = self._table(release.number + 1).replace(
                compacted_df.withColumn("batch_id", F.lit(batch_id))
            )
            new_release = Release(
                release.number + 1, batch_id, {"base_rows": base_count, "added_rows": 0}
            )
        self.releases.switch_to(new_release)

    def _table(self, version: int) -> ParquetTable:
        path = self.releases.folder(version)
        return ParquetTable(
            self.releases.spark, path, self.columns | {"batch_id": LONG}, ("batch_id",)
        )

    def _stored(self, release: Release) -> DataFrame:
        if not release.number:
            return create_empty_df(self.releases.spark, self.columns)
        return (
            self._table(release.number)
            .read()
            .where(F.col("batch_id") <= release.batch_id)
            .drop("batch_id")
        )
