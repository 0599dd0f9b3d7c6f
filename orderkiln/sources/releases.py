"""Atomic publishing: write a release to a separate directory, then update the pointer that readers use."""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import SparkSession

from orderkiln.runtime import files

NO_BATCH = -1


class Release(NamedTuple):
    """A release's version number, last included batch id and writer metadata."""

    number: int = 0
    batch_id: int = NO_BATCH
    notes: dict | None = None


@dataclass(frozen=True)
class ReleaseStore:
    """Rotating release directories under `root`. Assumes a single writer at a time."""

    spark: SparkSession
    root: str
    kept: ClassVar[int] = 2
    """Number of releases retained before a directory is reused."""

    def live(self) -> Release:
        """Return the current release. Its number is 0 if nothing has been published."""
        return Release(**(files.read_metadata(self.spark, self._pointer) or {}))

    def folder(self, version: int) -> str:
        """Return the directory for a release version."""
        return f"{self.root}/release_{version % self.kept}"

    def switch_to(self, release: Release) -> None:
        """Publish a release by updating the pointer. The release must be fully written."""
        files.write_note(self.spark, self._pointer, release._asdict())

    @property
    def _pointer(self) -> str:
        return f"{self.root}/live.json"
