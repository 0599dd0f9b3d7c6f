"""Table layout of the data lake under a target directory."""

from pyspark.sql import SparkSession

from orderkiln import schemas
from orderkiln.runtime import files
from orderkiln.runtime.scratch import new_scratch_path
from orderkiln.sources.csv_lines import QUARANTINE
from orderkiln.sources.gold_layer import GoldLayer
from orderkiln.sources.parquet import ParquetTable
from orderkiln.sources.silver_layer import SilverLayer

BATCH_JOBS = "batch jobs"


class Lake:
    """The tables of a data lake, each in a subdirectory of the root.

    `trace` declares extra lineage columns (`row_id` or `file_name`) to retain in the silver and
    dead-letter tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, trace: schemas.Columns | None = None
    ):
        self.spark = spark
        self.trace = trace or {}
        self.root = root.rstrip("/")
        self.bronze = self.table("bronze", schemas.BRONZE)
        self.typed_bronze = self.table("typed_bronze", schemas.TYPED_BRONZE)
        self.file_report = self.table("file_report", schemas.FILE_REPORT)
        self.quarantine = self.table("quarantine", QUARANTINE)
        self.dead_letters = self.table(
            "dead_letters", schemas.DEAD_LETTERS | self.trace, "run_id"
        )
        self.silver = SilverLayer.at(
            spark, f"{self.root}/silver", schemas.SILVER | self.trace
        )
        self.warehouse = self.table("warehouse")
        self.gold = GoldLayer(spark, f"{self.root}/gold")

    @classmethod
    def scratch(
        cls, spark: SparkSession, trace: schemas.Columns | None = None
    ) -> "Lake":
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), trace)

    def table(
        self, name: str, columns: schemas.Columns | None = None, *partition_by: str
    ) -> ParquetTable:
        """Return the Parquet table with the given name."""
        return ParquetTable(self.spark, f"{self.root}/{name}", columns, partition_by)

    def claim(self, *tables: str, writer: str = BATCH_JOBS) -> None:
        """Register `writer` as the owner of the tables, or raise if another writer owns one.

        Batch jobs and each stream assign run and batch ids independently, so two writers sharing
        a table would overwrite each other's partitions.
        """
        for table in tables:
            path = f"{self.root}/writers/{table}.json"
            if (metadata := files.read_metadata(self.spark, path)) is None:
                files.write_note(self.spark, path, {"writer": writer})
            elif metadata["writer"] != writer:
                raise ValueError(
                    f"{table} of {self.root} is written by {metadata['writer']}; use another target"
                )

    def checkpoint(self, stream_name: str, *tables: str) -> str:
        """Register a stream as the owner of the shared tables it writes and return its checkpoint location."""
        self.claim(*tables, writer=f"the {stream_name} stream")
        return f"{self.root}/checkpoints/{stream_name}"
