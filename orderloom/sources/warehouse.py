"""The storage location for output tables and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.stored import OutputFolder, StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Named outputs under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or create a temporary one in this application's scratch space."""
        return cls(
            spark,
            root.rstrip("/") if root else create_scratch_folder(spark, "warehouse"),
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> OutputFolder:
        """Return a handle to an output folder that can be overwritten with files in any format."""
        return OutputFolder(self.spark, self.root, name)

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> StoredTable:
        """Return a handle to a stored Parquet table."""
        return StoredTable(self.folder(name), schema, key, partition_by)
