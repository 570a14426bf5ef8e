"""Atomic writes to plain output folders that any tool can read.

Spark's overwrite mode deletes the old files before it writes new ones. Here new data is staged
under ``_drafts`` next to the outputs, committed by a single rename into ``_accepted``, and then swapped
in by further renames. An interrupted swap is completed the next time the folder is opened. This requires
a file system with atomic folder renames, and a single writer per output.

Replaced data is deleted if the current run wrote it. Data from earlier runs is archived under
``_retired`` for rollback, until the storage retention policy expires it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderloom.operators.dedup import first_per_key
from orderloom.sources import filesystem

DRAFTS = "_drafts"
ACCEPTED = "_accepted"
RETIRED = "_retired"
METADATA_FILE = "_notes.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE, _SUBFOLDERS = "whole", "subfolders"

# Number of partitions a task can write concurrently. Beyond this, Spark falls back to sorting its rows.
MAX_CONCURRENT_WRITERS = 16
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class OutputFolder:
    """The output folder ``name`` under ``root``, which can be overwritten in full or by partition."""

    spark: SparkSession
    root: str
    name: str

    def open(self) -> str:
        """Complete any pending or interrupted swaps and return the folder's path."""
        path = f"{self.root}/{self.name}"
        pending_dir = f"{self.root}/{ACCEPTED}/{self.name}"
        for commit_name in filesystem.list_child_names(self.spark, pending_dir):
            if commit_name.endswith(_WHOLE):
                self._swap(f"{pending_dir}/{commit_name}", path)
            elif commit_name.endswith(_SUBFOLDERS):
                for partition in self._subfolders(f"{pending_dir}/{commit_name}"):
                    self._swap(
                        f"{pending_dir}/{commit_name}/{partition}",
                        f"{path}/{partition}",
                    )
                self._retire(f"{pending_dir}/{commit_name}")
        return path

    def draft(
        self, writer: DataFrameWriter, partition_dirs: Collection[str] = ()
    ) -> str:
        """Write to a new staging folder and return its path. All ``partition_dirs`` are created, even if empty."""
        staging_dir = f"{self.root}/{DRAFTS}/{self.name}/{_generate_version_id()}"
        filesystem.create_temp_folder(self.spark, staging_dir)
        writer.mode("append").save(staging_dir)
        for folder in (
            staging_dir,
            *(
                f"{staging_dir}/{name}"
                for name in {*partition_dirs, *self._subfolders(staging_dir)}
            ),
        ):
            filesystem.write_owner_marker(self.spark, folder)
        return staging_dir

    def release(self, staging_dir: str, only_subfolders: bool = False) -> str:
        """Commit staged data, replacing the whole output or only matching partitions, and return the output path."""
        commit_name = (
            f"{_generate_version_id()}-{_SUBFOLDERS if only_subfolders else _WHOLE}"
        )
        filesystem.rename(
            self.spark, staging_dir, f"{self.root}/{ACCEPTED}/{self.name}/{commit_name}"
        )
        return self.open()

    def save(self, writer: DataFrameWriter) -> str:
        """Overwrite the folder with the output of ``writer`` and return its path."""
        return self.release(self.draft(writer))

    def _swap(self, source: str, target: str) -> None:
        archive_dir = (
            self._set_aside(target) if filesystem.exists(self.spark, target) else None
        )
        filesystem.rename(self.spark, source, target)
        if archive_dir:
            filesystem.remove_if_owned(self.spark, archive_dir)

    def _retire(self, folder: str) -> None:
        filesystem.remove_if_owned(self.spark, self._set_aside(folder))

    def _set_aside(self, folder: str) -> str:
        archive_dir = f"{self.root}/{RETIRED}/{self.name}/{_generate_version_id()}-{folder.rpartition('/')[2]}"
        filesystem.rename(self.spark, folder, archive_dir)
        return archive_dir

    def _subfolders(self, folder: str) -> list[str]:
        return [
            name
            for name in filesystem.list_child_names(self.spark, folder)
            if "=" in name
        ]


@dataclass(frozen=True)
class StagedWrite:
    """Staged table data that can be read and validated before it is visible to other readers.

    Uncommitted data is deleted on application exit.
    """

    table: StoredTable
    path: str
    rows: DataFrame

    def release(self) -> DataFrame:
        """Commit the staged rows as the table's contents and read them back."""
        return self.table.scan(self.table.folder.release(self.path), self.rows.schema)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic writes. A write invalidates DataFrames previously read from it.

    Attributes:
        folder: Storage location.
        schema: Schema as a DDL string. Inferred from the files if omitted.
        key: Columns that uniquely identify a row, with nulls comparing equal. Required only for ``upsert``.
        partition_by: Partition column. Filters on it benefit from partition pruning.
    """

    folder: OutputFolder
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return filesystem.exists(self.folder.spark, self.folder.open())

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if not self.exists():
            raise FileNotFoundError(f"nothing is stored at {self.folder.open()}")
        return self.scan(self.folder.open())

    def notes(self) -> dict:
        """Return the table's metadata, such as the rules used to build it."""
        spark = self.folder.spark
        path = f"{self.folder.open()}/{METADATA_FILE}"
        return (
            json.loads(filesystem.read_text(spark, path))
            if filesystem.exists(spark, path)
            else {}
        )

    def draft(self, df: DataFrame, metadata: dict | None = None) -> StagedWrite:
        """Stage ``df`` and its ``metadata`` as an overwrite that takes effect only on ``release()``."""
        path = self._write_draft(df)
        if metadata:
            filesystem.write_text(
                self.folder.spark, f"{path}/{METADATA_FILE}", json.dumps(metadata)
            )
        return StagedWrite(self, path, self.scan(path, df.schema))

    def replace(self, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.draft(df, metadata).release()

    def replace_partitions(self, df: DataFrame, values: Collection[int | None]) -> None:
        """Overwrite the partitions for ``values`` with ``df``, leaving other partitions unchanged."""
        partition_dirs = [
            f"{self.partition_by}={NULL_PARTITION if value is None else value}"
            for value in values
        ]
        self.folder.release(self._write_draft(df, partition_dirs), only_subfolders=True)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, replacing existing rows with the same key.

        This rewrites the whole table, so it is intended for aggregates and master data.
        """
        if not self.key:
            raise ValueError(f"{self.folder.name} has no key to upsert by")
        if self.exists():
            combined_df = df.withColumn("_age", lit(0)).unionByName(
                self.read().withColumn("_age", lit(1))
            )
            df = first_per_key(combined_df, self.key, ["_age"]).select(*df.columns)
        self.replace(df)

    def scan(self, path: str, written_schema: StructType | None = None) -> DataFrame:
        """Read the Parquet files at ``path``, using the table's declared schema if it has one."""
        reader = self.folder.spark.read
        if self.schema is None:
            return reader.load(path, format="parquet", schema=written_schema)
        declared_schema = StructType.fromDDL(self.schema)
        # Spark puts partition columns last on read, so restore the declared column order.
        return (
            reader.schema(declared_schema).parquet(path).select(*declared_schema.names)
        )

    def _write_draft(self, df: DataFrame, partition_dirs: Collection[str] = ()) -> str:
        writer = df.write.format("parquet")
        if not self.partition_by:
            return self.folder.draft(writer)
        with _concurrent_writers(df.sparkSession):
            return self.folder.draft(
                writer.partitionBy(self.partition_by).option("compression", "zstd"),
                partition_dirs,
            )


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(CONCURRENT_WRITERS_SETTING)
    spark.conf.set(
        CONCURRENT_WRITERS_SETTING, int(previous_value) or MAX_CONCURRENT_WRITERS
    )
    try:
        yield
    finally:
        spark.conf.set(CONCURRENT_WRITERS_SETTING, previous_value)


def _generate_version_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
