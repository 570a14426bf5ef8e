"""Helpers for running NumPy code in Spark tasks with bounded memory and materializing results to shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

Batches = Iterable[pa.RecordBatch]

# Keep batches small: the NumPy code allocates temporary arrays many times the size of its input.
BATCH_BYTES = 2 * 1024**2
# Each batch sent to a Python worker is held in several off-heap copies.
TRANSFER_BYTES = 7 * 1024**2
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VALUES_PER_CHUNK = 2048
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def sanitize_utf8(col_name: str) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 sequences, for character-level processing."""
    return make_valid_utf8(text_or_empty(col_name))


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition in batches of about ``batch_bytes``. It must yield the columns of ``schema``.

    Lowers the session's Arrow batch size limit to ``TRANSFER_BYTES`` unless it is already configured.
    """
    _make_library_importable(df.sparkSession)
    if df.sparkSession.conf.get(ARROW_MAX_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_MAX_BYTES_KEY, TRANSFER_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch
            for batch in batches
            for sub_batch in _split_batch(batch, batch_bytes)
        ):
            arrays = [
                _to_arrow(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` takes one batch and returns one set of columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as Python tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[Sequence], num_columns: int) -> list[Sequence]:
    """Transpose rows of ``num_columns`` values into columns."""
    return list(zip(*rows)) or [()] * num_columns


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(values) + 1`` zero-based offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def items_and_offsets(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items of a list array and its ``len(lists) + 1`` zero-based offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in group ``i``, return each item's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Apply ``func`` to every batch and sum the resulting arrays of fixed ``shape`` element-wise.

    Each task's partial sum is split into chunks that are reduced on the executors, so the driver
    collects exactly one array regardless of the number of tasks.
    """
    schema = "slot int, total binary"

    def sum_partition(batches: Batches) -> Iterator[Sequence]:
        total = sum(func(batch).astype(np.float64).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            offsets = range(0, len(total), VALUES_PER_CHUNK)
            yield offsets, [
                total[offset : offset + VALUES_PER_CHUNK].tobytes()
                for offset in offsets
            ]

    def merge_partial_sums(batches: Batches) -> Iterator[Sequence]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, chunk in iter_rows(batch):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(chunk)
        yield list(totals), [total.tobytes() for total in totals.values()]

    result = np.zeros(int(np.prod(shape)))
    partial_sums_df = map_partitions(df, sum_partition, schema).repartition("slot")
    for offset, chunk in map_partitions(
        partial_sums_df, merge_partial_sums, schema
    ).collect():
        result[offset : offset + VALUES_PER_CHUNK] = np.frombuffer(chunk)
    return result.reshape(shape)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, clean up its shuffle files, and return a scan of the result.

    Aggregates are also materialized before being joined back to their source rows, because Spark's
    skew join optimization only splits a hot key if neither side comes directly from an aggregation.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, name)


def store_outcome(
    spark: SparkSession, build_df: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark, name)}/rows"
    with scratch_scope():
        df = build_df()
        with _enable_shuffle_cleanup(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def _to_arrow(column: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _make_library_importable(spark: SparkSession) -> None:
    """Add the repo root to the workers' ``PYTHONPATH`` to run locally without installing. Clusters use ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
