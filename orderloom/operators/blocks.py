"""Bounded-memory Arrow operators that compress or pre-aggregate rows to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A task sorts and compresses about this many bytes at a time, which bounds its memory use.
MAX_BUFFER_BYTES = 32 * 1024**2


def rebalance_by(
    df: DataFrame, key_col: str, sort_col: str, max_buffer_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Repartition so that rows with the same ``key_col`` value occupy as few partitions as their size allows.

    Applies Spark's rebalance hint to compressed blocks of rows, which are about a third of the original size.
    Each block is sorted by ``sort_col``. Null is treated like any other key.
    """
    block_schema = (
        StructType().add("value", df.schema[key_col].dataType).add("block", "binary")
    )

    def build_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = (
            pa.Table.from_batches(batches)
            .combine_chunks()
            .sort_by([(key_col, "ascending"), (sort_col, "ascending")])
        )
        for count in remaining[key_col].value_counts().field("counts").to_pylist():
            block = remaining.slice(0, count)
            remaining = remaining.slice(count)
            sink = pa.BufferOutputStream()
            pq.write_table(block, sink, compression="zstd", write_statistics=False)
            key = block[key_col].slice(0, 1).combine_chunks()
            yield pa.record_batch(
                {"value": key, "block": pa.array([sink.getvalue().to_pybytes()])}
            )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from build_blocks(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from build_blocks(buffer)

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(block.as_buffer())
                ).iter_batches(use_threads=False)

    return (
        df.mapInArrow(compress, block_schema)
        .hint("rebalance", "value")
        .mapInArrow(decompress, df.schema)
    )


def sum_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``keys`` and sum the other columns, which must be bigint or double.

    This collapses hot keys like Spark's partial aggregation, but never spills on high-cardinality keys.
    Each batch is sorted by the keys, last key first, as similar adjacent rows compress better in a shuffle.
    """
    columns = df.columns
    sum_cols = [col for col in df.columns if col not in keys]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate([(col, "sum") for col in sum_cols])
            )
            sums = sums.sort_by([(col, "ascending") for col in reversed(keys)])
            yield from pa.table(
                {col: sums[col if col in keys else f"{col}_sum"] for col in columns}
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
