"""Streaming sinks that write to a warehouse.

Checkpoints are stored in the warehouse alongside the output, so restarting a job on the same
warehouse resumes it. Every job takes a trigger interval: a value such as ``"5 minutes"`` keeps it
running, while ``None`` processes all available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.sources.scratch import scratch_scope
from orderloom.sources.warehouse import Warehouse


def get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location for the named stream's offsets and state."""
    return warehouse.path(f"progress/{name}")


def _build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_path(warehouse, name)
    )
    return (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )


def start_parquet_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to a Parquet directory. The sink's metadata log provides exactly-once semantics."""
    return (
        _build_stream_writer(stream_df, warehouse, name, trigger_interval)
        .partitionBy(*partition_by)
        .start(warehouse.path(name), "parquet")
    )


def start_foreach_batch_sink(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last batch.

    For an aggregation, each micro-batch contains the changed groups with their updated totals, so
    upserting them is idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream_df, warehouse, name, trigger_interval)
        .outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )
