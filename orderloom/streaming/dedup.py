"""Streaming deduplication by key."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    There is no watermark, so the state store retains every key; use the RocksDB state store.

    Streaming deduplication has no map-side step, so all duplicates of a key would be shuffled to one task.
    To limit skew, each task first deduplicates locally, without a shuffle or state store. It tracks the
    keys repeated in its previous Arrow batch, so a hot key is emitted only once.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = None
        for batch in batches:
            keys, counts = pc.value_counts(batch.column(key)).flatten()
            keys_to_emit = (
                keys
                if hot_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, hot_keys)))
            )
            hot_keys = keys.filter(pc.greater(counts, 1))
            yield batch.take(pc.index_in(keys_to_emit, value_set=batch.column(key)))

    return stream.mapInArrow(deduplicate_partition, stream.schema).dropDuplicates([key])
