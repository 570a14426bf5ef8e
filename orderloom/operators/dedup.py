"""Deduplicate rows by key, and replicate rows by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

KEY_HASH = "key_hash"
COPIES_PER_CHUNK = 10_000


def key_hash(*keys: str) -> Column:
    """Return a 24-bit hash of the key columns.

    That is enough to distinguish rows within a task; more bits would only add incompressible shuffle data.
    """
    return shiftrightunsigned(xxhash64(*keys), 40)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, with the key's hash added as ``KEY_HASH``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most
    one row per key, regardless of skew.

    The result is partitioned and sorted by ``KEY_HASH`` and the key, so a join on both needs no
    further shuffle. The hash comes first because Spark sorts on an eight-byte prefix where it can, and
    ids like ``ORD-0000001234`` barely differ in that prefix.
    """
    row_number = F.row_number().over(
        Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by)
    )
    hashed = df.withColumn(KEY_HASH, key_hash(*keys))
    return (
        hashed.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def nulls_last_key(columns: Sequence[Column]) -> Column:
    """Build a struct sort key equivalent to ordering by each column ascending, nulls last."""
    fields = [field for col in columns for field in (col.isNull(), col)]
    return struct(*(field.alias(f"part_{index}") for index, field in enumerate(fields)))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    To avoid skew, large counts are split into chunks that are repartitioned before being exploded.
    """
    count = F.col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(chunk)))
    )
    chunk_size = least(count - F.col("_done"), lit(chunk))
    exploded = chunks.repartition(*chunks.columns).withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return exploded.drop(count_col, "_done", "_copy")
