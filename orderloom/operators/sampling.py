"""Exact-size sampling that depends only on the data and a seed, not on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    log1p,
    sequence,
    shiftright,
    struct,
)

from orderloom.functions.draws import random_bits, uniform
from orderloom.sources.scratch import materialize

# Maximum number of rows ranked in a single task.
MAX_SAMPLE_ROWS = 10_000

_DIGIT_BITS = 12
# Upper bound on an exponential draw generated from 64 random bits.
_MAX_RANDOM_DRAW = 45


def sample_rows(
    df: DataFrame, size: int, seed: int, heavy_share: float = 1e-4
) -> DataFrame:
    """Return a small uniform sample without replacement, treating duplicates as separate rows.

    Each row gets an exponentially distributed score, and the lowest scores are selected. Duplicates
    hash identically, so they are counted and their lowest scores are generated as order statistics:
    among ``c`` scores, the k-th lowest exceeds the previous one by an exponential draw divided by
    ``c - k + 1`` (Renyi representation).

    A frequent-items sketch finds the heavy hitters. Any other row needs a very low first draw to be
    selected, so nearly all are filtered out before aggregation. The threshold is raised until no
    excluded row could have been selected, so the filter does not affect the sample.
    """
    if not 0 < size <= MAX_SAMPLE_ROWS:
        raise ValueError(
            f"size must be from 1 to {MAX_SAMPLE_ROWS}; use flag_one_in for large samples"
        )
    # The hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (col(name), col(name).isNull())
    ]
    hashed_df = df.withColumn("_print", random_bits(seed, "row", *hash_inputs))

    def draw_exponential(copy_index: Column) -> Column:
        return -log1p(-uniform(seed, "ticket", "_print", copy_index))

    frequent_hashes = ", ".join(
        map(str, hashed_df.freqItems(["_print"], heavy_share).first()[0])
    )
    is_frequent = F.expr(
        f"_print IN ({frequent_hashes})" if frequent_hashes else "false"
    )
    total_rows = max(1, df.count())
    max_copies = max(1.0, total_rows * heavy_share)
    threshold = 3 * size * max_copies / total_rows
    copy_index = col("_copy")
    count = col("_count")
    last_copy_index = least(count, lit(size)).cast("int") - 1
    score = F.sum(draw_exponential(copy_index) / (count - copy_index)).over(
        Window.partitionBy("_print").orderBy("_copy")
    )
    while True:
        grouped = hashed_df.filter(
            is_frequent | (draw_exponential(lit(0)) <= threshold)
        ).groupBy(*hashed_df.columns)
        # A row can only be sampled if its lowest score is, so only these candidates need further scores.
        candidates_df = (
            grouped.agg(F.count("*").alias("_count"))
            .orderBy(draw_exponential(lit(0)) / count, "_print")
            .limit(size)
        )
        copies_df = candidates_df.withColumn(
            "_copy", explode(sequence(lit(0), last_copy_index))
        )
        sample_df = materialize(
            copies_df.withColumn("_ticket", score)
            .orderBy("_ticket", "_print")
            .limit(size),
            "sample",
        )
        if (
            threshold > _MAX_RANDOM_DRAW
            or sample_df.filter(col("_ticket") <= threshold / max_copies).count()
            == size
        ):
            return sample_df.select(*df.columns)
        threshold *= 32


def flag_one_in(
    df: DataFrame, key_cols: Sequence[str], one_in: int, seed: int, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for exactly ``count // one_in`` random rows. ``key_cols`` must form a unique key.

    Rows with the lowest random values are flagged. The cutoff is found by radix selection over
    histograms of at most 4,096 buckets, which avoids sorting or shuffling the table.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    random_value = random_bits(seed, flag_col, *key_cols)
    sort_key = struct(random_value.alias("_draw"), *key_cols)
    candidates_df, target_rank = df, None
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bucket = shiftright(random_value, shift)
        histogram = sorted(candidates_df.groupBy(bucket).count().collect())
        if target_rank is None:
            target_rank = sum(count for _, count in histogram) // one_in
        if target_rank == 0:
            return df.withColumn(flag_col, lit(False))
        cutoff_bucket, bucket_size, target_rank = _find_bucket(histogram, target_rank)
        candidates_df = df.filter(bucket == cutoff_bucket)
        if bucket_size <= MAX_SAMPLE_ROWS:
            break
    cutoff_df = (
        candidates_df.select(sort_key.alias("ticket"))
        .orderBy("ticket")
        .limit(target_rank)
        .agg(F.max("ticket"))
    )
    return df.withColumn(flag_col, sort_key <= cutoff_df.scalar())


def _find_bucket(
    histogram: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the bucket containing the 1-based ``rank``, its size, and the rank within that bucket."""
    for bucket, count in histogram:
        if rank <= count:
            return bucket, count, rank
        rank -= count
    raise ValueError("the rows changed while they were being sampled")
