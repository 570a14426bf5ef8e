"""Many-to-one joins that handle large dimension tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from orderloom.sources.scratch import materialize

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT_BUCKET = 20_000

# Limits the broadcast list of salted keys to a few megabytes. Any key beyond the limit holds
# less than 1/100,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def sort_and_flag_matches(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Sort ``df`` by ``key_cols`` and add ``flag_col``, true where the key exists in ``lookup_df``.

    Keys must be unique on each side, and matching is null-safe. This avoids the second shuffle
    that a join followed by a sort would need.
    """
    union_df = df.unionByName(
        lookup_df.select(*key_cols, lit(True).alias("_mark")), allowMissingColumns=True
    )
    has_match = count("_mark").over(Window.partitionBy(*key_cols)) > 0
    return (
        union_df.repartitionByRange(*key_cols)
        .withColumn(flag_col, has_match)
        .filter(col("_mark").isNull())
        .drop("_mark")
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    store_dimension: bool = False,
) -> DataFrame:
    """Join facts to a dimension with a null-safe many-to-one join, salting only the skewed keys.

    Each skewed key gets salt buckets in proportion to its row count, and its dimension row is
    replicated to each bucket. A fact's salt is derived from its partition ID, which spreads even
    duplicate rows and is stable across task retries. Spark decides whether to broadcast the dimension.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        key_counts: Join keys with an approximate ``count`` of fact rows. Pass this when it is
            cheaper to obtain than aggregating ``fact_df``.
        rows_per_lane: Target number of fact rows per salt bucket.
        store_dimension: Eagerly materialize the dimension to scratch storage. Otherwise Spark may
            only discover that it is small after shuffling the facts.
    """
    if key_counts is None:
        key_counts = fact_df.groupBy(*on).count()
    skewed_keys_df = broadcast(_find_skewed_keys(key_counts, on, rows_per_lane))
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(skewed_keys_df, xxhash64(*on) == col("_busy_hash"), "left")
        return joined_df.withColumn("_lane", salt).drop("_busy_hash", "_lanes")

    salted_fact_df = add_salt(fact_df, spark_partition_id() % num_buckets)
    salted_dimension_df = add_salt(
        dimension_df, explode(sequence(lit(0), num_buckets - 1))
    )
    if store_dimension:
        salted_dimension_df = materialize(
            salted_dimension_df.sortWithinPartitions(*on), "dimension"
        )
    return join_null_safe(
        salted_fact_df, salted_dimension_df, [*on, "_lane"], how
    ).drop("_lane")


def _find_skewed_keys(
    key_counts: DataFrame, key_cols: Sequence[str], rows_per_lane: int
) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket."""
    num_buckets = least(
        ceil(F.max("count") / rows_per_lane),
        lit(4 * get_shuffle_partitions(key_counts)),
    )
    skewed_keys_df = key_counts.filter(col("count") > rows_per_lane)
    hashed_df = skewed_keys_df.select(xxhash64(*key_cols).alias("_busy_hash"), "count")
    top_keys_df = hashed_df.orderBy(desc("count"), "_busy_hash").limit(MAX_SALTED_KEYS)
    return top_keys_df.groupBy("_busy_hash").agg(
        num_buckets.cast("int").alias("_lanes")
    )
