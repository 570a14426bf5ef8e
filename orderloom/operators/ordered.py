"""Ordered window functions that scale to groups of any size.

A standard window processes each group in one task. Here rows are range-partitioned by the group and
order columns, which splits a large group into consecutive slices. The window runs per slice, and a
boundary table supplies the values needed from neighbouring slices. Each boundary splits at most one
group, so the table has at most two rows per slice and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from orderloom.operators.joins import join_null_safe, get_shuffle_partitions
from orderloom.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running total of ``value_col`` per group, including the current row.

    ``order_cols`` sort ascending with nulls first and must have no ties within a group.
    """
    sliced_df = _range_partition(df, group_cols, order_cols)
    boundaries_df = (
        sliced_df.groupBy("_slice", *group_cols)
        .agg(F.sum(value_col).alias("_weight"))
        .select(
            "_slice",
            *group_cols,
            F.sum("_weight")
            .over(_preceding_slices_window(group_cols))
            .alias("_before"),
        )
        .filter(col("_before").isNotNull())
    )
    local_total = F.sum(value_col).over(
        _slice_window(group_cols, order_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = _join_slice_boundaries(
        _repartition_by_slice(sliced_df).withColumn(output_col, local_total),
        boundaries_df,
        group_cols,
    )
    return joined_df.select(
        *df.columns, (col(output_col) + coalesce("_before", lit(0))).alias(output_col)
    )


def with_row_number_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    row_number_col: str,
    lead_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group and the next row's ``value_col``.

    ``order_cols`` sort ascending with nulls first and must have no ties within a group.
    """
    sliced_df = _range_partition(df, group_cols, order_cols)
    first_value = F.min(struct(*order_cols, col(value_col).alias("_value")))["_value"]
    cross_slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    boundaries_df = (
        sliced_df.groupBy("_slice", *group_cols)
        .agg(count("*").alias("_rows"), first_value.alias("_opening"))
        .select(
            "_slice",
            *group_cols,
            F.sum("_rows").over(_preceding_slices_window(group_cols)).alias("_before"),
            lead("_opening").over(cross_slice_window).alias("_after"),
        )
        .filter(col("_before").isNotNull() | col("_after").isNotNull())
    )
    window = _slice_window(group_cols, order_cols)
    # Wrap the value in a struct to distinguish the end of a slice from a next row with a null value.
    local_cols = {
        "_place": row_number().over(window),
        "_next": lead(struct(value_col)).over(window),
    }
    return _join_slice_boundaries(
        _repartition_by_slice(sliced_df).withColumns(local_cols),
        boundaries_df,
        group_cols,
    ).select(
        *df.columns,
        (col("_place") + coalesce("_before", lit(0))).alias(row_number_col),
        when(col("_next").isNull(), col("_after"))
        .otherwise(col("_next")[value_col])
        .alias(lead_col),
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same slices.
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.repartitionById(get_shuffle_partitions(sliced_df), "_slice")


def _slice_window(group_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_boundaries(
    sliced_df: DataFrame, boundaries_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return join_null_safe(
        sliced_df, broadcast(boundaries_df), ["_slice", *group_cols], "left"
    )
