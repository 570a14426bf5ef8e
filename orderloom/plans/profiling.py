"""Data profiling for the raw feed: defect counts, column statistics and how each distinct value is parsed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.measures import threshold_flag
from orderloom.functions.parsing import (
    RUPEE_SIGN,
    date_form,
    month_key,
    parse_date,
    parse_money,
    parse_quantity,
)
from orderloom.functions.sketches import distinct_sketch
from orderloom.functions.text import standard_area
from orderloom.operators.edit_distance import find_one_edit_pairs
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import RAW_TEXT_COLUMNS

MERGE_GROUPS = 512


def count_rows(raw: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``rows_loaded``."""
    return raw.agg(count("*").alias("rows_loaded"))


def profile_defects(raw: DataFrame) -> DataFrame:
    """Return a single row of exact defect counts over the raw values."""
    return raw.agg(
        count_if(col("order_id").isNull()).alias("missing_order_ids"),
        (count("*") - count_distinct("order_id")).alias("duplicate_or_missing_ids"),
        count_if(col("amount").isNull()).alias("missing_amounts"),
        count_if(col("amount").startswith(RUPEE_SIGN)).alias("amounts_with_rupee_sign"),
        count_if(col("order_date").contains("/")).alias("dates_dd_mm_yyyy"),
        count_if(col("order_date").rlike("^[A-Za-z]")).alias("dates_like_jan_01"),
        count_distinct("area").alias("area_spellings_for_8_areas"),
    )


def profile_load_days(raw: DataFrame) -> DataFrame:
    """Count defects and late-arriving rows per load date, for batch or streaming input.

    A row is late if it is loaded more than one day after its order date.
    """
    load_date = col("loaded_at").cast("date")
    lag = col("lag_days")
    with_lag = raw.withColumns(
        {
            "load_date": load_date,
            "lag_days": datediff(load_date, parse_date("order_date")),
        }
    )

    def count_parse_failures(column_name: str, parsed: Column) -> Column:
        return count_if(col(column_name).isNotNull() & parsed.isNull())

    return with_lag.groupBy("load_date").agg(
        count("*").alias("loads"),
        count_if(col("order_id").isNull()).alias("missing_order_ids"),
        count_if(col("amount").isNull()).alias("missing_amounts"),
        count_if(lag.isNull()).alias("unparsed_dates"),
        count_parse_failures("amount", parse_money("amount")).alias("unparsed_amounts"),
        count_parse_failures("delivery_time", parse_quantity("delivery_time")).alias(
            "unparsed_times"
        ),
        count_if(lag > 1).alias("late_loads"),
        F.max(lag).alias("max_lag_days"),
    )


def _count_raw_values(raw: DataFrame, column_name: str) -> DataFrame:
    return raw.groupBy(col(column_name).alias("raw_text")).agg(
        count("*").alias("loads")
    )


def profile_dates(raw: DataFrame) -> DataFrame:
    """Return each distinct raw date with its row count, parsed date, format and month."""
    parsed = _count_raw_values(raw, "order_date").withColumn(
        "order_date", parse_date("raw_text")
    )
    return parsed.withColumns(
        {"date_form": date_form("raw_text"), "order_month": month_key("order_date")}
    )


def profile_amounts(raw: DataFrame) -> DataFrame:
    """Return each distinct raw amount with its row count and parsed value in rupees."""
    return _count_raw_values(raw, "amount").withColumn(
        "amount_inr", parse_money("raw_text")
    )


def profile_delivery_times(
    raw: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct raw delivery time with its row count, parsed minutes and late flag."""
    parsed = _count_raw_values(raw, "delivery_time").withColumn(
        "delivery_minutes", parse_quantity("raw_text")
    )
    return parsed.withColumn(
        "is_late", threshold_flag(col("delivery_minutes"), rules.late_over_minutes)
    )


def profile_areas(raw: DataFrame, served_areas: DataFrame) -> DataFrame:
    """Return each distinct raw area with its normalized form, that form's spelling count and a served flag."""
    normalized = _count_raw_values(raw, "area").withColumn(
        "area", standard_area("raw_text")
    )
    served = served_areas.select("area", lit(True).alias("served"))
    return normalized.join(served, "area", "left").select(
        "raw_text",
        "loads",
        "area",
        count("*").over(Window.partitionBy("area")).alias("spellings"),
        col("served").isNotNull().alias("is_served"),
    )


def suggest_area_corrections(raw: DataFrame, served_areas: DataFrame) -> DataFrame:
    """Return each unserved area with its row count and the served area at edit distance one.

    ``suggested_area`` is null unless there is exactly one such area.
    """
    served = served_areas.select("area")
    by_area = _count_raw_values(raw, "area").groupBy(
        standard_area("raw_text").alias("area")
    )
    unserved = by_area.agg(F.sum("loads").alias("loads")).join(
        served, "area", "left_anti"
    )
    unserved = materialize(unserved, "areas").filter(col("area").isNotNull())
    pairs = find_one_edit_pairs(unserved.select("area").union(served).toDF("text"))
    candidates = (
        pairs.union(pairs.select("b", "a"))
        .toDF("area", "near")
        .join(served.toDF("near"), "near", "left_semi")
    )
    suggestions = candidates.groupBy("area").agg(
        when(count("*") == 1, F.min("near")).alias("suggested_area")
    )
    return unserved.join(suggestions, "area", "left")


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS
) -> DataFrame:
    """Return each text column's null count, space-padded count, maximum length and approximate distinct count.

    Runs in a single scan, with each task shuffling a few sketches instead of its values.
    """

    def partial_stats(name: str) -> Column:
        column = col(name)
        return struct(
            count_if(column.isNull()).alias("nulls"),
            count_if(column.startswith(" ") | column.endswith(" ")).alias("padded"),
            F.max(length(column)).alias("longest"),
            distinct_sketch(column).alias("values"),
        ).alias(name)

    def merge_stats(name: str) -> Column:
        stats = col(name)
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(stats["nulls"])).alias("null_cells"),
            zeroifnull(F.sum(stats["padded"])).alias("padded_cells"),
            F.max(stats["longest"]).alias("max_length"),
            hll_sketch_estimate(hll_union_agg(stats["values"])).alias(
                "approx_distinct"
            ),
        )

    partials = _group_for_sketch_merge(raw).agg(*map(partial_stats, columns))
    return partials.agg(array(*map(merge_stats, columns)).alias("profiles")).select(
        inline("profiles")
    )


def frequent_values(
    raw: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return all values that occur in at least a ``min_support`` fraction of rows, and none below half of that.

    A single scan builds a frequent-items sketch per column. Its error bound is deterministic: with
    ``20 / min_support`` counters the error stays under ``min_support / 4``, so the cutoff is ``0.75 * min_support``.
    """
    k = lit(math.ceil(2 / min_support) + 1)
    max_items_tracked = lit(math.ceil(20 / min_support))
    sketches = (
        call_function("approx_top_k_accumulate", col(name), max_items_tracked).alias(
            name
        )
        for name in columns
    )
    partials = _group_for_sketch_merge(raw).agg(count("*").alias("all_rows"), *sketches)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", merged, k)
    value_counts = (
        partials.unpivot("all_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("all_rows").alias("all_rows"), top_k.alias("top"))
        .select("all_rows", "column_name", inline("top"))
    )
    frequent = value_counts.filter(
        col("item").isNotNull() & (col("count") >= 0.75 * min_support * col("all_rows"))
    )
    return frequent.select(
        "column_name",
        col("item").alias("raw_value"),
        col("count").alias("approx_loads"),
    )


def _group_for_sketch_merge(raw: DataFrame) -> GroupedData:
    """Bucket rows by partition id so the final task merges at most ``MERGE_GROUPS`` sketches, not one per partition."""
    return raw.withColumn(
        "merge_group", pmod(spark_partition_id(), MERGE_GROUPS)
    ).groupBy("merge_group")
