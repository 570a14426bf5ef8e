"""Data quality tests for the clean model, and audits of the raw rows dropped from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.dedup import repeat_rows
from orderloom.operators.joins import join_dimension
from orderloom.plans import model
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import RAW_TEXT_COLUMNS


def data_tests(orders: DataFrame, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """Return the four test results in one row. Zero means pass; the area test is negative if areas are missing."""
    return orders.agg(
        count_if(col("order_id").isNull()).alias("test_missing_ids"),
        (count("*") - count_distinct("order_id")).alias("test_duplicate_ids"),
        count_if(col("order_date").isNull()).alias("test_unparsed_dates"),
        (count_distinct("area") - rules.expected_areas).alias("test_unexpected_areas"),
    )


def failing_orders(orders: DataFrame, served_areas: DataFrame) -> DataFrame:
    """Return one row per parsed order and failed check, with the offending raw value."""
    served = served_areas.select("area", lit(True).alias("served"))
    # Orders share a trimmed id only when their raw ids differ in padding, so window partitions stay small.
    id_count = count("*").over(Window.partitionBy(xxhash64("order_id"), "order_id"))

    def build_finding(check_name: str, failed: Column, raw_column: str) -> Column:
        return when(
            failed,
            struct(
                lit(check_name).alias("failed_check"),
                col(raw_column).alias("raw_value"),
            ),
        )

    is_unknown_area = col("area").isNotNull() & col("served").isNull()
    checked = join_dimension(orders, served, ["area"]).select(
        "source_id",
        "order_id",
        build_finding(
            "unparsed_date", col("order_date").isNull(), "cells.order_date"
        ).alias("date_finding"),
        build_finding("unknown_area", is_unknown_area, "cells.area").alias(
            "area_finding"
        ),
    )
    findings = array(
        build_finding("duplicate_id", id_count > 1, "source_id"),
        "date_finding",
        "area_finding",
    )
    exploded = checked.withColumn("findings", findings).select(
        "source_id", inline("findings")
    )
    return exploded.filter(col("failed_check").isNotNull())


def find_duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Return rows with a duplicate order id, plus any false positives from hash collisions.

    Duplicates are a small fraction of a feed. Prefiltering on the id hash avoids the more expensive
    column-by-column comparison for all other rows.
    """
    hashed = raw.filter(col("order_id").isNotNull()).withColumn(
        "id_hash", xxhash64("order_id")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter(col("count") > 1), "repeats"
    )
    return join_dimension(
        hashed,
        duplicate_hashes.select("id_hash"),
        ["id_hash"],
        "left_semi",
        key_counts=duplicate_hashes,
    ).drop("id_hash")


def find_dropped_duplicates(raw: DataFrame) -> DataFrame:
    """Return the distinct valid rows removed by deduplication, with the ``reason`` and number of ``copies``.

    Each retained row subtracts one from the count of identical raw rows. Using an aggregation instead
    of a join on order id avoids skew when a single order was loaded millions of times.
    """
    versions = (
        find_duplicate_candidates(raw.filter(model.has_required_fields()))
        .groupBy(*RAW_TEXT_COLUMNS)
        .count()
    )
    retained = model.deduplicate_raw_orders(versions).select(
        *RAW_TEXT_COLUMNS, lit(-1).alias("count")
    )
    reason = when(F.min("count") < 0, "exact_copy").otherwise("conflicting_copy")
    dropped_counts = (
        versions.unionByName(retained)
        .groupBy(*RAW_TEXT_COLUMNS)
        .agg(reason.alias("reason"), F.sum("count").alias("copies"))
    )
    return dropped_counts.filter(col("copies") > 0)


def find_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row dropped from the clean model, with the ``reason``."""
    reason = when(col("order_id").isNull(), "missing_id").otherwise(
        "missing_restaurant"
    )
    invalid_rows = raw.filter(~model.has_required_fields()).select(
        *RAW_TEXT_COLUMNS, reason.alias("reason")
    )
    return invalid_rows.unionByName(repeat_rows(find_dropped_duplicates(raw), "copies"))


def audit_duplicates(raw: DataFrame) -> DataFrame:
    """Return the order ids loaded more than once, with the columns in which their duplicates differ."""

    def name_if_conflicting(column_name: str) -> Column:
        partly_null = count(column_name).between(1, count("*") - 1)
        return when(
            partly_null | (F.min(column_name) != F.max(column_name)), column_name
        )

    versions = (
        find_duplicate_candidates(raw)
        .groupBy(*RAW_TEXT_COLUMNS)
        .agg(
            count("*").alias("loads"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    orders = versions.groupBy(col("order_id").alias("source_id")).agg(
        F.sum("loads").alias("loads"),
        count("*").alias("versions"),
        concat_ws(",", *map(name_if_conflicting, model.TIEBREAK_COLUMNS)).alias(
            "differing_columns"
        ),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
    return orders.filter(col("loads") > 1)
