"""Jobs that profile the raw feed: volume, data quality and parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.sampling import sample_rows
from orderloom.plans import landing, profiling
from orderloom.sources import csv_feed
from orderloom.sources.tables import RAW_TEXT_COLUMNS, read_table
from orderloom.sources.warehouse import Warehouse


def count_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return profiling.count_rows(read_table(spark, data_dir, "orders_raw"))


def sample_raw_orders(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 7
) -> DataFrame:
    """Return a reproducible random sample of raw rows for inspection."""
    return sample_rows(
        read_table(spark, data_dir, "orders_raw").select(*RAW_TEXT_COLUMNS), size, seed
    )


def profile_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of known defects in ids, amounts, date formats and area spellings."""
    return profiling.profile_defects(read_table(spark, data_dir, "orders_raw"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, padding, length and approximate distinct count in a single scan."""
    return profiling.profile_columns(read_table(spark, data_dir, "orders_raw"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order ids, customer ids and restaurant names that each appear in about 1% of rows or more."""
    raw = read_table(spark, data_dir, "orders_raw")
    return profiling.frequent_values(
        raw, ["order_id", "customer_id", "restaurant_name"]
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date, or null if it cannot be parsed."""
    return profiling.profile_dates(read_table(spark, data_dir, "orders_raw"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount string with its parsed value in rupees."""
    return profiling.profile_amounts(read_table(spark, data_dir, "orders_raw"))


def parse_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw delivery time string with its parsed minutes and a late flag."""
    return profiling.profile_delivery_times(read_table(spark, data_dir, "orders_raw"))


def normalize_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw area spelling with its normalized form and whether that area is served."""
    served_areas = read_table(spark, data_dir, "delivery_areas")
    return profiling.profile_areas(
        read_table(spark, data_dir, "orders_raw"), served_areas
    )


def suggest_area_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely served area for each unknown area that fails the area test."""
    served_areas = read_table(spark, data_dir, "delivery_areas")
    return profiling.suggest_area_corrections(
        read_table(spark, data_dir, "orders_raw"), served_areas
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file starts with a header and how many of its lines can be loaded."""
    return landing.audit_files(read_table(spark, data_dir, "order_feed_lines"))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV lines with their rejection reasons, for reporting back to the source channel."""
    return landing.explain_rejections(read_table(spark, data_dir, "order_feed_lines"))


def export_raw_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the raw table and read it back."""
    export_dir = Warehouse.open(spark, warehouse_dir).folder("raw_export")
    return csv_feed.read_feed(
        spark,
        csv_feed.write_feed(read_table(spark, data_dir, "orders_raw"), export_dir),
    )
