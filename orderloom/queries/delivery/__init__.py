"""Delivery times and lateness by area and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import delivery, model
from orderloom.sources.tables import read_table


def _read_parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.parsed_orders(read_table(spark, data_dir, "orders_raw"))


def lateness_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's mean delivery time and late delivery rate, worst first."""
    return delivery.lateness_by_area(_read_parsed_orders(spark, data_dir))


def most_late_areas(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the areas with the most late deliveries."""
    return delivery.most_late_areas(_read_parsed_orders(spark, data_dir), count)


def delivery_trend(
    spark: SparkSession, data_dir: str, area: str = "Oskerby"
) -> DataFrame:
    """Return the monthly mean delivery time for one area."""
    return delivery.area_trend(_read_parsed_orders(spark, data_dir), area)


def area_month_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and late delivery rate per area and month, with the month-over-month change."""
    return delivery.area_month_lateness(_read_parsed_orders(spark, data_dir))


def slowing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's increase in delivery time, in minutes per 30 days."""
    return delivery.slowing_areas(_read_parsed_orders(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times per area and month."""
    return delivery.delivery_percentiles(_read_parsed_orders(spark, data_dir))
