"""Retention queries: reorder trends and the effect of late deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import customers, model, reorders
from orderloom.settings import DEFAULT_RULES
from orderloom.sources.tables import read_orders_and_aliases, read_table


def _read_parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.parsed_orders(read_table(spark, data_dir, "orders_raw"))


def _read_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.labelled_orders(read_table(spark, data_dir, "orders_raw"))


def reorder_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of orders followed by a reorder within 30 days."""
    return reorders.trend(_read_labelled_orders(spark, data_dir))


def reorder_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reorder rates of late and on-time orders."""
    return reorders.by_lateness(_read_labelled_orders(spark, data_dir))


def reorder_drop_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each month's drop in reorder rate is explained by more late deliveries."""
    return reorders.drop_breakdown(_read_labelled_orders(spark, data_dir))


def reorder_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the effect of lateness on reorders by restaurant, area and price band."""
    return reorders.by_factor(
        model.clean_orders(*read_orders_and_aliases(spark, data_dir))
    )


def late_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late and on-time reorder rates for lateness thresholds from 30 to 60 minutes."""
    return reorders.threshold_sweep(_read_labelled_orders(spark, data_dir))


def reorder_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly reorder rate for horizons of 7, 14, 30 and 60 days."""
    return customers.horizon_sweep(_read_parsed_orders(spark, data_dir))


def next_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number and the days until that customer's next order."""
    return customers.next_order_gaps(_read_parsed_orders(spark, data_dir))


def time_to_reorder_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative reorder rate for each of 60 days after late and on-time deliveries."""
    return customers.time_to_reorder(_read_parsed_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly customer cohorts, split by whether the first delivery was late."""
    return customers.cohort_retention(_read_parsed_orders(spark, data_dir))


def lapsed_after_late(
    spark: SparkSession, data_dir: str, quiet_since: date = DEFAULT_RULES.label_cutoff
) -> DataFrame:
    """Build a win-back list of lapsed customers whose last delivery was late, with their total spend."""
    aliases = read_table(spark, data_dir, "restaurant_aliases")
    return customers.lapsed_after_late(
        _read_parsed_orders(spark, data_dir), aliases, quiet_since
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 30-day count of active customers per area and day."""
    return customers.active_customers(_read_parsed_orders(spark, data_dir))
