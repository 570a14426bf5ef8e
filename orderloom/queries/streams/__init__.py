"""Streaming jobs that process all available input and return their output table.

Rerunning a job with the same ``warehouse_dir`` reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.tables import read_table, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import calls, feed, orders, restaurants


def _stream_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "orders_raw")


def stream_dedup_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream by order id."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    feed.start_dedup(_stream_raw_orders(spark, data_dir), warehouse).awaitTermination()
    return feed.read_unique_loads(warehouse)


def stream_feed_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the feed's data quality issues and late-arriving rows per load date."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    feed.start_profile(
        _stream_raw_orders(spark, data_dir), warehouse
    ).awaitTermination()
    return feed.profile_table(warehouse).read()


def stream_restaurant_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add each raw restaurant name to the master table when it first appears."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    aliases = read_table(spark, data_dir, "restaurant_aliases")
    restaurants.start_master_stream(
        _stream_raw_orders(spark, data_dir), aliases, warehouse
    ).awaitTermination()
    return restaurants.get_master_table(warehouse).read()


def stream_golden_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain running revenue totals per golden name."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    restaurants.start_revenue_stream(
        _stream_raw_orders(spark, data_dir), warehouse
    ).awaitTermination()
    return restaurants.get_current_revenue(
        warehouse, read_table(spark, data_dir, "restaurant_aliases")
    )


def stream_area_lateness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each area's late delivery rate over a 7-day sliding window. Late-arriving rows update past windows."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    orders.start_area_lateness(
        _stream_raw_orders(spark, data_dir), warehouse
    ).awaitTermination()
    return orders.read_current_area_lateness(warehouse)


def stream_reorder_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each order's reorder label, updating it for new and late-arriving orders."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    orders.start_reorder_labels(
        _stream_raw_orders(spark, data_dir), warehouse
    ).awaitTermination()
    return orders.read_current_labels(warehouse)


def stream_token_spend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track the assistant's token usage and cost per day and model."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    calls.start_token_count(
        stream_table(spark, data_dir, "model_calls"), warehouse
    ).awaitTermination()
    return calls.read_current_bill(warehouse)
