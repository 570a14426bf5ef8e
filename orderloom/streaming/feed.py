"""Streaming ingestion: landing files, deduplicating loads and monitoring data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans import landing, model, profiling
from orderloom.plans.landing import LandedFeed
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import (
    RAW_TEXT_COLUMNS,
    RAW_TEXT_SCHEMA,
    create_file_stream_reader,
)
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import sinks
from orderloom.streaming.dedup import deduplicate_stream

LANDED = "orders_landed"
UNIQUE_LOADS = "unique_loads"
FEED_PROFILE = "feed_profile"


def start_landing(
    feed_dir: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests each new CSV file under ``feed_dir`` once and quarantines rejected lines."""
    lines = landing.read_lines(create_file_stream_reader(warehouse.spark), feed_dir)
    return sinks.start_parquet_sink(
        landing.parse_lines(lines),
        warehouse,
        LANDED,
        trigger_interval,
        partition_by=["line_kind"],
    )


def read_landed_feed(warehouse: Warehouse) -> LandedFeed:
    """Read the valid and rejected lines committed by ``start_landing``."""
    return LandedFeed(
        warehouse.spark.read.schema(landing.LANDED_SCHEMA).parquet(
            warehouse.path(LANDED)
        )
    )


def stream_landed_rows(warehouse: Warehouse) -> DataFrame:
    """Read the raw rows committed by ``start_landing`` as a stream for downstream jobs."""
    lines = (
        create_file_stream_reader(warehouse.spark)
        .schema(landing.LANDED_SCHEMA)
        .parquet(warehouse.path(LANDED))
    )
    return LandedFeed(lines).loads()


def start_dedup(
    raw_orders: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends the first valid row for each order id to a table."""
    valid_orders = raw_orders.filter(model.has_required_fields()).select(
        *RAW_TEXT_COLUMNS
    )
    return sinks.start_parquet_sink(
        deduplicate_stream(valid_orders, "order_id"),
        warehouse,
        UNIQUE_LOADS,
        trigger_interval,
    )


def read_unique_loads(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated rows written by ``start_dedup``."""
    return warehouse.spark.read.schema(RAW_TEXT_SCHEMA).parquet(
        warehouse.path(UNIQUE_LOADS)
    )


def profile_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of data quality metrics per load date maintained by ``start_profile``."""
    return warehouse.table(FEED_PROFILE, key=["load_date"])


def start_profile(
    raw_orders: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts data quality metrics per load date. The state holds one row per day."""
    table = profile_table(warehouse)
    daily_metrics = profiling.profile_load_days(raw_orders)
    return sinks.start_foreach_batch_sink(
        daily_metrics,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        FEED_PROFILE,
        trigger_interval,
    )
