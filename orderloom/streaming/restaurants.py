"""Streaming jobs for restaurant master data and revenue.

Both streams aggregate by exact spelling before applying any rules. State is one row per spelling,
so large chains do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans import mastering, revenue
from orderloom.sources.stored import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import sinks

LIVE_MASTER_TABLE = "live_master"
SPELLING_REVENUE_TABLE = "spelling_revenue"


def get_master_table(warehouse: Warehouse) -> StoredTable:
    """Return the master table maintained by ``start_master_stream``."""
    schema = "source_name string, golden_name string, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
    return warehouse.table(LIVE_MASTER_TABLE, schema, key=["source_name"])


def start_master_stream(
    loads_df: DataFrame,
    aliases_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each spelling with its golden name and first and last load timestamps."""
    table = get_master_table(warehouse)
    spellings_df = loads_df.groupBy(col("restaurant_name").alias("source_name")).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(mastering.resolve_spellings(batch_df, aliases_df))

    return sinks.start_foreach_batch_sink(
        spellings_df, upsert_batch, warehouse, LIVE_MASTER_TABLE, trigger_interval
    )


def _get_revenue_totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        SPELLING_REVENUE_TABLE,
        "source_name string, orders bigint, paise double",
        key=["source_name"],
    )


def start_revenue_stream(
    loads_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains unrounded totals for each spelling."""
    table = _get_revenue_totals_table(warehouse)
    totals_df = revenue.spelling_totals(loads_df)
    return sinks.start_foreach_batch_sink(
        totals_df,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        SPELLING_REVENUE_TABLE,
        trigger_interval,
    )


def get_current_revenue(warehouse: Warehouse, aliases_df: DataFrame) -> DataFrame:
    """Return revenue per golden name as of the latest micro-batch. New alias rules apply without a replay."""
    return revenue.roll_up_spellings(
        _get_revenue_totals_table(warehouse).read(), aliases_df
    )
