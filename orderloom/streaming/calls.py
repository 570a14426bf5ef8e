"""Streaming token usage and cost tracking for the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, try_sum
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.replies import token_cost
from orderloom.plans.calls import parse_responses
from orderloom.settings import DEFAULT_PRICES, TokenPrices
from orderloom.sources.stored import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import sinks
from orderloom.streaming.dedup import deduplicate_stream

DAILY_TOKENS = "daily_tokens"


def _tokens_table(warehouse: Warehouse) -> StoredTable:
    schema = "call_date date, model_name string, calls bigint, tokens_in bigint, tokens_out bigint"
    return warehouse.table(DAILY_TOKENS, schema, key=["call_date", "model_name"])


def start_token_count(
    call_log: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates calls and upserts call and token counts per day and model."""
    table = _tokens_table(warehouse)
    usage = parse_responses(call_log).select(
        "call_id",
        col("ts").cast("date").alias("call_date"),
        "model_name",
        "tokens_in",
        "tokens_out",
    )
    totals = (
        deduplicate_stream(usage, "call_id")
        .groupBy("call_date", "model_name")
        .agg(
            count("*").alias("calls"),
            *(try_sum(name).alias(name) for name in ("tokens_in", "tokens_out")),
        )
    )
    return sinks.start_foreach_batch_sink(
        totals,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        DAILY_TOKENS,
        trigger_interval,
    )


def read_current_bill(
    warehouse: Warehouse, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return the token totals with their cost. Cost is computed on read, so prices can change without a replay."""
    cost = token_cost(
        col("tokens_in"), col("tokens_out"), prices.price_in, prices.price_out
    )
    return _tokens_table(warehouse).read().withColumn("cost_usd", cost)
