"""Streaming jobs on the clean model, where a late-arriving duplicate can replace a counted order.

Streaming aggregations cannot retract rows. Instead, these jobs store the winning load of each order
in a table partitioned by week and use it to compute each micro-batch's additions and retractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.measures import percent
from orderloom.operators.joins import join_null_safe
from orderloom.plans import incremental, model, weekly
from orderloom.plans.weekly import WeeklyOrders
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.stored import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import sinks

REORDER_LABELS = "reorder_labels"
AREA_WINDOWS = "area_windows"
WINDOW_DAYS = 7

_DELIVERY = ("area", "order_date", "delivery_minutes", "is_late")
_WINDOW_KEY = ("area", "window_start")
_WINDOW_SUMS = ("orders", "late_orders", "timed_orders", "minutes")


def _labels_table(warehouse: Warehouse) -> WeeklyOrders:
    return incremental.incremental_model_table(warehouse, REORDER_LABELS)


def start_reorder_labels(
    loads_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    rules: ModelRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a stream that upserts new orders with their reorder labels and relabels affected earlier orders."""
    table = _labels_table(warehouse)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        incremental.merge_loads(table, batch_df, None, rules)

    return sinks.start_foreach_batch_sink(
        loads_df, merge_batch, warehouse, REORDER_LABELS, trigger_interval
    )


def read_current_labels(warehouse: Warehouse) -> DataFrame:
    """Return each order's reorder label as of the latest micro-batch."""
    return (
        _labels_table(warehouse)
        .read()
        .select("source_id", "customer_id", "order_date", model.LABEL)
    )


def _deliveries_table(warehouse: Warehouse) -> WeeklyOrders:
    schema = "area string, order_date date, delivery_minutes int, is_late int"
    return WeeklyOrders.at(warehouse, "counted_deliveries", schema)


def _windows_table(warehouse: Warehouse) -> StoredTable:
    sum_fields = ", ".join(f"{name} bigint" for name in _WINDOW_SUMS)
    return warehouse.table(
        AREA_WINDOWS,
        f"area string, window_start date, {sum_fields}, batch bigint",
        key=_WINDOW_KEY,
    )


def start_area_lateness(
    loads_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    rules: ModelRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a stream that maintains per-area totals over sliding windows of ``WINDOW_DAYS`` days.

    Each micro-batch writes the windows first, tagged with its batch ID, and then the winning loads.
    Replays are idempotent: after a failure between the two writes, the batch ID prevents the deltas
    from being applied twice; after both writes, none of the replayed loads supersedes a stored one.
    """
    deliveries = _deliveries_table(warehouse)
    windows = _windows_table(warehouse)

    def update_window_totals(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = model.parsed_orders(batch_df, rules).select(
            "source_id", *_DELIVERY, "cells"
        )
        if not deliveries.table.exists():
            deliveries.create(
                candidates_df.limit(0), {"late_over_minutes": rules.late_over_minutes}
            )
        if deliveries.table.notes()["late_over_minutes"] != rules.late_over_minutes:
            raise ValueError(
                "the stored windows count lateness by another limit; start in a new warehouse"
            )
        winners_df = deliveries.winners(candidates_df, batch_df)
        windows.upsert(
            _apply_window_deltas(_compute_window_deltas(winners_df), windows, batch_id)
        )
        if changed_weeks := weekly.count_changes_by_week(winners_df):
            deliveries.rewrite(
                deliveries.by_week(deliveries.with_winners(winners_df, changed_weeks)),
                changed_weeks,
                winners_df,
            )

    return sinks.start_foreach_batch_sink(
        loads_df, update_window_totals, warehouse, AREA_WINDOWS, trigger_interval
    )


def _compute_window_deltas(winners_df: DataFrame) -> DataFrame:
    """Compute the net change per window by adding winning loads and retracting the orders they replace."""
    replaced_df = winners_df.filter(col("replaced").isNotNull()).select("replaced.*")
    changelog_df = winners_df.select(*_DELIVERY, lit(1).alias("sign")).union(
        replaced_df.select(*_DELIVERY, lit(-1))
    )
    sign = col("sign").cast("bigint")
    minutes = col("delivery_minutes")
    measures = (
        lit(1),
        col("is_late"),
        minutes.isNotNull().cast("int"),
        zeroifnull(minutes),
    )
    daily_deltas_df = (
        changelog_df.filter(col("order_date").isNotNull())
        .groupBy("area", "order_date")
        .agg(
            *(
                F.sum(sign * measure).alias(name)
                for name, measure in zip(_WINDOW_SUMS, measures)
            )
        )
    )
    window_starts = sequence(date_sub("order_date", WINDOW_DAYS - 1), "order_date")
    exploded_df = daily_deltas_df.withColumn("window_start", explode(window_starts))
    return exploded_df.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _WINDOW_SUMS)
    )


def _apply_window_deltas(
    deltas_df: DataFrame, windows: StoredTable, batch_id: int
) -> DataFrame:
    """Return updated totals for the changed windows, skipping those that already include this batch."""
    totals_df = deltas_df
    if windows.exists():
        stored_df = windows.read().select(
            *_WINDOW_KEY, struct(*_WINDOW_SUMS, "batch").alias("stored")
        )
        pending_df = join_null_safe(deltas_df, stored_df, _WINDOW_KEY, "left").filter(
            ~col("stored.batch").eqNullSafe(batch_id)
        )
        totals_df = pending_df.withColumns(
            {name: col(name) + zeroifnull(f"stored.{name}") for name in _WINDOW_SUMS}
        )
    return totals_df.select(
        *_WINDOW_KEY, *_WINDOW_SUMS, lit(batch_id).cast("bigint").alias("batch")
    )


def read_current_area_lateness(warehouse: Warehouse) -> DataFrame:
    """Return the late percentage and average delivery time for each area and non-empty window."""
    non_empty_df = _windows_table(warehouse).read().filter(col("orders") > 0)
    return non_empty_df.select(
        *_WINDOW_KEY,
        "orders",
        "late_orders",
        percent("late_orders", "orders").alias("late_pct"),
        try_divide("minutes", "timed_orders").alias("avg_delivery_min"),
    )
