"""The clean order model: one typed row per order, with its golden name and reorder label.

The model is built in stages, so reports that start from raw rows can run only the stages they need::

    deduplicate_raw_orders -> parse_raw_columns -> with_reorder_label -> mastering.with_golden_name

Full rows are shuffled by order id, and once more if the alias rules are too large to broadcast.
The reorder label is computed from ids and dates only and joined back on the existing partitioning,
so no stage collects all of a customer's orders in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, date_sub, lit, struct, trim, when

from orderloom.functions.measures import threshold_flag
from orderloom.functions.parsing import (
    month_key,
    parse_date,
    parse_money,
    parse_quantity,
)
from orderloom.functions.text import standard_area
from orderloom.operators.dedup import KEY_HASH, first_per_key, key_hash
from orderloom.operators.gaps import find_last_events_before_gap
from orderloom.plans import mastering
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.tables import RAW_TEXT_COLUMNS

MODEL_VIEW = "orders_clean"
LABEL = "reordered_within_30_days"

_MODEL_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "order_month": "string",
    "customer_id": "string",
    "area": "string",
    "restaurant": "string",
    "amount_inr": "double",
    "delivery_minutes": "int",
    "is_late": "int",
    LABEL: "int",
}
MODEL_COLUMNS = tuple(_MODEL_TYPES)
MODEL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _MODEL_TYPES.items()
)

# Deduplication keeps the first row per order id, sorted by these raw columns ascending, nulls last.
TIEBREAK_COLUMNS = RAW_TEXT_COLUMNS[1:]

# A customer's same-day orders are sorted by trimmed id, then by raw id.
SAME_DAY_SORT_KEYS = ("order_id", "source_id")


def has_required_fields() -> Column:
    """Return a predicate for raw rows that have both an order id and a restaurant name."""
    return col("order_id").isNotNull() & col("restaurant_name").isNotNull()


def deduplicate_raw_orders(raw: DataFrame) -> DataFrame:
    """Keep one valid raw row per untrimmed order id, regardless of ingestion order.

    Extra columns other than ``loaded_at`` are preserved and break any remaining ties. As sort keys
    they are never pruned, so all consumers of the result reuse the same shuffle.
    """
    valid_rows = raw.filter(has_required_fields()).drop("loaded_at")
    extra_columns = [
        name for name in valid_rows.columns if name not in RAW_TEXT_COLUMNS
    ]
    return first_per_key(
        valid_rows,
        ["order_id"],
        [asc_nulls_last(name) for name in (*TIEBREAK_COLUMNS, *extra_columns)],
    )


def parse_raw_columns(raw: DataFrame, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """Parse raw rows into typed columns, preserving the raw values in ``source_id`` and the ``cells`` struct."""
    parsed = raw.withColumns(
        {
            "source_id": col("order_id"),
            "cells": struct(*TIEBREAK_COLUMNS),
            "order_id": trim("order_id"),
            "order_date": parse_date("order_date"),
            "area": standard_area("area"),
            "amount_inr": parse_money("amount"),
            "delivery_minutes": parse_quantity("delivery_time"),
        }
    )
    return parsed.drop("amount", "delivery_time").withColumns(
        {
            "order_month": month_key("order_date"),
            "is_late": threshold_flag(col("delivery_minutes"), rules.late_over_minutes),
        }
    )


def with_reorder_label(
    orders: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Add the label: 1 if the customer reordered within the reorder window, else 0, and null after the cutoff.

    Orders after the cutoff still count as reorders of earlier ones. Undated orders are labelled 0 and
    never count as reorders. Orders with a null customer id are treated as a single customer's.
    """
    without_reorder = find_orders_without_reorder(orders, rules).select(
        key_hash("source_id").alias(KEY_HASH),
        "source_id",
        lit(True).alias("_unrepeated"),
    )
    label = reorder_label(col("_unrepeated"), _label_cutoff(orders, rules))
    hashed = (
        orders
        if KEY_HASH in orders.columns
        else orders.withColumn(KEY_HASH, key_hash("source_id"))
    )
    # Use a sort-merge join: the orders are already sorted on the join keys, and the right side grows with them.
    joined = hashed.join(without_reorder.hint("merge"), [KEY_HASH, "source_id"], "left")
    return joined.withColumn(LABEL, label).drop("_unrepeated")


def find_orders_without_reorder(
    orders: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``source_id`` and ``order_date`` of dated orders whose customer did not reorder within the window."""
    last_before_gap = find_last_events_before_gap(
        orders,
        "customer_id",
        "order_date",
        SAME_DAY_SORT_KEYS,
        rules.reorder_days,
        with_day=True,
    )
    return last_before_gap.select("source_id", "order_date")


def reorder_label(has_no_reorder: Column, cutoff: Column) -> Column:
    """Build the label from a flag marking the rows of ``find_orders_without_reorder``; a null flag means false."""
    order_date = col("order_date")
    return (
        when(order_date > cutoff, None)
        .when(order_date.isNull() | has_no_reorder, 0)
        .otherwise(1)
    )


def _label_cutoff(orders: DataFrame, rules: ModelRules) -> Column:
    if rules.label_cutoff is not None:
        return lit(rules.label_cutoff)
    return orders.agg(date_sub(F.max("order_date"), rules.reorder_days)).scalar()


def parsed_orders(raw: DataFrame, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """Return one typed row per order, without the golden name or reorder label."""
    return parse_raw_columns(deduplicate_raw_orders(raw), rules)


def labelled_orders(raw: DataFrame, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """Return one typed, labelled row per order, without the golden name."""
    return with_reorder_label(parsed_orders(raw, rules), rules)


def clean_orders(
    raw: DataFrame, aliases: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Build the model's ten published columns, resolving golden names from the alias rules."""
    return mastering.with_golden_name(
        labelled_orders(raw, rules), aliases, traffic=raw
    ).select(*MODEL_COLUMNS)


def clean_orders_from_complete_master(
    raw: DataFrame,
    master: DataFrame,
    rules: ModelRules = DEFAULT_RULES,
    spelling_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the model with golden names from a master that covers every spelling in ``raw``.

    The join cannot drop rows, so it runs after deduplication. See ``apply_master`` for ``spelling_counts``.
    """
    counts = (
        raw.groupBy("restaurant_name").count()
        if spelling_counts is None
        else spelling_counts
    )
    return mastering.apply_master(labelled_orders(raw, rules), master, counts).select(
        *MODEL_COLUMNS
    )


def clean_orders_from_master(
    raw: DataFrame, master: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Build the model from a possibly incomplete master, dropping unmatched rows before deduplication."""
    return labelled_orders(mastering.apply_master(raw, master), rules).select(
        *MODEL_COLUMNS
    )
