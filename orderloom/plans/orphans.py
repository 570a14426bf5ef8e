"""Measure the impact of dropping orphan rows (raw rows with no order id) from the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    exists,
    explode,
    when,
    zeroifnull,
)

from orderloom.operators.gaps import gap_bucket
from orderloom.operators.joins import join_null_safe, join_dimension
from orderloom.plans import mastering, model
from orderloom.plans.model import TIEBREAK_COLUMNS, LABEL
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize

_MATCH_COLUMNS = ["order_date", "customer_id", "area", "amount_inr", "delivery_minutes"]


def match_orphan_rows(
    raw: DataFrame, aliases: DataFrame, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each distinct orphan row matches a clean order, and whether it is a missed reorder.

    Rows missing a date, customer or restaurant are ``undecidable``. Golden names are resolved only for
    orders that match an orphan row on all other match columns.
    """
    orphans = (
        raw.filter(col("order_id").isNull())
        .groupBy("order_id", *TIEBREAK_COLUMNS)
        .agg(count("*").alias("loads"))
    )
    orphans = materialize(
        mastering.with_golden_name(model.parse_raw_columns(orphans, rules), aliases),
        "loads-without-id",
    )
    orders = model.labelled_orders(raw, rules).select(
        "source_id", "restaurant_name", LABEL, *_MATCH_COLUMNS
    )
    orders = materialize(orders.dropna(subset=["order_date", "customer_id"]), "orders")

    candidates = join_null_safe(
        orders, orphans.select(*_MATCH_COLUMNS).distinct(), _MATCH_COLUMNS, "left_semi"
    )
    matches = (
        mastering.with_golden_name(materialize(candidates, "alike"), aliases)
        .groupBy(*_MATCH_COLUMNS, "restaurant")
        .agg(count("*").alias("matching_orders"), F.min("source_id").alias("source_id"))
    )
    joined = join_null_safe(
        orphans.drop("source_id"), matches, [*_MATCH_COLUMNS, "restaurant"], "left"
    )

    # A reorder falls in the order's period or the next. Each customer has at most one order without a reorder per period.
    period = gap_bucket("order_date", rules.reorder_days)
    without_reorder = orders.filter(col(LABEL) == 0).withColumn(
        "period", explode(array(period, period + 1))
    )
    without_reorder = without_reorder.groupBy("customer_id", "period").agg(
        collect_list("order_date").alias("unrepeated_on")
    )
    key_counts = orphans.groupBy("customer_id", period.alias("period")).count()
    joined = join_dimension(
        joined.withColumn("period", period),
        without_reorder,
        ["customer_id", "period"],
        key_counts=key_counts,
    )

    is_reorder = exists(
        "unrepeated_on",
        lambda day: datediff("order_date", day).between(0, rules.reorder_days),
    )
    is_matchable = (
        col("order_date").isNotNull()
        & col("customer_id").isNotNull()
        & col("restaurant").isNotNull()
    )
    is_unmatched = col("source_id").isNull()
    return joined.withColumn("repeats", is_reorder.eqNullSafe(True)).select(
        "cells.*",
        "loads",
        when(~is_matchable, "undecidable")
        .when(is_unmatched, "lost")
        .otherwise("known")
        .alias("outcome"),
        when(is_matchable, zeroifnull("matching_orders")).alias("matching_orders"),
        "source_id",
        when(is_matchable, is_unmatched & col("repeats")).alias("hides_repeat"),
    )
