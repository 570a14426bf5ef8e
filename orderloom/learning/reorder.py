"""Logistic regression models that explain repeat orders and predict reorder probability for recent customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    exp,
    least,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.functions.measures import clamp
from orderloom.learning.logistic import fit_logistic, log_loss
from orderloom.learning.scores import Scores
from orderloom.operators.joins import join_dimension
from orderloom.plans.model import LABEL
from orderloom.sources.scratch import materialize

HISTORY_DAYS = 30
REORDER_FEATURES = ("is_late", "has_recent_order", "recent_orders")
REORDER_PENALTY = 1e-4
RECENT_ORDERS_CAP = 30


def odds_ratios(orders: DataFrame, reference_date: date) -> DataFrame:
    """Estimate reorder odds ratios for a late delivery, per 100 rupees, and per 30 days since ``reference_date``."""
    features = {
        "is_late": col("is_late"),
        "amount_100": col("amount_inr") / 100,
        "days_30": datediff("order_date", lit(reference_date)) / 30,
    }
    train_df = orders.withColumns(features).dropna(subset=[*features, LABEL])
    model = fit_logistic(train_df, list(features), LABEL)
    ratios = (
        struct(lit(term).alias("term"), exp(lit(weight)).alias("odds_ratio"))
        for term, weight in {"intercept": model.intercept, **model.weights}.items()
    )
    ratios_df = orders.sparkSession.tvf.inline(array(*ratios))
    return ratios_df.withColumn("training_orders", lit(model.examples).cast("bigint"))


def with_history_features(
    orders: DataFrame, max_recent_orders: int = RECENT_ORDERS_CAP
) -> DataFrame:
    """Add ``REORDER_FEATURES`` to dated orders, using only the order itself and orders from earlier days.

    The customer's order count over the previous ``HISTORY_DAYS`` is capped at ``max_recent_orders``
    so that shared accounts do not dominate the weight of this feature.
    """
    daily_df = orders.groupBy(
        xxhash64("customer_id").alias("hash"), "customer_id", "order_date"
    ).count()
    lookback = (
        Window.partitionBy("hash", "customer_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    history_df = daily_df.select(
        "customer_id",
        "order_date",
        F.sum("count").over(lookback).alias("recent_orders"),
    )
    joined_df = join_dimension(
        orders,
        history_df.filter(col("recent_orders") > 0),
        ["customer_id", "order_date"],
    )
    num_recent = zeroifnull("recent_orders")
    return joined_df.withColumns(
        {
            "has_recent_order": (num_recent > 0).cast("int"),
            "recent_orders": least(num_recent, lit(max_recent_orders)),
        }
    )


def predict_reorder(
    orders: DataFrame,
    train_before: date,
    score_from: date,
    max_recent_orders: int = RECENT_ORDERS_CAP,
) -> Scores:
    """Train on orders before ``train_before`` and score orders on or after ``score_from``.

    Keep the two dates at least one reorder horizon apart, or scored orders leak into the training labels.
    The baseline in ``quality`` predicts the training reorder rate, separately for late and on-time orders.
    """
    order_date = col("order_date")
    label = col(LABEL)
    base_df = materialize(
        orders.select("source_id", "customer_id", "order_date", "is_late", LABEL),
        "orders",
    )
    features_df = with_history_features(
        base_df.filter(order_date.isNotNull()), max_recent_orders
    )
    features_df = materialize(
        features_df.select("source_id", "order_date", LABEL, *REORDER_FEATURES),
        "features",
    )
    train_df = features_df.filter((order_date < train_before) & label.isNotNull())
    model = fit_logistic(train_df, REORDER_FEATURES, LABEL, REORDER_PENALTY)
    scored_df = features_df.filter(order_date >= score_from).withColumn(
        "reorder_probability", model.probability()
    )
    metrics = scored_df.agg(
        count(label).alias("labelled_orders"),
        log_loss(label, col("reorder_probability")).alias("log_loss"),
        log_loss(label, _reorder_rate_by_lateness(train_df)).alias("baseline_log_loss"),
    )
    metrics = metrics.first().asDict() | {"converged": model.converged}
    return Scores(scored_df.select("source_id", LABEL, "reorder_probability"), metrics)


def _reorder_rate_by_lateness(train_df: DataFrame) -> Column:
    is_late = col("is_late") == 1
    late_rate, on_time_rate = train_df.agg(
        avg(when(is_late, col(LABEL))), avg(when(~is_late, col(LABEL)))
    ).first()
    return clamp(
        when(is_late, lit(late_rate)).otherwise(lit(on_time_rate)).cast("double"),
        1e-9,
        1 - 1e-9,
    )
