"""Predict delivery times from a linear trend per area plus a day-of-week effect.

Orders are aggregated to one mean per area and day. All trends are then fitted in closed form in a
single aggregation, regardless of the number of areas.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    get,
    greatest,
    least,
    lit,
    median,
    try_divide,
)

from orderloom.functions.measures import clamp
from orderloom.learning.scores import Scores
from orderloom.operators.joins import join_null_safe, join_dimension
from orderloom.sources.scratch import materialize

# Prior weight, in orders, that shrinks low-volume areas toward the global mean and a zero slope.
PRIOR_ORDERS = 3
_PRIOR_DAY_VARIANCE = 45.0**2

# Fallback prediction when there is no training data.
DEFAULT_DELIVERY_MINUTES = 30.0


@dataclass(frozen=True)
class TrendSettings:
    """Hyperparameters of the trend model. Predictions have no upper bound.

    Attributes:
        outlier_factor: Training delivery times are clipped between zero and this multiple of the median.
            Values outside that range come from data entry errors or stalled trackers.
        half_life_days: Half-life of the exponential decay applied to each day's weight, so a mistyped year
            cannot skew a trend.
        trend_days: Trends are extrapolated this many days past the training period, then held constant.
    """

    outlier_factor: float = 4.0
    half_life_days: float = 120
    trend_days: int = 90


def predict_delivery_minutes(
    orders: DataFrame, train_before: date, settings: TrendSettings = TrendSettings()
) -> Scores:
    """Train on orders with a delivery time before ``train_before`` and predict for all orders from that date on.

    The baseline in ``quality`` predicts each area's training mean.
    """
    features = orders.select("source_id", "area", "order_date", "delivery_minutes")
    features = materialize(features, "orders").withColumns(
        {
            "day": datediff("order_date", lit(train_before)),
            "weekday": F.weekday("order_date"),
        }
    )
    minutes = col("delivery_minutes")
    training = features.filter((col("order_date") < train_before) & minutes.isNotNull())
    daily = materialize(_compute_daily_means(training, settings), "days")
    global_mean, baseline_mean = daily.agg(
        _weighted_mean(col("minutes")), _unweighted_mean()
    ).first()
    global_mean = DEFAULT_DELIVERY_MINUTES if global_mean is None else global_mean
    trends = materialize(_fit_area_trends(daily, global_mean), "trends")

    trend_estimate = col("level") + col("slope") * (
        least("day", lit(settings.trend_days)) - col("centre")
    )
    weekday_effects = _estimate_weekday_effects(
        join_null_safe(daily, trends, ["area"]), trend_estimate
    )
    prediction = coalesce(trend_estimate, lit(global_mean)) + get(
        lit(weekday_effects), "weekday"
    )
    scored = join_dimension(
        features.filter(col("order_date") >= train_before), trends, ["area"]
    ).withColumn("predicted_minutes", F.round(greatest(prediction, lit(0.0)), 3))
    metrics = scored.agg(
        count(minutes).alias("timed_orders"),
        avg(F.abs(minutes - col("predicted_minutes"))).alias("mean_absolute_error"),
        avg(F.abs(minutes - coalesce("plain_mean", lit(baseline_mean)))).alias(
            "baseline_error"
        ),
    )
    return Scores(
        scored.select("source_id", "delivery_minutes", "predicted_minutes"),
        metrics.first().asDict(),
    )


def _compute_daily_means(training: DataFrame, settings: TrendSettings) -> DataFrame:
    max_minutes = settings.outlier_factor * (
        training.agg(median("delivery_minutes")).first()[0] or 0
    )
    return training.groupBy("area", "day", "weekday").agg(
        count("*").alias("orders"),
        F.sum("delivery_minutes").alias("plain_sum"),
        avg(clamp(col("delivery_minutes"), 0, max_minutes)).alias("minutes"),
        (count("*") * F.pow(2.0, col("day") / settings.half_life_days)).alias("weight"),
    )


def _unweighted_mean() -> Column:
    return F.sum("plain_sum") / F.sum("orders")


def _weighted_mean(value: Column, prior_weight: float = 0.0) -> Column:
    """Aggregate values into a weighted mean, shrunk toward zero by ``prior_weight``."""
    return try_divide(F.sum(col("weight") * value), F.sum("weight") + prior_weight)


def _fit_area_trends(daily: DataFrame, global_mean: float) -> DataFrame:
    """Fit a ridge regression per area, returning its ``slope`` and its fitted value ``level`` on day ``centre``."""
    day = col("day").cast("double")
    minutes = col("minutes")
    weight = F.sum("weight")
    mean_day = _weighted_mean(day)
    covariance = _weighted_mean(day * minutes) - mean_day * _weighted_mean(minutes)
    variance = _weighted_mean(day * day) - mean_day * mean_day
    return daily.groupBy("area").agg(
        mean_day.alias("centre"),
        (global_mean + _weighted_mean(minutes - global_mean, PRIOR_ORDERS)).alias(
            "level"
        ),
        (
            weight
            * covariance
            / (weight * variance + PRIOR_ORDERS * _PRIOR_DAY_VARIANCE)
        ).alias("slope"),
        _unweighted_mean().alias("plain_mean"),
    )


def _estimate_weekday_effects(daily: DataFrame, trend_estimate: Column) -> list[float]:
    """Return the regularized mean residual from the area trends for each weekday, Monday to Sunday."""
    effects = dict(
        daily.groupBy("weekday")
        .agg(_weighted_mean(col("minutes") - trend_estimate, PRIOR_ORDERS))
        .collect()
    )
    return [effects.get(weekday) or 0.0 for weekday in range(7)]
