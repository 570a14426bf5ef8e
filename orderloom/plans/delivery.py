"""Delivery performance by area and over time. All reports take rows of the clean model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    desc,
    get,
    lag,
    lit,
    percentile_approx,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    trunc,
    unix_date,
    when,
)

from orderloom.functions.measures import flag_pct
from orderloom.functions.parsing import month_key
from orderloom.functions.text import standard_area

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def lateness_by_area(orders: DataFrame) -> DataFrame:
    """Return mean delivery time and late rate per area, highest late rate first. Null times count as on time."""
    area_stats = orders.groupBy("area").agg(
        F.round(avg("delivery_minutes"), 1).alias("avg_delivery_min"),
        F.round(flag_pct("is_late"), 1).alias("late_pct"),
    )
    return area_stats.orderBy(desc("late_pct"), asc_nulls_last("area"))


def most_late_areas(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` areas by late deliveries, breaking ties by ascending area name."""
    late_counts = orders.groupBy("area").agg(F.sum("is_late").alias("late_deliveries"))
    return late_counts.orderBy(desc("late_deliveries"), asc_nulls_last("area")).limit(
        count
    )


def area_trend(orders: DataFrame, area: str) -> DataFrame:
    """Return the monthly mean delivery time for ``area``, ignoring its case and padding."""
    area_orders = orders.filter(col("area") == standard_area(lit(area)))
    monthly = area_orders.groupBy("order_month").agg(
        F.round(avg("delivery_minutes"), 1).alias("avg_delivery_min")
    )
    return monthly.orderBy(asc_nulls_last("order_month"))


def area_month_lateness(orders: DataFrame) -> DataFrame:
    """Return mean delivery time, its month-over-month change and the late rate per area and month."""
    monthly = orders.groupBy("area", trunc("order_date", "month").alias("month")).agg(
        F.count("order_date").alias("orders"),
        avg("delivery_minutes").alias("avg_delivery_min"),
        flag_pct("is_late").alias("late_pct"),
    )
    area_window = Window.partitionBy("area").orderBy("month")
    is_consecutive = add_months(lag("month").over(area_window), 1) == col("month")
    change = when(
        is_consecutive,
        col("avg_delivery_min") - lag("avg_delivery_min").over(area_window),
    )
    return monthly.filter(col("orders") > 0).select(
        "area",
        month_key("month").alias("order_month"),
        "orders",
        "avg_delivery_min",
        "late_pct",
        change.alias("change_min"),
    )


def slowing_areas(orders: DataFrame) -> DataFrame:
    """Regress delivery time on order date per area, returning the slope per 30 days and the correlation."""
    day = unix_date("order_date")
    minutes = col("delivery_minutes")

    def has_variance(value: Column) -> Column:
        # Merging partial means can give a constant column a tiny nonzero variance, so compare min and max instead.
        paired = when(day.isNotNull() & minutes.isNotNull(), value)
        return F.min(paired) < F.max(paired)

    # The regression aggregates skip rows in which either value is null.
    sxy = when(has_variance(minutes), regr_sxy(minutes, day)).otherwise(0.0)
    sxx = when(has_variance(day), regr_sxx(minutes, day))
    syy = when(has_variance(minutes), regr_syy(minutes, day))
    area_stats = orders.groupBy("area").agg(
        regr_count(minutes, day).alias("orders"),
        (30 * sxy / sxx).alias("minutes_per_30_days"),
        (sxy / sqrt(sxx * syy)).alias("correlation"),
    )
    return area_stats.filter(col("orders") > 0)


def delivery_percentiles(
    orders: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of non-null delivery times per area and month, using mergeable sketches."""
    estimates = percentile_approx(
        "delivery_minutes", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    monthly = orders.groupBy("area", "order_month").agg(
        F.count("delivery_minutes").alias("orders"), estimates.alias("estimates")
    )
    percentile_cols = (
        get("estimates", index).alias(f"p{percent}_min")
        for index, percent in enumerate(percents)
    )
    return monthly.filter(col("orders") > 0).select(
        "area", "order_month", "orders", *percentile_cols
    )
