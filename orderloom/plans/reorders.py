"""Reports on reorder rates and what drives their decline, based on the clean model's reorder label.

Rates are per order, not per customer. Orders too recent to be labelled are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    floor,
    format_string,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from orderloom.functions.measures import flag_pct, threshold_flag
from orderloom.plans.model import LABEL
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize

PRICE_BAND_INR = 100
LATE_THRESHOLDS = (30, 35, 40, 45, 50, 55, 60)


def _filter_labelled(orders: DataFrame) -> DataFrame:
    return orders.filter(col(LABEL).isNotNull())


def _lateness_aggregates(is_late: Column) -> list[Column]:
    """Return aggregate expressions for the counts and reorder rates of late and on-time orders."""
    late_label = when(is_late == 1, col(LABEL))
    on_time_label = when(is_late == 0, col(LABEL))
    return [
        count(late_label).alias("late_orders"),
        count(on_time_label).alias("on_time_orders"),
        flag_pct(late_label).alias("late_reorder_pct"),
        flag_pct(on_time_label).alias("on_time_reorder_pct"),
    ]


def trend(orders: DataFrame) -> DataFrame:
    """Return the reorder rate by month. Undated orders are grouped under a null month, sorted last."""
    monthly_rates = (
        _filter_labelled(orders)
        .groupBy("order_month")
        .agg(F.round(flag_pct(LABEL), 1).alias("reorder_rate_pct"))
    )
    return monthly_rates.orderBy(asc_nulls_last("order_month"))


def by_lateness(orders: DataFrame, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """Return the reorder rates for late and on-time deliveries."""
    delivery_status = when(
        col("is_late") == 1, f"Late (over {rules.late_over_minutes} min)"
    ).otherwise("On time")
    return (
        _filter_labelled(orders)
        .groupBy(delivery_status.alias("delivery"))
        .agg(
            count("*").alias("orders"),
            F.round(flag_pct(LABEL), 1).alias("reorder_rate_pct"),
        )
    )


def by_factor(orders: DataFrame) -> DataFrame:
    """Compare late and on-time reorder rates within each restaurant, area and price band."""
    factors = {
        "restaurant": col("restaurant"),
        "area": col("area"),
        "price_band": _price_band(col("amount_inr")),
    }
    with_factors = _filter_labelled(orders).select(
        "is_late", LABEL, *(value.alias(name) for name, value in factors.items())
    )
    unpivoted = with_factors.unpivot(
        ["is_late", LABEL], list(factors), "factor", "factor_value"
    )
    return unpivoted.groupBy("factor", "factor_value").agg(
        *_lateness_aggregates(col("is_late"))
    )


def _price_band(amount: Column) -> Column:
    """Return the price band's lower bound as an integer string, even for amounts that would overflow a bigint."""
    floored = floor(amount)
    integer_band = (floored - pmod(floored, PRICE_BAND_INR)).cast("string")
    overflow_band = format_string("%.0f", amount - pmod(amount, PRICE_BAND_INR))
    return when(F.abs(amount) >= 1e18, overflow_band).otherwise(integer_band)


def threshold_sweep(
    orders: DataFrame, thresholds: Sequence[int] = LATE_THRESHOLDS
) -> DataFrame:
    """Compare late and on-time reorder rates at each lateness threshold, in a single pass."""

    def aggregate_for_threshold(threshold: int) -> Column:
        is_late = threshold_flag(col("delivery_minutes"), threshold)
        return struct(
            lit(threshold).alias("threshold_min"), *_lateness_aggregates(is_late)
        )

    return (
        _filter_labelled(orders)
        .agg(array(*map(aggregate_for_threshold, thresholds)).alias("sweep"))
        .select(inline("sweep"))
    )


def drop_breakdown(orders: DataFrame) -> DataFrame:
    """Decompose each month's change in reorder rate since the first month into a lateness effect and a residual.

    ``lateness_pts`` is the change attributable to the shift in the share of late deliveries, holding
    the late and on-time reorder rates at their first-month values.
    """
    is_late = col("is_late") == 1
    reordered = col(LABEL)
    monthly_rates = (
        _filter_labelled(orders)
        .groupBy("order_month")
        .agg(
            count("*").alias("orders"),
            flag_pct("is_late").alias("late_pct"),
            flag_pct(reordered).alias("reorder_rate_pct"),
            (avg(when(is_late, reordered)) - avg(when(~is_late, reordered))).alias(
                "gap"
            ),
        )
    )
    monthly_rates = materialize(monthly_rates, "months").filter(
        col("order_month").isNotNull()
    )
    baseline = monthly_rates.agg(
        min_by(struct("late_pct", "reorder_rate_pct", "gap"), "order_month")
    ).scalar()
    change = col("reorder_rate_pct") - col("base.reorder_rate_pct")
    # Adding 0.0 normalizes the baseline month's -0.0 to 0.0.
    lateness_effect = (col("late_pct") - col("base.late_pct")) * col("base.gap") + 0.0
    breakdown = {
        "change_pts": change,
        "lateness_pts": lateness_effect,
        "other_pts": change - lateness_effect,
    }
    return (
        monthly_rates.withColumn("base", baseline)
        .withColumns(breakdown)
        .drop("base", "gap")
    )
