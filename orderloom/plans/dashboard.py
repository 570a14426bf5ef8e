"""Dashboard measures, pre-aggregated at every grain the dashboard displays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from orderloom.functions.measures import percent, to_paise
from orderloom.operators.blocks import sum_within_batches
from orderloom.operators.joins import get_shuffle_partitions
from orderloom.plans.model import LABEL

DIMENSIONS = ("order_month", "area", "restaurant")
# Maps each all-time grain to its monthly equivalent.
GRAINS = {"total": "month", "area": "month_area", "restaurant": "month_restaurant"}


def summarize(orders: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct customers, revenue, delivery time, late rate and reorder rate per grain.

    ``grain`` distinguishes subtotal nulls from a null month or area. Additive measures are shuffled at the
    finest grain, without customer ids. Customer ids are shuffled separately, once per grain in ``GRAINS``
    with their set of active months, so even the grand total is distributed across all tasks.
    """
    month, area, restaurant = map(col, DIMENSIONS)
    grain = col("grain")
    customer = col("customer_id")
    is_measure_row = grain.isNull()
    measures = {
        "paise": to_paise(col("amount_inr")),
        "minutes": col("delivery_minutes"),
        "late": col("is_late"),
        "repeats": col(LABEL),
    }
    facts = orders.select(
        *DIMENSIONS, customer, *(expr.alias(name) for name, expr in measures.items())
    )
    facts = facts.withColumn("grain", explode(lit([*GRAINS, None]))).filter(
        is_measure_row | customer.isNotNull()
    )
    sum_inputs = {name: col(name).cast("double") for name in measures} | {
        "orders": lit(1).cast("bigint")
    }
    sum_inputs |= {
        f"{name}_known": col(name).isNotNull().cast("bigint") for name in measures
    }
    group_keys = {
        "customer": when(~is_measure_row, customer),
        "own_restaurant": when(is_measure_row | (grain == "restaurant"), restaurant),
        "own_area": when(is_measure_row | (grain == "area"), area),
        "grain": grain,
    }
    facts = facts.withColumns(
        group_keys
        | {name: when(is_measure_row, expr) for name, expr in sum_inputs.items()}
    )
    preaggregated = sum_within_batches(
        facts.select(*group_keys, month, *sum_inputs), [*group_keys, "order_month"]
    )
    # Each order explodes into several rows, so scale the partition count by the same factor.
    partial_aggs = (
        preaggregated.repartition(
            (len(GRAINS) + 1) * get_shuffle_partitions(orders), *group_keys
        )
        .groupBy(*group_keys, when(is_measure_row, month).alias("own_month"))
        .agg(
            collect_set(struct(month)).alias("months"),
            *(F.sum(name).alias(name) for name in sum_inputs),
        )
    )

    # Each partial aggregate contributes to each of its months and to the all-time total (null ``period``).
    level, period = col("level"), col("period")
    exploded = partial_aggs.withColumn(
        "level", explode(when(is_measure_row, lit([*GRAINS])).otherwise(array(grain)))
    )
    exploded = exploded.withColumn(
        "period", explode(concat("months", array(lit(None))))
    )
    monthly_grain = coalesce(
        *(when(level == name, monthly_name) for name, monthly_name in GRAINS.items())
    )
    return exploded.groupBy(
        when(period.isNull(), level).otherwise(monthly_grain).alias("grain"),
        period["order_month"].alias("order_month"),
        when(level == "area", col("own_area")).alias("area"),
        when(level == "restaurant", col("own_restaurant")).alias("restaurant"),
    ).agg(
        F.sum("orders").alias("orders"),
        count("customer").alias("customers"),
        (F.sum("paise") / 100).alias("revenue_inr"),
        try_divide(F.sum("minutes"), F.sum("minutes_known")).alias("avg_delivery_min"),
        percent(F.sum("late"), F.sum("late_known")).alias("late_pct"),
        percent(F.sum("repeats"), F.sum("repeats_known")).alias("reorder_rate_pct"),
    )
