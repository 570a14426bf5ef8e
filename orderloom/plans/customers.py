"""Customer history reports: reorder gaps, cohort retention and churn.

These reports take parsed orders, because same-day ordering depends on ``source_id``. A guest account
can heavily skew the data, so histories are pre-aggregated to one row per customer and day or month.
Each customer's window partition is then bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    months_between,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from orderloom.functions.measures import percent, sum_rupees
from orderloom.functions.parsing import month_key
from orderloom.functions.sketches import distinct_sketch
from orderloom.operators.ordered import with_row_number_and_lead
from orderloom.plans.mastering import with_golden_name
from orderloom.plans.model import SAME_DAY_SORT_KEYS
from orderloom.sources.scratch import materialize

REORDER_HORIZONS = (7, 14, 30, 60)


def _customer_hash() -> Column:
    """Return a hash to use as the leading sort key. It sorts much faster than ids with a long common prefix."""
    return xxhash64("customer_id").alias("hash")


def _has_customer_and_date() -> Column:
    return col("customer_id").isNotNull() & col("order_date").isNotNull()


def next_order_gaps(orders: DataFrame) -> DataFrame:
    """Return each order's per-customer sequence number and the days until the next order. Null dates sort last."""
    is_undated = col("order_date").isNull().alias("undated")
    projected = orders.select(
        _customer_hash(), "customer_id", is_undated, "order_date", *SAME_DAY_SORT_KEYS
    )
    sort_keys = ["undated", "order_date", *SAME_DAY_SORT_KEYS]
    sequenced = with_row_number_and_lead(
        projected,
        ["hash", "customer_id"],
        sort_keys,
        "order_date",
        "order_seq",
        "next_order_date",
    )
    gap_days = datediff("next_order_date", "order_date").alias("gap_days")
    return sequenced.select(
        "source_id",
        "customer_id",
        "order_date",
        "order_seq",
        "next_order_date",
        gap_days,
    )


def gap_counts(orders: DataFrame) -> DataFrame:
    """Count dated ``orders`` by ``order_date``, ``is_late`` and ``gap_days`` until the next order.

    All but the last of a customer's same-day orders have a gap of zero, so individual orders need not be
    sequenced. The result size depends only on the date range.
    """
    customer_days = orders.groupBy(_customer_hash(), "customer_id", "order_date").agg(
        F.count("order_date").alias("orders"),
        F.sum("is_late").alias("late"),
        F.max(struct(*SAME_DAY_SORT_KEYS, "is_late"))["is_late"].alias("last_late"),
    )
    next_date = lead("order_date").over(
        Window.partitionBy("hash", "customer_id").orderBy("order_date")
    )
    with_gaps = customer_days.filter(col("orders") > 0).withColumn(
        "gap", datediff(next_date, "order_date")
    )

    def build_bucket(is_late: Column, gap_days: Column, count: Column) -> Column:
        return struct(
            is_late.alias("is_late"),
            gap_days.alias("gap_days"),
            count.cast("bigint").alias("orders"),
        )

    earlier_late_count = col("late") - col("last_late")
    buckets = array(
        build_bucket(col("last_late"), col("gap"), lit(1)),
        build_bucket(lit(1), lit(0), earlier_late_count),
        build_bucket(lit(0), lit(0), col("orders") - 1 - earlier_late_count),
    )
    bucket_counts = with_gaps.select("order_date", inline(buckets)).filter(
        col("orders") > 0
    )
    return bucket_counts.groupBy("order_date", "is_late", "gap_days").agg(
        F.sum("orders").alias("orders")
    )


def horizon_sweep(
    orders: DataFrame, horizons: Sequence[int] = REORDER_HORIZONS
) -> DataFrame:
    """Compute the monthly reorder rate for each horizon, using only orders observed for the full horizon."""
    horizon = col("horizon_days")
    daily = (
        gap_counts(orders)
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("horizon_days", "order_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(when(col("gap_days") <= horizon, col("orders")).otherwise(0)).alias(
                "reordered"
            ),
        )
    )
    cutoff = date_sub(F.max("order_date").over(Window.partitionBy(horizon)), horizon)
    eligible = daily.withColumn("cutoff_date", cutoff).filter(
        col("order_date") <= col("cutoff_date")
    )
    monthly = eligible.groupBy(
        horizon, month_key("order_date").alias("order_month"), "cutoff_date"
    ).agg(F.sum("orders").alias("orders"), F.sum("reordered").alias("reordered"))
    return monthly.withColumn("reorder_rate_pct", percent("reordered", "orders"))


def time_to_reorder(orders: DataFrame, max_days: int = 60) -> DataFrame:
    """Compute Kaplan-Meier reorder curves for late and on-time deliveries, from day 0 to ``max_days``.

    An order with no subsequent order is right-censored at the latest order date in the data.
    """
    counts = materialize(gap_counts(orders), "gaps")
    duration = coalesce(
        "gap_days", datediff(counts.agg(F.max("order_date")).scalar(), "order_date")
    )
    day = col("days_after")

    def count_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("orders")).otherwise(0))

    risk_table = (
        counts.withColumn("duration", duration)
        .withColumn("days_after", explode(sequence(lit(0), lit(max_days))))
        .groupBy("is_late", day)
        .agg(
            count_orders_if(col("duration") >= day).alias("at_risk"),
            count_orders_if(col("gap_days") == day).alias("reorders"),
        )
    )
    daily_survival = 1 - coalesce(try_divide("reorders", "at_risk"), lit(0.0))
    cumulative_survival = product(daily_survival).over(
        Window.partitionBy("is_late").orderBy(day)
    )
    return risk_table.withColumn("returned_pct", 100 * (1 - cumulative_survival))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order cohort, split by whether the first delivery was late."""
    month = trunc("order_date", "month").alias("month")
    first_order = F.min(struct("order_date", *SAME_DAY_SORT_KEYS, "is_late")).alias(
        "opening"
    )
    customer_orders = orders.filter(col("customer_id").isNotNull())
    customer_months = customer_orders.groupBy(
        _customer_hash(), "customer_id", month
    ).agg(first_order)
    customer_window = Window.partitionBy("hash", "customer_id").orderBy("month")
    with_cohort = customer_months.filter(col("opening.order_date").isNotNull()).select(
        "month",
        first("month").over(customer_window).alias("cohort"),
        first("opening.is_late").over(customer_window).alias("first_late"),
    )
    active_counts = with_cohort.groupBy("cohort", "first_late", "month").agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("cohort", "first_late")
    )
    return active_counts.select(
        month_key("cohort").alias("cohort_month"),
        "first_late",
        months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "active_customers",
    ).withColumn("retention_pct", percent("active_customers", "cohort_customers"))


def lapsed_after_late(
    orders: DataFrame, aliases: DataFrame, inactive_since: date
) -> DataFrame:
    """Return customers whose last order was late and placed on or before ``inactive_since``, with their total spend."""
    order_struct = struct(
        "order_date",
        *SAME_DAY_SORT_KEYS,
        "is_late",
        "area",
        "restaurant_name",
        "delivery_minutes",
    )
    customers = (
        orders.filter(_has_customer_and_date())
        .groupBy(_customer_hash(), "customer_id")
        .agg(
            F.max(order_struct).alias("last"),
            F.count("*").alias("orders"),
            F.sum("is_late").alias("late_orders"),
            sum_rupees("amount_inr").alias("spent_inr"),
        )
    )
    has_lapsed = (col("last.is_late") == 1) & (col("last.order_date") <= inactive_since)
    lapsed = materialize(customers.filter(has_lapsed), "lapsed")
    return with_golden_name(lapsed, aliases, spelling="last.restaurant_name").select(
        "customer_id",
        col("last.order_date").alias("last_order_date"),
        "last.area",
        "restaurant",
        "last.delivery_minutes",
        "orders",
        "late_orders",
        "spent_inr",
    )


def active_customers(orders: DataFrame, period_days: int = 30) -> DataFrame:
    """Count orders and approximate distinct customers over a trailing window, per area and order date.

    Orders are aggregated into daily sketches first, so only the sketches are replicated across windows.
    """
    daily = (
        orders.filter(_has_customer_and_date())
        .groupBy("area", "order_date")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch(col("customer_id")).alias("customers"),
        )
    )
    rolling = (
        daily.withColumn("age", explode(sequence(lit(0), lit(period_days - 1))))
        .groupBy("area", date_add("order_date", "age").alias("order_date"))
        .agg(
            F.sum("orders").alias(f"orders_{period_days}d"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
            F.min("age").alias("youngest"),
        )
    )
    return rolling.filter(col("youngest") == 0).drop("youngest")
