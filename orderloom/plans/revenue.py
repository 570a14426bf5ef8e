"""Revenue per restaurant: by raw name, by golden name, and after deduplication.

Raw rows are pre-aggregated by spelling before name matching, so the alias rules are applied to one
row per spelling, regardless of how many orders the largest chain has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from orderloom.functions.measures import sum_rupees, to_paise
from orderloom.functions.parsing import parse_money
from orderloom.operators.joins import join_dimension
from orderloom.operators.ordered import with_running_total
from orderloom.plans import mastering, model, quality
from orderloom.sources.scratch import materialize

# Maps each reconciliation category to the name of its row count column.
_LOAD_KINDS = {
    "raw": "raw_loads",
    "missing_id": "missing_id_loads",
    "double_load": "double_loads",
    "clean": "clean_loads",
}


def _paise_sum() -> Column:
    return F.sum("paise").alias("paise")


def _with_paise(raw: DataFrame) -> DataFrame:
    return raw.withColumn("rupees", parse_money("amount")).withColumn(
        "paise", to_paise(col("rupees"))
    )


def _rounded_revenue_inr() -> Column:
    return F.round(col("paise") / 100).alias("revenue_inr")


def _format_revenue_report(totals: DataFrame, name_column: str) -> DataFrame:
    report = totals.select(
        col(name_column).alias("restaurant"), "orders", _rounded_revenue_inr()
    )
    return report.orderBy(desc_nulls_last("revenue_inr"), asc_nulls_last("restaurant"))


def spelling_totals(raw: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and unrounded ``paise`` per exact ``source_name``, for batch or streaming input."""
    by_spelling = _with_paise(raw).groupBy(col("restaurant_name").alias("source_name"))
    return by_spelling.agg(F.count("*").alias("orders"), _paise_sum())


def by_raw_name(raw: DataFrame) -> DataFrame:
    """Return revenue by raw restaurant name, highest first. Includes every raw row, even duplicates."""
    return format_spelling_totals(spelling_totals(raw))


def by_golden_name(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return revenue by golden name, highest first. Includes every raw row with a restaurant name."""
    return roll_up_spellings(spelling_totals(raw), aliases)


def format_spelling_totals(totals: DataFrame) -> DataFrame:
    """Format ``spelling_totals`` as the revenue report by raw name."""
    return _format_revenue_report(totals, "source_name")


def roll_up_spellings(totals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roll up ``spelling_totals`` into the revenue report by golden name, rounding only at the end."""
    resolved = mastering.resolve_spellings(
        totals.filter(col("source_name").isNotNull()), aliases
    )
    return _format_revenue_report(
        resolved.groupBy("golden_name").agg(
            F.sum("orders").alias("orders"), _paise_sum()
        ),
        "golden_name",
    )


def top_restaurants(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the clean model's top ``count`` restaurants by revenue, breaking ties by name ascending."""
    totals = orders.groupBy("restaurant").agg(
        F.round(sum_rupees("amount_inr"), 1).alias("revenue_inr")
    )
    return totals.orderBy(
        desc_nulls_last("revenue_inr"), asc_nulls_last("restaurant")
    ).limit(count)


def top_restaurants_from_raw(
    raw: DataFrame, aliases: DataFrame, count: int = 10
) -> DataFrame:
    """Compute ``top_restaurants`` from raw rows without building the full model."""
    resolved = mastering.resolve_spellings(
        spelling_totals(model.deduplicate_raw_orders(raw)), aliases
    )
    return top_restaurants(
        resolved.select("golden_name", col("paise") / 100).toDF(
            "restaurant", "amount_inr"
        ),
        count,
    )


def rank_shift(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compare each golden name's revenue rank with the best rank among its spellings before matching."""
    totals = spelling_totals(raw.filter(col("restaurant_name").isNotNull()))
    spellings = materialize(
        mastering.resolve_spellings(totals, aliases).select("golden_name", "paise"),
        "spellings",
    )
    restaurants = spellings.groupBy("golden_name").agg(_paise_sum())
    revenues = spellings.select(
        "golden_name", _rounded_revenue_inr(), lit(False).alias("matched")
    ).unionByName(
        restaurants.select(
            "golden_name", _rounded_revenue_inr(), lit(True).alias("matched")
        )
    )
    is_matched, rank = col("matched"), col("rank")
    ranked = join_dimension(
        revenues, _revenue_ranks(revenues), ["matched", "revenue_inr"], "inner"
    )
    shifts = ranked.groupBy(col("golden_name").alias("restaurant")).agg(
        F.max(when(is_matched, col("revenue_inr"))).alias("revenue_inr"),
        count_if(~is_matched).alias("spellings"),
        F.min(when(~is_matched, rank)).alias("rank_before"),
        F.min(when(is_matched, rank)).alias("rank_after"),
    )
    return shifts.withColumn("places_gained", col("rank_before") - col("rank_after"))


def _revenue_ranks(revenues: DataFrame) -> DataFrame:
    """Rank each distinct revenue within its ``matched`` group, highest first. Ties share a rank; nulls rank last."""
    revenue_counts = revenues.groupBy("matched", "revenue_inr").agg(
        F.count("*").alias("ties")
    )
    with_sort_keys = revenue_counts.withColumns(
        {"unknown": col("revenue_inr").isNull(), "negated": -col("revenue_inr")}
    )
    cumulative_counts = with_running_total(
        with_sort_keys, ["matched"], ["unknown", "negated"], "ties", "at_or_above"
    )
    ranks = cumulative_counts.select(
        "matched", "revenue_inr", (col("at_or_above") - col("ties") + 1).alias("rank")
    )
    return materialize(ranks, "ranks")


def reconcile(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Break down raw row counts and revenue per golden name into missing ids, duplicates and clean orders.

    Clean orders are the rows with an id minus the dropped duplicates. The subtraction uses integer
    counts per name and amount, before any revenue is summed.
    """
    raw_rows = raw.filter(col("restaurant_name").isNotNull()).select(
        "restaurant_name",
        "amount",
        lit(1).alias("raw"),
        col("order_id").isNull().cast("int").alias("missing_id"),
    )
    duplicates = quality.find_dropped_duplicates(raw).select(
        "restaurant_name", "amount", col("copies").alias("double_load")
    )
    counts = (
        raw_rows.unionByName(duplicates, allowMissingColumns=True)
        .groupBy(col("restaurant_name").alias("source_name"), "amount")
        .agg(
            *(
                zeroifnull(F.sum(category)).alias(category)
                for category in ("raw", "missing_id", "double_load")
            )
        )
        .withColumn("clean", col("raw") - col("missing_id") - col("double_load"))
    )
    spellings = (
        _with_paise(counts)
        .groupBy("source_name")
        .agg(
            *(F.sum(category).alias(category) for category in _LOAD_KINDS),
            *(
                F.sum(nullifzero(category) * col("paise")).alias(f"{category}_paise")
                for category in _LOAD_KINDS
            ),
        )
    )
    return (
        mastering.resolve_spellings(spellings, aliases)
        .groupBy(col("golden_name").alias("restaurant"))
        .agg(
            *(
                F.sum(category).alias(count_column)
                for category, count_column in _LOAD_KINDS.items()
            ),
            *(
                zeroifnull(F.sum(f"{category}_paise") / 100).alias(f"{category}_inr")
                for category in _LOAD_KINDS
            ),
        )
    )


def stale_master_losses(raw: DataFrame, built_on: date) -> DataFrame:
    """Return the row count and revenue per name that a master built from rows loaded before ``built_on`` would drop.

    That master contains a name exactly when it was first loaded before ``built_on``, so one aggregation is enough.
    """
    totals = (
        _with_paise(raw)
        .groupBy("restaurant_name")
        .agg(
            F.count("*").alias("loads"),
            (F.sum("paise") / 100).alias("revenue_inr"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    return totals.filter(
        col("restaurant_name").isNull() | (col("first_loaded_at") >= built_on)
    )
