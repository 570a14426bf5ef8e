"""Queries on restaurant master data and its effect on the revenue ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.plans import mastering, revenue, stewardship
from orderloom.sources.tables import read_orders_and_aliases, read_table
from orderloom.sources.warehouse import Warehouse

MASTER_BUILT_ON = date(2026, 4, 1)


def build_restaurant_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the master table, which maps each raw name to a golden name."""
    table = mastering.master_table(Warehouse.open(spark, warehouse_dir))
    return mastering.sort_master(
        table.replace(mastering.build_master(*read_orders_and_aliases(spark, data_dir)))
    )


def upsert_restaurant_master(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    built_on: date = MASTER_BUILT_ON,
) -> DataFrame:
    """Write the master as of ``built_on``, upsert all later loads and rules, and report the changes."""
    raw_orders, aliases = read_orders_and_aliases(spark, data_dir)
    is_initial_load = col("loaded_at") < built_on
    table = mastering.master_table(Warehouse.open(spark, warehouse_dir))
    table.replace(
        mastering.build_master(
            raw_orders.filter(is_initial_load),
            aliases.filter(col("added_at") < built_on),
        )
    )
    return mastering.upsert_master(table, raw_orders.filter(~is_initial_load), aliases)


def stale_master_losses(
    spark: SparkSession, data_dir: str, built_on: date = MASTER_BUILT_ON
) -> DataFrame:
    """Report the names, loads and revenue that a stale master from ``built_on`` would drop."""
    return revenue.stale_master_losses(
        read_table(spark, data_dir, "orders_raw"), built_on
    )


def revenue_by_raw_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw names by revenue before matching, treating each spelling separately."""
    return revenue.by_raw_name(read_table(spark, data_dir, "orders_raw"))


def revenue_by_golden_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank golden names by revenue after matching, still using raw rows."""
    return revenue.by_golden_name(*read_orders_and_aliases(spark, data_dir))


def revenue_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's gain in revenue rank after merging its name variants."""
    return revenue.rank_shift(*read_orders_and_aliases(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean revenue per restaurant, accounting for missing ids and duplicate loads."""
    return revenue.reconcile(*read_orders_and_aliases(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top restaurants by revenue from deduplicated orders."""
    return revenue.top_restaurants_from_raw(
        *read_orders_and_aliases(spark, data_dir), count
    )


def audit_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alias rule as active, unused, redundant or contradicting."""
    return stewardship.audit_rules(*read_orders_and_aliases(spark, data_dir))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final name across renames and acquisitions, and flag cycles."""
    return stewardship.resolve_chains(read_table(spark, data_dir, "restaurant_aliases"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of golden names that differ by at most one typo and may need an alias rule."""
    return stewardship.similar_pairs(*read_orders_and_aliases(spark, data_dir))


def similar_name_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidate matches by restaurant chain, so that the output scales with chains rather than branches."""
    return stewardship.similar_cores(*read_orders_and_aliases(spark, data_dir))


def audit_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matching rules with steward reviews to find missed matches and false merges."""
    reviews = read_table(spark, data_dir, "name_reviews")
    return stewardship.audit_matching(
        reviews, *read_orders_and_aliases(spark, data_dir)
    )


def cluster_golden_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar golden names and propose a canonical name for each cluster."""
    return stewardship.cluster_names(*read_orders_and_aliases(spark, data_dir))


def propose_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alias rules to add or update to adopt the proposed names, with the loads each affects."""
    return stewardship.propose_rules(*read_orders_and_aliases(spark, data_dir))
