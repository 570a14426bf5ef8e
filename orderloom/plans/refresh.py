"""Full refresh, from a directory of CSV files to the published model and its reports.

Each output is replaced completely or not at all, and every run starts from the source files, so a
run that fails at any step can be recovered by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.concurrency import run_concurrently
from orderloom.plans import (
    landing,
    mastering,
    model,
    named_tables,
    profiling,
    publishing,
    reports,
    revenue,
)
from orderloom.plans.publishing import PublishResult
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse


def refresh(
    feed_dir: str,
    aliases: DataFrame,
    warehouse: Warehouse,
    rules: ModelRules = DEFAULT_RULES,
    gate: bool = True,
) -> PublishResult:
    """Ingest and profile the feed, rebuild the master, build, test and publish the model, and write reports.

    If the quality gate rejects the model, the published model and the tables under ``reports`` are left
    unchanged. The raw table, the master and the ``diagnostics`` are replaced either way, since they show
    what is wrong with the feed. The raw and master tables are also registered in the catalog.
    """
    raw = landing.land_feed(feed_dir, warehouse).raw()
    # Reuse one scan of the raw rows for the master, both revenue reports and salting the restaurant name join.
    totals = materialize(revenue.spelling_totals(raw), "spellings")
    master = mastering.master_table(warehouse).replace(
        mastering.resolve_spellings(totals.select("source_name"), aliases)
    )
    named_tables.register_stored_tables(warehouse)
    diagnostics = {
        "diagnostics/raw_profile": profiling.profile_defects(raw),
        "diagnostics/revenue_by_raw_name": revenue.format_spelling_totals(totals),
        "diagnostics/revenue_by_golden_name": revenue.roll_up_spellings(
            totals, aliases
        ),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(diagnostics[name]),
        diagnostics,
    )
    spelling_counts = totals.select(
        col("source_name").alias("restaurant_name"), col("orders").alias("count")
    )
    result = publishing.publish(
        model.clean_orders_from_complete_master(raw, master, rules, spelling_counts),
        warehouse,
        rules,
        gate,
    )
    if result.published:
        reports.write_reports(warehouse, reports.HEADLINE_REPORTS)
    return result
