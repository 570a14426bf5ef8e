"""Reports that depend only on the ten published columns.

When run on the published model, they read only the columns they use and skip all cleaning steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from orderloom.concurrency import run_concurrently
from orderloom.plans import (
    customers,
    dashboard,
    delivery,
    publishing,
    reorders,
    revenue,
)
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.warehouse import Warehouse

# The core reports on declining reorders, written on every full refresh.
HEADLINE_REPORTS = ("reorder_trend", "reorder_by_lateness", "lateness_by_area")


def model_reports(
    rules: ModelRules = DEFAULT_RULES,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each report name to a function that computes it from a model built with ``rules``."""
    return {
        "reorder_trend": reorders.trend,
        "reorder_by_lateness": lambda orders: reorders.by_lateness(orders, rules),
        "reorder_drop_breakdown": reorders.drop_breakdown,
        "reorder_by_factor": reorders.by_factor,
        "late_threshold_sweep": reorders.threshold_sweep,
        "lateness_by_area": delivery.lateness_by_area,
        "most_late_areas": delivery.most_late_areas,
        "area_month_lateness": delivery.area_month_lateness,
        "slowing_areas": delivery.slowing_areas,
        "approx_delivery_percentiles": delivery.delivery_percentiles,
        "approx_active_customers": customers.active_customers,
        "top_restaurants": revenue.top_restaurants,
        "dashboard_summary": dashboard.summarize,
    }


def write_reports(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Overwrite the ``reports/<name>`` table for each name, using the published model and its rules."""
    published = publishing.open_model(warehouse)
    reports = model_reports(publishing.published_rules(warehouse))

    def write_report(name: str) -> None:
        warehouse.table(f"reports/{name}").replace(reports[name](published))

    run_concurrently(warehouse.spark, write_report, set(names))
