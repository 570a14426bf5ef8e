"""Jobs that build, test, publish and maintain the clean order model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.plans import (
    dashboard,
    incremental,
    model,
    named_tables,
    orphans,
    publishing,
    quality,
)
from orderloom.plans.weekly import PREVIOUS
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources import catalog
from orderloom.sources.tables import read_orders_and_aliases, read_table
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EARLIER_RULES = ModelRules(
    late_over_minutes=40, reorder_days=14, label_cutoff=date(2026, 4, 30)
)


def _filter_by_load_time(
    raw: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to rows with ``start <= loaded_at < end``; ``None`` leaves that side unbounded."""
    if start is not None:
        raw = raw.filter(col("loaded_at") >= start)
    return raw if end is None else raw.filter(col("loaded_at") < end)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean model and register it as the temp view ``orders_clean``."""
    orders = model.clean_orders(*read_orders_and_aliases(spark, data_dir))
    orders.createOrReplaceTempView(model.MODEL_VIEW)
    return orders


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data tests on the clean model. A result of zero means the test passed."""
    return quality.data_tests(
        model.parsed_orders(read_table(spark, data_dir, "orders_raw"))
    )


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that fail data tests, each with the raw value to correct."""
    orders = model.parsed_orders(read_table(spark, data_dir, "orders_raw"))
    return quality.failing_orders(orders, read_table(spark, data_dir, "delivery_areas"))


def quarantine_dropped_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the raw rows dropped from the model, each with its reason."""
    table = Warehouse.open(spark, warehouse_dir).table("quarantine")
    return table.replace(
        quality.find_dropped_rows(read_table(spark, data_dir, "orders_raw"))
    )


def audit_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders loaded more than once and the fields on which their duplicates conflict."""
    return quality.audit_duplicates(read_table(spark, data_dir, "orders_raw"))


def publish_clean_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the model regardless of test results, register it as a view, and return its control totals."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    publishing.publish(
        model.clean_orders(*read_orders_and_aliases(spark, data_dir)),
        warehouse,
        gate=False,
    )
    published = publishing.open_model(warehouse)
    for row in publishing.preview(published).collect():
        log.info("preview: %s", row.asDict())
    return publishing.control_totals(published)


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_published: date = date(2026, 6, 1),
) -> DataFrame:
    """Publish the model as of ``last_published``, then submit the current one to the quality gate and report on it."""
    raw, aliases = read_orders_and_aliases(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    previous_orders = model.clean_orders(
        _filter_by_load_time(raw, None, last_published), aliases
    )
    previous_count = publishing.publish_untested(previous_orders, warehouse).count()
    outcome = publishing.publish(model.clean_orders(raw, aliases), warehouse)
    return publishing.gate_report(
        outcome, previous_count, publishing.model_table(warehouse).read()
    )


def merge_new_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[date] = (date(2026, 5, 1), date(2026, 6, 1)),
) -> DataFrame:
    """Upsert the raw table into the stored model in batches ordered by load time, and return the model."""
    raw, aliases = read_orders_and_aliases(spark, data_dir)
    model_table = incremental.incremental_model_table(
        Warehouse.open(spark, warehouse_dir)
    )
    for start, end in pairwise([None, *batch_starts, None]):
        incremental.merge_loads(
            model_table, _filter_by_load_time(raw, start, end), aliases
        )
    return model_table.read().drop("cells")


def apply_rule_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    old_rules: ModelRules = EARLIER_RULES,
    old_aliases_before: date = date(2026, 4, 1),
    new_rules: ModelRules = DEFAULT_RULES,
) -> DataFrame:
    """Store the model under old rules, restate it under the new ones, and return each order's old and new values."""
    raw, aliases = read_orders_and_aliases(spark, data_dir)
    model_table = incremental.incremental_model_table(
        Warehouse.open(spark, warehouse_dir)
    )
    incremental.merge_loads(
        model_table,
        raw,
        aliases.filter(col("added_at") < old_aliases_before),
        old_rules,
    )
    restated = incremental.restate_with_previous_values(model_table, aliases, new_rules)
    previous_cols = zip(
        ("old_restaurant", "old_is_late", "old_label"),
        incremental.RULE_DEPENDENT_COLUMNS,
    )
    return restated.withColumns(
        {name: col(PREVIOUS)[field] for name, field in previous_cols}
    ).drop("cells", PREVIOUS)


def catalog_named_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_built: date = date(2026, 6, 1),
) -> DataFrame:
    """Build the catalog's raw table, master and clean view, rebuild from all rows, and return the data dictionary."""
    raw, aliases = read_orders_and_aliases(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    for snapshot in (_filter_by_load_time(raw, None, first_built), raw):
        named_tables.build_named_tables(snapshot, aliases, warehouse)
    return catalog.data_dictionary(spark, named_tables.TABLE_NAMES)


def link_loads_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw row without an order id as a known or missing order, and flag undetected repeat orders."""
    return orphans.match_orphan_rows(*read_orders_and_aliases(spark, data_dir))


def restated_orders(
    spark: SparkSession, data_dir: str, last_published: date = date(2026, 6, 15)
) -> DataFrame:
    """Return the orders added, corrected or relabelled by rows loaded since ``last_published``."""
    raw, aliases = read_orders_and_aliases(spark, data_dir)
    return incremental.find_restatements(
        _filter_by_load_time(raw, None, last_published), raw, aliases
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard measures by month, area and restaurant, with subtotals."""
    return dashboard.summarize(
        model.clean_orders(*read_orders_and_aliases(spark, data_dir))
    )
