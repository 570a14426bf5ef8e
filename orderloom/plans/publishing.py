"""Publish the clean model as Parquet, optionally using the data tests as a quality gate."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from orderloom.functions.measures import sum_rupees
from orderloom.operators.blocks import rebalance_by
from orderloom.plans import quality
from orderloom.plans.model import LABEL, MODEL_COLUMNS, MODEL_SCHEMA, MODEL_VIEW
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.stored import StagedWrite, StoredTable
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The result of a publish attempt.

    Attributes:
        rows: The model as written: the published rows, or the staged rows if the quality gate rejected them.
        tests: The value of each data test.
        published: Whether the rows were published.
    """

    rows: DataFrame
    tests: dict[str, int]
    published: bool

    @property
    def failed_tests(self) -> list[str]:
        """The names of the tests with a non-zero result."""
        return [name for name, value in self.tests.items() if value]

    def marked_rows(self) -> DataFrame:
        """Return the rows with a boolean ``published`` column."""
        return self.rows.withColumn("published", lit(self.published))


def model_table(warehouse: Warehouse) -> StoredTable:
    """Return the published model's table, a plain Parquet directory partitioned by month."""
    return warehouse.table(MODEL_VIEW, MODEL_SCHEMA, partition_by="order_month")


def open_model(warehouse: Warehouse) -> DataFrame:
    """Read the published model and register it as the ``orders_clean`` view."""
    published = model_table(warehouse).read()
    published.createOrReplaceTempView(MODEL_VIEW)
    return published


def published_rules(warehouse: Warehouse) -> ModelRules:
    """Return the rules used to build the published model."""
    metadata = model_table(warehouse).notes()
    return ModelRules.from_json(metadata["rules"]) if metadata else DEFAULT_RULES


def publish_untested(
    orders: DataFrame, warehouse: Warehouse, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the published model without running the tests, and return it as stored."""
    return _stage_model(orders, warehouse, rules).release()


def publish(
    orders: DataFrame,
    warehouse: Warehouse,
    rules: ModelRules = DEFAULT_RULES,
    gate: bool = True,
) -> PublishResult:
    """Write the model to a staging directory, test the staged files and swap them in (write-audit-publish).

    The model is computed and written once, so readers get exactly the data that was tested. With
    ``gate`` enabled, a failed test leaves the published directory unchanged.
    """
    staged = _stage_model(orders, warehouse, rules)
    test_results = quality.data_tests(staged.rows, rules).first().asDict()
    log.info("data tests: %s", test_results)
    if gate and any(test_results.values()):
        rejected = PublishResult(staged.rows, test_results, published=False)
        log.warning(
            "withheld %s, which fails %s", staged.path, ", ".join(rejected.failed_tests)
        )
        return rejected
    published = PublishResult(staged.release(), test_results, published=True)
    log.info("published %s", warehouse.path(MODEL_VIEW))
    return published


def _stage_model(
    orders: DataFrame, warehouse: Warehouse, rules: ModelRules
) -> StagedWrite:
    # Rebalance by month; otherwise every task would write a small file to every month partition.
    by_month = rebalance_by(orders.select(*MODEL_COLUMNS), "order_month", "order_id")
    return model_table(warehouse).draft(by_month, {"rules": rules.to_json()})


def gate_report(
    result: PublishResult, rows_before: int, current_model: DataFrame
) -> DataFrame:
    """Summarize a publish attempt in one row: its status and the before, candidate and after row counts."""
    return current_model.agg(
        lit(len(result.failed_tests)).alias("failed_tests"),
        lit(result.published).alias("published"),
        lit(rows_before).cast("bigint").alias("rows_before"),
        lit(result.rows.count()).cast("bigint").alias("rows_candidate"),
        F.count("*").alias("rows_after"),
    )


def preview(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary rows. Spark stops scanning once it has enough."""
    return orders.limit(count)


def control_totals(orders: DataFrame) -> DataFrame:
    """Return monthly counts and amount totals that consumers can use to reconcile their copy of the model."""
    return orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        sum_rupees("amount_inr").alias("amount_inr"),
        count_if(col("is_late") == 1).alias("late_orders"),
        F.count(LABEL).alias("labelled_orders"),
        count_if(col(LABEL) == 1).alias("reordered_orders"),
    )
