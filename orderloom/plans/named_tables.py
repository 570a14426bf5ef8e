"""Register the raw table, the restaurant master and the clean model so they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions import csv_lines
from orderloom.plans import landing, mastering, model
from orderloom.plans.landing import RAW_TABLE
from orderloom.plans.mastering import MASTER_TABLE
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources import catalog
from orderloom.sources.tables import RAW_TEXT_SCHEMA
from orderloom.sources.warehouse import Warehouse

TABLE_NAMES = (RAW_TABLE, MASTER_TABLE, model.MODEL_VIEW)


def register_stored_tables(warehouse: Warehouse) -> list[str]:
    """Register the raw and master tables in the catalog, if they exist, and return their fully qualified names."""
    spark = warehouse.spark
    raw = landing.raw_table(warehouse)
    master = mastering.master_table(warehouse)
    if raw.exists():
        valid_partition_path = (
            f"{raw.folder.open()}/{raw.partition_by}={csv_lines.GOOD}"
        )
        catalog.register_table(spark, RAW_TABLE, valid_partition_path, RAW_TEXT_SCHEMA)
    if master.exists():
        catalog.register_table(spark, MASTER_TABLE, master.folder.open(), master.schema)
    database = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
    return [
        f"{database}.{table.folder.name}" for table in (raw, master) if table.exists()
    ]


def build_named_tables(
    raw_rows: DataFrame,
    aliases: DataFrame,
    warehouse: Warehouse,
    rules: ModelRules = DEFAULT_RULES,
) -> None:
    """Overwrite the raw and master tables from ``raw_rows`` and create the ``orders_clean`` view over them."""
    spark = warehouse.spark
    raw = landing.land_raw_rows(raw_rows, warehouse).raw()
    mastering.master_table(warehouse).replace(mastering.build_master(raw, aliases))
    register_stored_tables(warehouse)
    orders = model.clean_orders_from_complete_master(
        spark.table(RAW_TABLE), spark.table(MASTER_TABLE), rules
    )
    orders.createOrReplaceTempView(model.MODEL_VIEW)
