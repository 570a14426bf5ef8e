"""Jobs that generate dirty feeds from the app's typed orders and verify that cleansing recovers the originals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderloom.plans import defects
from orderloom.plans.defects import DEFAULT_SEED
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse

# The restaurant that gets spelling variants, and the sampling weight of each variant.
SPLIT_RESTAURANT = "Dadi Vembo's Rasoi"
SPLIT_SPELLINGS = {
    "Dadi Vembo's Rasoi": 0.34,
    "DADI VEMBOS RASOI": 0.26,
    "Dadi Vembo's Rasoi - Central": 0.24,
    "dadi vembos rasoi ": 0.16,
}


def _read_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "typed_orders")


def inject_cell_defects(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Render order fields as dirty strings: blanks, mixed date formats, rupee signs, units and inconsistent case."""
    dirty_orders = defects.add_field_defects(_read_typed_orders(spark, data_dir), seed)
    return dirty_orders.select(
        "order_no", "order_id", "order_date", "area", "amount", "delivery_time"
    )


def split_name_spellings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each order's restaurant name, with four spelling variants injected for one restaurant."""
    with_variants = defects.add_spelling_variants(
        _read_typed_orders(spark, data_dir), SPLIT_RESTAURANT, SPLIT_SPELLINGS, seed
    )
    return with_variants.select("order_no", "restaurant", "restaurant_name")


def inject_double_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a feed with 2% of orders duplicated and return the row count per order."""
    table = Warehouse.open(spark, warehouse_dir).table("double_loaded_orders")
    feed = table.replace(
        defects.add_duplicates(_read_typed_orders(spark, data_dir), seed=seed)
    )
    return feed.groupBy("order_no").agg(count("*").alias("loads"))


def defect_round_trip(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a dirty CSV feed from the typed orders and return its clean model, which must match the originals."""
    feed_dir = Warehouse.open(spark, warehouse_dir).folder("messy_feed")
    return defects.round_trip(
        _read_typed_orders(spark, data_dir),
        SPLIT_RESTAURANT,
        SPLIT_SPELLINGS,
        feed_dir,
        seed,
    )
