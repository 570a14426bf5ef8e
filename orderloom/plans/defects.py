"""Generate a dirty feed with known defect rates from typed orders, to test cleansing at any scale.

Defect injection is deterministic: it depends only on the seed, the column and ``order_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    explode,
    format_string,
    lit,
    lower,
    sequence,
    upper,
    when,
)

from orderloom.functions.draws import uniform, weighted_choice
from orderloom.functions.text import null_if_empty, standard_area
from orderloom.operators.sampling import flag_one_in
from orderloom.plans import model
from orderloom.sources import csv_feed
from orderloom.sources.stored import OutputFolder
from orderloom.sources.tables import RAW_TEXT_COLUMNS

DEFAULT_SEED = 42

# Formats and sampling weights for each field of a dirty feed. BLANK leaves the field empty.
BLANK = None
ID_FORMAT_WEIGHTS = {BLANK: 0.008, "ORD-%05d": 0.992}
DATE_FORMAT_WEIGHTS = {"yyyy-MM-dd": 0.60, "dd/MM/yyyy": 0.25, "MMM dd yyyy": 0.15}
AMOUNT_FORMAT_WEIGHTS = {BLANK: 0.02, "₹%d": 0.43, "%d.00": 0.25, "%d": 0.30}
DELIVERY_TIME_FORMAT_WEIGHTS = {BLANK: 0.015, "%d min": 0.185, "%d": 0.80}
AREA_FORMAT_WEIGHTS = {"upper": 0.12, "lower_padded": 0.10, "unchanged": 0.78}
ORDERS_PER_DUPLICATE = 50


def add_field_defects(
    orders: DataFrame, seed: int = DEFAULT_SEED, blanks: bool = True
) -> DataFrame:
    """Add or replace ``order_id``, ``order_date``, ``area``, ``amount`` and ``delivery_time`` as dirty strings.

    Nulls are preserved. With ``blanks=False`` the defects are lossless, so cleansing can restore every value.
    """

    def apply_random_format(
        field: str,
        weights: Mapping[str | None, float],
        formatter: Callable[[str], Column],
    ) -> Column:
        options = [
            (formatter(fmt), weight)
            for fmt, weight in weights.items()
            if fmt is not BLANK
        ]
        if blanks and BLANK in weights:
            options.append((lit(None), weights[BLANK]))
        return weighted_choice(uniform(seed, field, "order_no"), options)

    def make_number_formatter(column: str) -> Callable[[str], Column]:
        return lambda fmt: when(col(column).isNotNull(), format_string(fmt, column))

    area = col("area")
    lower_padded = concat(lower(area), lit(" "))
    if not blanks:
        # Lowercasing is not reversible for a few characters, such as the dotted capital I.
        lower_padded = when(
            standard_area(lower_padded) == standard_area(area), lower_padded
        ).otherwise(area)
    area_variants = {
        "upper": upper(area),
        "lower_padded": lower_padded,
        "unchanged": area,
    }
    format_specs = {
        "order_id": (ID_FORMAT_WEIGHTS, make_number_formatter("order_no")),
        "order_date": (DATE_FORMAT_WEIGHTS, lambda fmt: date_format("order_date", fmt)),
        "area": (AREA_FORMAT_WEIGHTS, area_variants.get),
        "amount": (AMOUNT_FORMAT_WEIGHTS, make_number_formatter("amount_inr")),
        "delivery_time": (
            DELIVERY_TIME_FORMAT_WEIGHTS,
            make_number_formatter("delivery_minutes"),
        ),
    }
    return orders.withColumns(
        {
            field: apply_random_format(field, weights, formatter)
            for field, (weights, formatter) in format_specs.items()
        }
    )


def add_spelling_variants(
    orders: DataFrame,
    restaurant: str,
    spellings: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``restaurant_name``, sampled from the weighted ``spellings`` for ``restaurant`` and unchanged for others."""
    options = [(lit(spelling), weight) for spelling, weight in spellings.items()]
    spelling = weighted_choice(uniform(seed, "restaurant_name", "order_no"), options)
    name = col("restaurant")
    return orders.withColumn(
        "restaurant_name", when(name == restaurant, spelling).otherwise(name)
    )


def add_duplicates(
    orders: DataFrame,
    orders_per_duplicate: int = ORDERS_PER_DUPLICATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows, with exactly ``count // orders_per_duplicate`` of them duplicated once."""
    flagged = flag_one_in(
        orders, ["order_no"], orders_per_duplicate, seed, "loaded_twice"
    )
    copy_indices = sequence(lit(0), col("loaded_twice").cast("int"))
    return flagged.withColumn("load", explode(copy_indices)).select(*orders.columns)


def generate_dirty_feed(
    orders: DataFrame,
    restaurant: str,
    spellings: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    blanks: bool = True,
) -> DataFrame:
    """Generate the seven raw text columns with every defect type. Empty strings are treated as null, as in CSV."""
    normalized = orders.withColumns(
        {name: null_if_empty(name) for name in ("customer_id", "area", "restaurant")}
    )
    with_duplicates = add_duplicates(normalized, seed=seed)
    return add_field_defects(
        add_spelling_variants(with_duplicates, restaurant, spellings, seed),
        seed,
        blanks,
    ).select(*RAW_TEXT_COLUMNS)


def build_variant_aliases(
    spark: SparkSession, restaurant: str, spellings: Mapping[str, float]
) -> DataFrame:
    """Build alias rules that map each spelling variant back to ``restaurant``."""
    numbered = spark.tvf.posexplode(lit(list(spellings))).toDF("rule_id", "alias_name")
    return numbered.withColumn("golden_name", lit(restaurant))


def round_trip(
    orders: DataFrame,
    restaurant: str,
    spellings: Mapping[str, float],
    feed_folder: OutputFolder,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject defects other than blanks, write the orders as CSV, then read them back and clean them.

    If cleansing is correct, the resulting model matches the original typed values for any seed.
    """
    spark = orders.sparkSession
    files = csv_feed.write_feed(
        generate_dirty_feed(orders, restaurant, spellings, seed, blanks=False),
        feed_folder,
    )
    return model.clean_orders(
        csv_feed.read_feed(spark, files),
        build_variant_aliases(spark, restaurant, spellings),
    )
