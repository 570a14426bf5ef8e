"""Models trained on earlier rows and used to score later ones. Each logs its holdout metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import delivery_time, name_matcher, reorder
from orderloom.plans import model
from orderloom.sources.tables import read_table


def learn_reorder_drivers(
    spark: SparkSession, data_dir: str, origin: date = date(2026, 1, 1)
) -> DataFrame:
    """Estimate reorder odds ratios for lateness, price and elapsed time."""
    return reorder.odds_ratios(
        model.labelled_orders(read_table(spark, data_dir, "orders_raw")), origin
    )


def predict_reorder(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2026, 4, 1),
    score_from: date = date(2026, 5, 1),
) -> DataFrame:
    """Predict the probability that the customer reorders within 30 days of each recent order."""
    orders = model.labelled_orders(read_table(spark, data_dir, "orders_raw"))
    return reorder.predict_reorder(orders, train_before, score_from).reported(
        "reorder model"
    )


def predict_delivery_minutes(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 6, 1)
) -> DataFrame:
    """Predict the delivery time of each recent order, and use it to impute missing values."""
    orders = model.parsed_orders(read_table(spark, data_dir, "orders_raw"))
    return delivery_time.predict_delivery_minutes(orders, train_before).reported(
        "delivery time model"
    )


def learn_name_matcher(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict the match probability of each newer restaurant name pair in the steward review queue."""
    reviews = read_table(spark, data_dir, "name_reviews")
    return name_matcher.score_newer_reviews(reviews, train_before).reported(
        "name matcher"
    )
