"""Tests comparing the ML models with a reference fit and baselines, and checking for temporal data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderloom.learning import delivery_time, name_matcher, reorder
from orderloom.learning.logistic import fit_logistic
from orderloom.learning.scores import compute_classification_metrics
from orderloom.plans import model
from orderloom.plans.model import LABEL
from orderloom.queries import plain_sql, predictions
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_table
from tests.support import create_df, collect_rows, run_sql

APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
JUNE = date(2026, 6, 1)


@pytest.fixture(scope="module")
def orders(spark, medium_dir):
    return materialize(
        model.labelled_orders(read_table(spark, medium_dir, "orders_raw")), "test"
    )


def collect_scores_by_id(scores):
    return {row[0]: row[-1] for row in scores.rows.collect()}


def known(scores):
    return np.array(
        [row[1:] for row in scores.rows.collect() if row[1] is not None], dtype=float
    ).T


def test_odds_ratios_match_maximum_likelihood_fit(spark, small_dir):
    columns = (
        f"1, is_late, amount_inr / 100, (order_date - DATE '2026-01-01') / 30, {LABEL}"
    )
    rows = run_sql(
        small_dir, f"SELECT {columns} FROM ({plain_sql.load('clean_orders')})"
    )[1]
    complete_rows = np.array([row for row in rows if None not in row], dtype=float)
    features = complete_rows[:, :4]
    labels = complete_rows[:, 4]
    weights = np.zeros(4)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features,
            features.T @ (labels - probabilities),
        )

    names, odds_ratios, counts = zip(
        *collect_rows(predictions.learn_reorder_drivers(spark, small_dir))
    )
    assert names == ("intercept", "is_late", "amount_100", "days_30") and set(
        counts
    ) == {len(complete_rows)}
    assert odds_ratios == pytest.approx(np.exp(weights), rel=1e-6)


@pytest.mark.parametrize(
    "examples",
    [
        [(0.0, 0.0, 0), (1.0, 1.0, 1)],
        [(0.0, 5.0, 1), (1.0, 6.0, 1)],
        [(1.0, 1.0, 0), (1.0, 1.0, 1)],
        [(0.0, math.inf, 0), (1.0, 1e308, 1), (1.0, 0.0, 0)],
    ],
    ids=["separable and collinear", "one label", "constant", "unbounded"],
)
def test_fit_terminates_on_degenerate_data(spark, examples):
    train_df = create_df(spark, "x double, y double, label int", examples)
    fitted = fit_logistic(train_df, ["x", "y"], "label")
    assert fitted.examples == len(examples) and all(
        map(math.isfinite, [fitted.intercept, *fitted.weights.values()])
    )


def test_fit_reports_non_convergence(spark, monkeypatch, caplog):
    train_df = create_df(
        spark, "x double, y int", [(0.0, 0), (0.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    )
    assert fit_logistic(train_df, ["x"], "y").converged
    monkeypatch.setattr("orderloom.learning.logistic.MAX_STEPS", 1)
    assert (
        not fit_logistic(train_df, ["x"], "y").converged
        and "has not converged" in caplog.text
    )


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    scored_df = create_df(
        spark,
        "p double, y int",
        [(0.5, 0), (0.500000001, 1), (0.2, 0), (0.2, 1), (0.9, None)],
    )
    assert compute_classification_metrics(scored_df, "y", "p") == {
        "verdicts": 4,
        "accuracy": 0.5,
        "roc_auc": 0.625,
    }


def test_forecasts_have_no_upper_bound(spark):
    rows = [(str(day), "FAR", date(2026, 5, day), 300) for day in range(1, 32)]
    slow_orders_df = create_df(
        spark,
        "source_id string, area string, order_date date, delivery_minutes int",
        rows,
    )
    assert collect_rows(
        delivery_time.predict_delivery_minutes(slow_orders_df, date(2026, 5, 31)).rows
    ) == [("31", 300, 300.0)]


def test_long_names_with_few_typos_have_high_trigram_overlap(spark):
    name, unrelated_name = (
        "".join(np.random.default_rng(seed).choice(list("abcdefghijklmnopqrst"), 1000))
        for seed in (1, 2)
    )
    mistyped_name = "".join(
        "z" if index % 90 == 0 else letter for index, letter in enumerate(name)
    )
    pairs_df = create_df(
        spark,
        "name_a string, name_b string",
        [(name, mistyped_name), (name, unrelated_name)],
    )
    mistyped_overlap, unrelated_overlap = (
        row.trigram_overlap
        for row in name_matcher.with_pair_features(pairs_df).collect()
    )
    assert mistyped_overlap > 0.9 and unrelated_overlap < 0.1


def test_correctly_classified_outlier_does_not_change_coefficients(spark):
    examples = [(0.0, 1), *[(0.0, 0)] * 3, (1.0, 0), *[(1.0, 1)] * 3, (1e9, 1)]
    fitted = fit_logistic(
        create_df(spark, "x double, label int", examples), ["x"], "label"
    )
    assert (fitted.intercept, fitted.weights["x"]) == pytest.approx(
        (-math.log(3), math.log(9))
    )


def test_reorder_model_beats_baseline_without_temporal_leakage(orders):
    scores = reorder.predict_reorder(orders, APRIL, MAY)
    labels, probabilities = known(scores)
    assert scores.quality["log_loss"] == pytest.approx(
        -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
    )
    assert scores.quality["log_loss"] < 0.97 * scores.quality["baseline_log_loss"]

    order_date = col("order_date")
    masked_df = orders.filter(order_date <= date(2026, 5, 10)).withColumn(
        LABEL, when(order_date < APRIL, col(LABEL))
    )
    early_scores = collect_scores_by_id(
        reorder.predict_reorder(masked_df.repartition(3), APRIL, MAY)
    )
    assert early_scores and early_scores.items() <= collect_scores_by_id(scores).items()


def test_delivery_model_beats_baseline_without_target_leakage(orders):
    scores = delivery_time.predict_delivery_minutes(orders, JUNE)
    actual, predicted = known(scores)
    assert scores.quality["mean_absolute_error"] == pytest.approx(
        np.abs(actual - predicted).mean()
    )
    assert (
        scores.quality["mean_absolute_error"] < 0.85 * scores.quality["baseline_error"]
    )

    masked_df = orders.withColumn(
        "delivery_minutes", when(col("order_date") < JUNE, col("delivery_minutes"))
    )
    assert collect_scores_by_id(
        delivery_time.predict_delivery_minutes(masked_df.repartition(3), JUNE)
    ) == collect_scores_by_id(scores)


def test_forecast_is_robust_to_date_and_duration_outliers(spark, orders):
    schema = "source_id string, area string, order_date date, delivery_minutes int"
    outliers_df = create_df(
        spark,
        schema,
        [("a", "OSKERBY", date(1026, 3, 7), 30), ("b", "OSKERBY", MAY, 2**31 - 1)],
    )
    valid_df = orders.select(*outliers_df.columns)
    expected = collect_scores_by_id(
        delivery_time.predict_delivery_minutes(valid_df, JUNE)
    )
    assert collect_scores_by_id(
        delivery_time.predict_delivery_minutes(valid_df.union(outliers_df), JUNE)
    ) == pytest.approx(expected, abs=0.5)


def test_name_matcher_has_high_roc_auc_and_is_symmetric(spark, medium_dir):
    reviews_df = read_table(spark, medium_dir, "name_reviews")
    scores = name_matcher.score_newer_reviews(reviews_df, MAY)
    labels, probabilities = known(scores)
    roc_auc = (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert roc_auc > 0.95
    assert scores.quality["roc_auc"] == pytest.approx(roc_auc, abs=0.005)

    swapped_df = reviews_df.withColumns(
        {"name_a": col("name_b"), "name_b": col("name_a")}
    )
    assert collect_scores_by_id(
        name_matcher.score_newer_reviews(swapped_df, MAY)
    ) == collect_scores_by_id(scores)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "ids", "low", "high"),
    [
        (
            predictions.predict_reorder,
            "source_id FROM model WHERE order_date >= '2026-05-01'",
            0,
            1,
        ),
        (
            predictions.predict_delivery_minutes,
            "source_id FROM model WHERE order_date >= '2026-06-01'",
            -1,
            121,
        ),
        (
            predictions.learn_name_matcher,
            "review_id FROM name_reviews WHERE queued_at >= '2026-05-01'",
            0,
            1,
        ),
    ],
)
def test_every_recent_row_is_scored(spark, request, tables, job, ids, low, high):
    data_dir = request.getfixturevalue(tables)
    scored_rows = collect_rows(job(spark, data_dir))
    expected = run_sql(
        data_dir, f"WITH model AS ({plain_sql.load('sequenced_orders')}) SELECT {ids}"
    )[1]
    assert sorted(row[:1] for row in scored_rows) == sorted(expected)
    assert all(low < row[-1] < high for row in scored_rows)
