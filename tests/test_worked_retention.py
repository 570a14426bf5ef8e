"""Tests for the delivery and retention reports against hand-computed results for a small order history."""

from datetime import date

import pytest

from orderloom.queries import delivery, retention
from tests.support import assert_rows_equal, load, write_tables

ORDER_HISTORY = [
    load("a1", "2026-01-01", "A", time="45"),  # Reordered after 30 days
    load(
        "a2", "2026-01-31", "A", time="46", amount="199"
    ),  # Late delivery; reordered after 31 days
    load(
        "a3", "2026-03-03", "A", time="60", amount=None
    ),  # Late delivery; customer's last dated order
    load("b1", "2026-02-10", "B", time=None, amount="-1"),  # Reordered the same day
    load("b2", "2026-02-10", "B", time="50"),  # Late delivery; reordered after 111 days
    load(
        "b3", "2026-06-01", "B", time="50"
    ),  # After the cutoff; latest order in the dataset
    load("b3", "2026-06-01", "B", time="50"),
    load("a4", None, "A", area=None, time="30"),
]


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), orders_raw=ORDER_HISTORY)


def test_month_over_month_change_requires_previous_calendar_month(spark, history):
    expected = [
        ("NORTH", "2026-01", 2, 45.5, 50.0, None),
        ("NORTH", "2026-02", 2, 50.0, 50.0, 4.5),
        ("NORTH", "2026-03", 1, 60.0, 100.0, 10.0),
        ("NORTH", "2026-06", 1, 50.0, 100.0, None),
    ]
    assert_rows_equal(delivery.area_month_lateness(spark, history), expected)


def test_reorder_drop_is_decomposed_using_baseline_month_rate_gap(
    spark, history, run_on
):
    expected = [
        ("2026-01", 2, 50.0, 50.0, 0.0, 0.0, 0.0),
        ("2026-02", 2, 50.0, 50.0, 0.0, 0.0, 0.0),
        ("2026-03", 1, 100.0, 0.0, -50.0, -50.0, 0.0),
    ]
    assert_rows_equal(retention.reorder_drop_breakdown(spark, history), expected)
    assert_rows_equal(
        run_on(retention.reorder_drop_breakdown, orders_raw=ORDER_HISTORY[:1]),
        [("2026-01", 1, 0.0, 0.0, 0.0, None, None)],
    )


def test_reorder_by_factor_floors_price_bands_and_keeps_nulls(spark, history):
    expected = [
        ("restaurant", "Fig Tree", 3, 3, 0.0, 200 / 3),
        ("area", "NORTH", 3, 2, 0.0, 100.0),
        ("area", None, 0, 1, None, 0.0),
        ("price_band", "100", 2, 2, 0.0, 50.0),
        ("price_band", "-100", 0, 1, None, 100.0),
        ("price_band", None, 1, 0, 0.0, None),
    ]
    assert_rows_equal(retention.reorder_by_factor(spark, history), expected)


def test_late_thresholds_are_exclusive_and_null_times_count_as_on_time(spark, history):
    expected = [(threshold, 4, 2, 25.0, 50.0) for threshold in (30, 35, 40)]
    expected += [
        (45, 3, 3, 0.0, 200 / 3),
        (50, 1, 5, 0.0, 40.0),
        (55, 1, 5, 0.0, 40.0),
        (60, 0, 6, None, 100 / 3),
    ]
    assert_rows_equal(retention.late_threshold_sweep(spark, history), expected)


def test_reorder_horizons_include_last_day(spark, history, run_on):
    expected = []
    for horizon_days, cutoff, january_reorders in [
        (7, (5, 25), 0),
        (14, (5, 18), 0),
        (30, (5, 2), 1),
        (60, (4, 2), 2),
    ]:
        monthly_metrics = [
            ("2026-01", 2, january_reorders, 50.0 * january_reorders),
            ("2026-02", 2, 1, 50.0),
            ("2026-03", 1, 0, 0.0),
        ]
        expected += [
            (horizon_days, month, date(2026, *cutoff), *metrics)
            for month, *metrics in monthly_metrics
        ]
    assert_rows_equal(retention.reorder_horizon_sweep(spark, history), expected)
    boundary_result = run_on(
        retention.reorder_horizon_sweep,
        orders_raw=[load("1", customer=None), load("2", "2026-01-17", None)],
    )
    assert_rows_equal(boundary_result, [(7, "2026-01", date(2026, 1, 10), 1, 1, 100.0)])


def test_next_order_gaps_sort_null_dates_last(spark, history):
    expected = [
        ("a1", "A", date(2026, 1, 1), 1, date(2026, 1, 31), 30),
        ("a2", "A", date(2026, 1, 31), 2, date(2026, 3, 3), 31),
        ("a3", "A", date(2026, 3, 3), 3, None, None),
        ("a4", "A", None, 4, None, None),
        ("b1", "B", date(2026, 2, 10), 1, date(2026, 2, 10), 0),
        ("b2", "B", date(2026, 2, 10), 2, date(2026, 6, 1), 111),
        ("b3", "B", date(2026, 6, 1), 3, None, None),
    ]
    assert_rows_equal(retention.next_order_gaps(spark, history), expected)


def test_reorder_curve_counts_orders_at_risk_until_censored(spark, history):
    on_time_curve = [
        (2, 1, 50.0),
        *[(1, 0, 50.0)] * 29,
        (1, 1, 100.0),
        *[(0, 0, 100.0)] * 30,
    ]
    late_curve = [
        (4, 0, 0.0),
        *[(3, 0, 0.0)] * 30,
        (3, 1, 100 / 3),
        *[(2, 0, 100 / 3)] * 29,
    ]
    expected = [
        (is_late, day, *point)
        for is_late, curve in enumerate([on_time_curve, late_curve])
        for day, point in enumerate(curve)
    ]
    assert_rows_equal(retention.time_to_reorder_curve(spark, history), expected)


def test_cohort_assignment_uses_first_of_same_day_orders(run_on):
    extra_rows = [
        load("c2", "2026-01-20", "C", time="90"),
        load("c1", "2026-01-20", "C"),
        load("n", customer=None),
    ]
    expected = [
        ("2026-01", 0, 0, 2, 2, 100.0),
        ("2026-01", 0, 2, 2, 1, 50.0),
        ("2026-02", 0, 0, 1, 1, 100.0),
        ("2026-02", 0, 4, 1, 1, 100.0),
    ]
    assert_rows_equal(
        run_on(retention.cohort_retention, orders_raw=ORDER_HISTORY + extra_rows),
        expected,
    )


def test_lapsed_customers_have_last_order_on_or_before_cutoff(run_on):
    extra_rows = [
        load("c", "2026-05-31", "C", amount=None, time="46"),
        load("n", customer=None, time="90"),
    ]
    expected = [
        ("A", date(2026, 3, 3), "NORTH", "Fig Tree", 60, 3, 2, 299.0),
        ("C", date(2026, 5, 31), "NORTH", "Fig Tree", 46, 1, 1, None),
    ]
    assert_rows_equal(
        run_on(retention.lapsed_after_late, orders_raw=ORDER_HISTORY + extra_rows),
        expected,
    )
