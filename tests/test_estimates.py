"""Tests comparing samples and approximate aggregates with exact results."""

from collections import Counter, defaultdict

import pytest

from orderloom.queries import delivery, feed, plain_sql, retention
from orderloom.sources.tables import RAW_TEXT_COLUMNS
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_rows(data_dir):
    return run_sql(data_dir, "SELECT * EXCLUDE (loaded_at) FROM orders_raw")[1]


def read_clean_rows(data_dir, columns):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({plain_sql.load('clean_orders')})"
    )[1]


def test_sample_is_subset_of_source_rows(spark, data_dir):
    rows = read_raw_rows(data_dir)
    sample = collect_rows(feed.sample_raw_orders(spark, data_dir))
    assert len(sample) == min(10, len(rows)) and Counter(sample) <= Counter(rows)


def test_column_profile(spark, data_dir):
    rows = read_raw_rows(data_dir)
    profiles = feed.approx_column_profile(spark, data_dir).collect()
    assert tuple(profile.column_name for profile in profiles) == RAW_TEXT_COLUMNS
    for column_index, profile in enumerate(profiles):
        non_null_values = [
            row[column_index] for row in rows if row[column_index] is not None
        ]
        assert profile.null_cells == len(rows) - len(non_null_values)
        assert profile.padded_cells == sum(
            value != value.strip(" ") for value in non_null_values
        )
        assert profile.max_length == max(map(len, non_null_values), default=None)
        assert profile.approx_distinct == pytest.approx(
            len(set(non_null_values)), rel=0.03
        )


def test_frequent_values(spark, data_dir):
    rows = read_raw_rows(data_dir)
    profiled_columns = ("order_id", "customer_id", "restaurant_name")
    exact_counts = Counter(
        cell
        for row in rows
        for cell in zip(RAW_TEXT_COLUMNS, row)
        if cell[0] in profiled_columns and cell[1] is not None
    )
    approx_counts = {
        (column, value): count
        for column, value, count in feed.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= approx_counts.keys()
    for cell, count in approx_counts.items():
        assert exact_counts[cell] >= 0.005 * len(rows) and abs(
            count - exact_counts[cell]
        ) <= 0.0025 * len(rows)


def test_delivery_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for area, month, minutes in read_clean_rows(
        data_dir, "area, order_month, delivery_minutes"
    ):
        if minutes is not None:
            groups[area, month].append(minutes)
    result = collect_rows(delivery.approx_delivery_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for area, month, order_count, *estimates in result:
        durations = groups[area, month]
        assert order_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations
            assert (
                sum(duration <= estimate for duration in durations)
                >= (quantile - 0.01) * order_count
            )
            assert (
                sum(duration < estimate for duration in durations)
                <= (quantile + 0.01) * order_count
            )


def test_active_customers(spark, data_dir):
    daily_customers = defaultdict(lambda: defaultdict(list))
    for area, day, customer_id in read_clean_rows(
        data_dir, "area, order_date, customer_id"
    ):
        if day is not None and customer_id is not None:
            daily_customers[area][day].append(customer_id)
    result = collect_rows(retention.approx_active_customers(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(
        (area, day) for area in daily_customers for day in daily_customers[area]
    )
    for area, window_end, order_count, estimate in result:
        customers = [
            customer
            for day, ids in daily_customers[area].items()
            if 0 <= (window_end - day).days < 30
            for customer in ids
        ]
        assert order_count == len(customers)
        assert estimate == pytest.approx(len(set(customers)), rel=0.03)
