"""Tests that defects are injected at the specified rates and are deterministic for a given seed and order record."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import desc

from orderloom.plans import defects
from orderloom.queries import defects as jobs
from orderloom.queries import plain_sql
from orderloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    write_tables,
)

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    orders = [
        (n, date(2026, 3, 7), "C1", "North", jobs.SPLIT_RESTAURANT, 340, 27)
        for n in range(ROW_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("uniform"), typed_orders=orders)


def assert_proportions(values, expected_proportions):
    counts = Counter(values)
    assert counts.keys() == expected_proportions.keys()
    for value, proportion in expected_proportions.items():
        assert abs(counts[value] - proportion * ROW_COUNT) <= 4 * math.sqrt(
            proportion * ROW_COUNT
        ), value


def test_cell_defect_rates(spark, uniform_dir):
    _, ids, order_dates, areas, amounts, delivery_times = zip(
        *collect_rows(jobs.inject_cell_defects(spark, uniform_dir))
    )
    assert_proportions([value is None for value in ids], {True: 0.008, False: 0.992})
    assert_proportions(
        order_dates, {"2026-03-07": 0.6, "07/03/2026": 0.25, "Mar 07 2026": 0.15}
    )
    assert_proportions(areas, {"NORTH": 0.12, "north ": 0.1, "North": 0.78})
    assert_proportions(amounts, {None: 0.02, "₹340": 0.43, "340.00": 0.25, "340": 0.3})
    assert_proportions(delivery_times, {None: 0.015, "27 min": 0.185, "27": 0.8})
    joint_matches = [
        order_date == "2026-03-07" and amount == "₹340"
        for order_date, amount in zip(order_dates, amounts)
    ]
    assert_proportions(joint_matches, {True: 0.6 * 0.43, False: 1 - 0.6 * 0.43})


def test_spelling_variant_rates(spark, uniform_dir):
    names = [
        row.restaurant_name
        for row in jobs.split_name_spellings(spark, uniform_dir).collect()
    ]
    spellings = [
        "Dadi Vembo's Rasoi",
        "DADI VEMBOS RASOI",
        "Dadi Vembo's Rasoi - Central",
        "dadi vembos rasoi ",
    ]
    assert_proportions(names, dict(zip(spellings, [0.34, 0.26, 0.24, 0.16])))


def test_other_restaurant_names_are_unchanged(spark, odd_dir):
    rows = jobs.split_name_spellings(spark, odd_dir).collect()
    assert all(
        row.restaurant_name == row.restaurant
        for row in rows
        if row.restaurant != jobs.SPLIT_RESTAURANT
    )


def test_pads_ids_without_truncation_and_preserves_nulls(spark):
    expected_ids = {7: "ORD-00007", -7: "ORD--0007", 1234567: "ORD-1234567"}
    dirty_df = defects.add_field_defects(
        create_df(spark, "typed_orders", [(n, *[None] * 6) for n in expected_ids]),
        blanks=False,
    )
    actual_df = dirty_df.select(
        "order_id", "order_date", "area", "amount", "delivery_time"
    )
    assert_rows_equal(
        actual_df,
        [(order_id, None, None, None, None) for order_id in expected_ids.values()],
    )


def test_feed_depends_on_seed_but_not_row_order(spark, small_dir):
    typed_df = read_table(spark, small_dir, "typed_orders")

    def count_feed_rows(orders_df, seed):
        return Counter(
            collect_rows(
                defects.generate_dirty_feed(
                    orders_df, jobs.SPLIT_RESTAURANT, jobs.SPLIT_SPELLINGS, seed
                )
            )
        )

    assert (
        count_feed_rows(typed_df, 2)
        != count_feed_rows(typed_df, 1)
        == count_feed_rows(
            typed_df.repartition(5).sortWithinPartitions(desc("order_no")), 1
        )
    )


def test_double_loads_are_exact_duplicates_of_one_order_in_fifty(
    spark, odd_dir, warehouse
):
    typed_rows = collect_rows(read_table(spark, odd_dir, "typed_orders"))
    load_counts = Counter(
        row.loads
        for row in jobs.inject_double_loads(spark, odd_dir, warehouse.root).collect()
    )
    assert load_counts == {
        2: len(typed_rows) // 50,
        1: len(typed_rows) - len(typed_rows) // 50,
    }
    assert_rows_equal(
        warehouse.table("double_loaded_orders").read().distinct(), typed_rows
    )


def test_round_trip_matches_sql_with_custom_seed(spark, odd_dir):
    assert_matches_sql(
        jobs.defect_round_trip(spark, odd_dir, seed=5),
        odd_dir,
        plain_sql.load("defect_round_trip"),
    )
