"""Tests for the clean orders model and its reports, using a feed small enough to verify by hand."""

from datetime import date

import pytest

from orderloom.plans import (
    delivery,
    mastering,
    model,
    profiling,
    quality,
    reorders,
    revenue,
)
from orderloom.queries import orders
from orderloom.settings import ModelRules
from tests.support import (
    assert_rows_equal,
    create_df,
    load,
    collect_rows,
    make_alias_rule,
)

RAW_ORDERS = [
    load("A1", "2026-01-10", "C1", "North", "Fig Tree", "₹300", "45"),
    load("A1", "2026-01-10", "C1", "North", "Fig Tree", "₹300", "45"),
    load("A2", "09/02/2026", "C1", "NORTH", "FIGTREE", "200.00", "46 min"),
    load("A3", "Mar 12 2026", "C1", "north ", "figtree ", None, None),
    load(None, "2026-03-15", "C1", "North", "Clay Oven", "500", "30"),
    load("B1", "2026-05-31", "C2", "South", "Fig Tree - Pier", "150", "60"),
    load("B2", "31/05/2026", "C2", "South", "Clay Oven", "₹250", "20 min"),
    load("B3", "Jun 01 2026", "C2", "SOUTH", "Rice Boat", None, "50"),
    load("X1", "31/02/2026", "C3", "North", "Leaf Bar", "n/a", "soon"),
    load("A1 ", "2026-04-01", "C4", "North", "Leaf Bar", "90", "25"),
    load("X2", "2026-04-02", "C5", "North", None, "70", "25"),
]
EXPECTED_MODEL_ROWS = [
    ("A1", date(2026, 1, 10), "2026-01", "C1", "NORTH", "Fig Tree", 300.0, 45, 0, 1),
    ("A2", date(2026, 2, 9), "2026-02", "C1", "NORTH", "Fig Tree", 200.0, 46, 1, 0),
    ("A3", date(2026, 3, 12), "2026-03", "C1", "NORTH", "Fig Tree", None, None, 0, 0),
    ("B1", date(2026, 5, 31), "2026-05", "C2", "SOUTH", "Fig Tree", 150.0, 60, 1, 1),
    ("B2", date(2026, 5, 31), "2026-05", "C2", "SOUTH", "Clay Oven", 250.0, 20, 0, 1),
    ("B3", date(2026, 6, 1), "2026-06", "C2", "SOUTH", "Rice Boat", None, 50, 1, None),
    ("X1", None, None, "C3", "NORTH", "Leaf Bar", None, None, 0, 0),
    ("A1", date(2026, 4, 1), "2026-04", "C4", "NORTH", "Leaf Bar", 90.0, 25, 0, 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(spark, "orders_raw", RAW_ORDERS)


@pytest.fixture(scope="module")
def aliases(spark):
    rules = [
        make_alias_rule(2, "figtree", "Wrong"),
        make_alias_rule(1, " FigTree", "Fig Tree"),
        make_alias_rule(3, "fig tree - pier", "Fig Tree"),
    ]
    return create_df(spark, "restaurant_aliases", rules)


@pytest.fixture(scope="module")
def clean(spark):
    return create_df(spark, model.MODEL_SCHEMA, EXPECTED_MODEL_ROWS)


def collect_labels(spark, raw_rows, rules=ModelRules()):
    labelled_df = model.labelled_orders(create_df(spark, "orders_raw", raw_rows), rules)
    return dict(labelled_df.select("source_id", model.LABEL).collect())


def test_clean_model(raw, aliases):
    assert_rows_equal(model.clean_orders(raw, aliases), EXPECTED_MODEL_ROWS)


def test_model_is_unaffected_by_duplicates_and_repartitioning(raw, aliases):
    assert_rows_equal(
        model.clean_orders(raw.union(raw).repartition(5), aliases), EXPECTED_MODEL_ROWS
    )


def test_prebuilt_master_produces_same_model(raw, aliases):
    assert_rows_equal(
        model.clean_orders_from_master(raw, mastering.build_master(raw, aliases)),
        EXPECTED_MODEL_ROWS,
    )


def test_rows_unmatched_in_master_do_not_count_as_reorders(spark):
    master_df = create_df(
        spark,
        "source_name string, golden_name string",
        [("Fig Tree", "Fig"), (None, "Nameless")],
    )
    raw_df = create_df(
        spark,
        "orders_raw",
        [load("1"), load("2", name="New Place"), load("3", name=None)],
    )
    clean_df = model.clean_orders_from_master(raw_df, master_df)
    assert collect_rows(clean_df.select("order_id", "restaurant", model.LABEL)) == [
        ("1", "Fig", 0)
    ]


def test_deduplication_keeps_first_valid_row_sorted_ascending_nulls_last(spark):
    duplicates = [
        load("1", None),
        load("1", amount=None),
        load("1", amount="9"),
        load("1", amount="10"),
    ]
    deduplicated_df = model.deduplicate_raw_orders(
        create_df(
            spark, "orders_raw", [*duplicates, load("1", "01/01/2026", name=None)]
        )
    )
    assert collect_rows(deduplicated_df.select("order_date", "amount")) == [
        ("2026-01-10", "10")
    ]


def test_same_day_orders_are_sorted_by_trimmed_then_raw_id(spark):
    raw_rows = [
        load(" B", customer=None),
        load("A", customer=None),
        load("B", customer=None),
        load("C", None, None),
    ]
    assert collect_labels(spark, raw_rows) == {"A": 1, " B": 1, "B": 0, "C": 0}


def test_labels_with_custom_horizon_and_inferred_cutoff(spark):
    order_dates = {
        "1": "2026-01-01",
        "2": "2026-01-08",
        "3": "2026-01-16",
        "4": "2026-01-23",
    }
    rules = ModelRules(reorder_days=7, label_cutoff=None)
    assert collect_labels(
        spark, [load(*order) for order in order_dates.items()], rules
    ) == {"1": 1, "2": 0, "3": 1, "4": None}


def test_defect_profile_and_data_quality_checks(raw, clean):
    assert collect_rows(profiling.profile_defects(raw)) == [(1, 2, 2, 3, 3, 2, 5)]
    assert collect_rows(quality.data_tests(clean)) == [(0, 1, 1, -6)]


def test_name_matching_corrects_top_restaurant_by_revenue(raw, aliases):
    raw_ranking = collect_rows(revenue.by_raw_name(raw))
    assert raw_ranking[:2] == [("Clay Oven", 2, 750), ("Fig Tree", 2, 600)]
    assert raw_ranking[-3:] == [
        (None, 1, 70),
        ("Rice Boat", 1, None),
        ("figtree ", 1, None),
    ]
    expected_ranking = [
        ("Fig Tree", 5, 950),
        ("Clay Oven", 2, 750),
        ("Leaf Bar", 2, 90),
        ("Rice Boat", 1, None),
    ]
    assert collect_rows(revenue.by_golden_name(raw, aliases)) == expected_ranking


def test_master_is_sorted_by_golden_then_source_name(raw, aliases):
    source_names = [
        row.source_name
        for row in mastering.sort_master(mastering.build_master(raw, aliases)).collect()
    ]
    assert source_names == [
        "Clay Oven",
        "FIGTREE",
        "Fig Tree",
        "Fig Tree - Pier",
        "figtree ",
        "Leaf Bar",
        "Rice Boat",
        None,
    ]


def test_reports_return_rows_in_expected_order(clean):
    expected_trend = [
        ("2026-01", 100),
        ("2026-02", 0),
        ("2026-03", 0),
        ("2026-04", 0),
        ("2026-05", 100),
        (None, 0),
    ]
    assert collect_rows(reorders.trend(clean)) == expected_trend
    assert collect_rows(delivery.lateness_by_area(clean)) == [
        ("SOUTH", 43.3, 66.7),
        ("NORTH", 38.7, 20.0),
    ]
    assert collect_rows(delivery.most_late_areas(clean, 1)) == [("SOUTH", 2)]
    assert collect_rows(delivery.area_trend(clean, " south ")) == [
        ("2026-05", 40),
        ("2026-06", 50),
    ]
    assert collect_rows(revenue.top_restaurants(clean, 2)) == [
        ("Fig Tree", 650),
        ("Clay Oven", 250),
    ]
    assert_rows_equal(
        reorders.by_lateness(clean),
        [("Late (over 45 min)", 2, 50.0), ("On time", 5, 40.0)],
    )


def test_model_is_registered_as_view(spark, small_dir):
    clean_df = orders.clean_orders(spark, small_dir)
    assert spark.table("orders_clean").sameSemantics(clean_df)


def test_constant_dates_or_durations_have_no_trend_across_partitions(spark):
    groups = [(f"{count}", count) for count in range(2, 120)]
    constant_date_rows = [
        (f"day {area}", date(2026, 3, 7), 20 + n)
        for area, count in groups
        for n in range(count)
    ]
    constant_duration_rows = [
        (f"time {area}", date(2026, 3, 1 + n % 28), 29)
        for area, count in groups
        for n in range(count)
    ]
    df = create_df(
        spark,
        "area string, order_date date, delivery_minutes int",
        constant_date_rows + constant_duration_rows,
    )
    for area, _, slope, correlation in delivery.slowing_areas(
        df.repartition(3)
    ).collect():
        assert (slope, correlation) == (None if area.startswith("day") else 0.0, None)
