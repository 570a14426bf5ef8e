"""Tests for the feed and order model jobs against hand-computed results. The malformed lines are synthetic."""

from datetime import date, datetime

from orderloom.queries import feed, orders
from orderloom.sources.csv_feed import FEED_HEADER
from tests.support import assert_rows_equal, load, make_alias_rule

JANUARY = datetime(2026, 1, 10, 12)
JUNE_15 = datetime(2026, 6, 15)
SERVED_AREAS = [("NORTH", "North"), ("FORTH", "Forth")]
HEADER = ",".join(FEED_HEADER)
FEED_FILES = {
    "a": [HEADER, ",,,,,,", ",,,,,,", "", " ", "1,2,3,4,5,6,7,8"],
    "b": ['"open,,,,,,', HEADER, "a,,,,,,2\r7"],
    "c": [HEADER],
}
FEED_LINES = [
    (name, number, text, JANUARY)
    for name, texts in FEED_FILES.items()
    for number, text in enumerate(texts, 1)
]


def test_raw_count_includes_duplicates_and_null_ids(run_on):
    assert_rows_equal(
        run_on(feed.count_raw_loads, orders_raw=[load(None), load("1"), load("1")]),
        [(3,)],
    )


def test_area_normalization_only_trims_spaces_and_uppercases(run_on):
    raw_rows = [
        load("1", area=area)
        for area in (" north", "North", "North", "\tnorth", "é", None)
    ]
    expected = [
        (" north", 1, "NORTH", 2, True),
        ("North", 2, "NORTH", 2, True),
        ("\tnorth", 1, "\tNORTH", 1, False),
        ("é", 1, "É", 1, False),
        (None, 1, None, 1, False),
    ]
    assert_rows_equal(
        run_on(feed.normalize_areas, orders_raw=raw_rows, delivery_areas=SERVED_AREAS),
        expected,
    )


def test_area_fix_is_suggested_only_for_unambiguous_match(run_on):
    raw_rows = [
        load("1", area=area)
        for area in ("Nort", "nort ", "Worth", "Nowhere", "north", None)
    ]
    expected = [("NORT", 2, "NORTH"), ("WORTH", 1, None), ("NOWHERE", 1, None)]
    assert_rows_equal(
        run_on(
            feed.suggest_area_fixes, orders_raw=raw_rows, delivery_areas=SERVED_AREAS
        ),
        expected,
    )


def test_file_audit(run_on):
    expected = [
        ("a", 6, 1, 1, 2, 2, 5, True),
        ("b", 3, 1, 0, 0, 2, 1, False),
        ("c", 1, 1, 0, 0, 0, None, True),
    ]
    assert_rows_equal(
        run_on(feed.audit_feed_files, order_feed_lines=FEED_LINES), expected
    )


def test_rejection_reasons(run_on):
    expected = [
        ("a", 5, " ", "too_few_fields"),
        ("a", 6, "1,2,3,4,5,6,7,8", "too_many_fields"),
        ("b", 1, '"open,,,,,,', "broken_quotes"),
        ("b", 3, "a,,,,,,2\r7", "line_break"),
    ]
    assert_rows_equal(
        run_on(feed.rejected_feed_lines, order_feed_lines=FEED_LINES), expected
    )


def test_failures_report_raw_values_of_deduplicated_rows_only(run_on):
    raw_rows = [
        load("1"),
        load("1 ", "soon", area="x "),
        load("2", None, area=None),
        load("3"),
        load("3", "soon"),
    ]
    expected = [
        ("1", "duplicate_id", "1"),
        ("1 ", "duplicate_id", "1 "),
        ("1 ", "unparsed_date", "soon"),
        ("1 ", "unknown_area", "x "),
        ("2", "unparsed_date", None),
    ]
    assert_rows_equal(
        run_on(
            orders.data_test_failures, orders_raw=raw_rows, delivery_areas=SERVED_AREAS
        ),
        expected,
    )


def test_quarantine_reports_first_matching_reason(run_on):
    retained_row = load("1", time=None)
    quarantine_cases = [
        (load(None, name=None), "missing_id"),
        (load("1", "2026-01-01", name=None), "missing_restaurant"),
        (retained_row, "exact_copy"),
        (load("1", time=None, at=JUNE_15), "exact_copy"),
        (load("1", area="north", time=None), "conflicting_copy"),
    ]
    result = run_on(
        orders.quarantine_dropped_loads,
        orders_raw=[retained_row, *(row for row, _ in quarantine_cases)],
    )
    assert_rows_equal(result, [(*row[:7], reason) for row, reason in quarantine_cases])


def test_duplicate_audit_compares_raw_values(run_on):
    raw_rows = [load("1"), load("1", at=JUNE_15), load("1 "), load(None), load(None)]
    raw_rows += [load("2"), load("2"), load("2", area="north", name=None)]
    expected = [
        ("1", 2, 1, "", JANUARY, JUNE_15),
        ("2", 3, 2, "area,restaurant_name", JANUARY, JANUARY),
    ]
    assert_rows_equal(run_on(orders.audit_double_loads, orders_raw=raw_rows), expected)


def test_restatements_ignore_duplicates_with_unchanged_values(run_on):
    raw_rows = [
        load("1"),
        load("2", customer="C2", amount="₹100"),
        load("3", customer="C3", amount=None),
    ]
    raw_rows += [
        load("4", "2026-02-09", at=JUNE_15),
        load("2", customer="C2", at=JUNE_15),
        load("3", customer="C3", at=JUNE_15),
    ]
    expected = [
        ("1", "relabelled", "2026-01", 0, 1),
        ("3", "corrected", "2026-01", 0, 0),
        ("4", "added", "2026-02", None, 0),
    ]
    assert_rows_equal(run_on(orders.restated_orders, orders_raw=raw_rows), expected)


def test_dashboard_distinguishes_null_group_from_subtotal(run_on):
    raw_rows = [
        load("1", time="50"),
        load("2", "2026-01-11", time="20"),
        load("3", None, None, None, amount=None, time=None),
    ]
    dated_metrics = (2, 1, 200.0, 35.0, 50.0, 50.0)
    undated_metrics = (1, 0, None, None, 0.0, 0.0)
    total_metrics = (3, 1, 200.0, 35.0, 100 / 3, 100 / 3)
    expected = [
        ("total", None, None, None, *total_metrics),
        ("restaurant", None, None, "Fig Tree", *total_metrics),
        ("month", "2026-01", None, None, *dated_metrics),
        ("month", None, None, None, *undated_metrics),
        ("area", None, "NORTH", None, *dated_metrics),
        ("area", None, None, None, *undated_metrics),
        ("month_area", "2026-01", "NORTH", None, *dated_metrics),
        ("month_area", None, None, None, *undated_metrics),
        ("month_restaurant", "2026-01", None, "Fig Tree", *dated_metrics),
        ("month_restaurant", None, None, "Fig Tree", *undated_metrics),
    ]
    assert_rows_equal(run_on(orders.dashboard_summary, orders_raw=raw_rows), expected)


def test_rule_changes_apply_to_all_stored_orders(run_on):
    raw_rows = [
        load("1", "2026-04-30", name="figtree", time="45"),
        load("2", "2026-05-15", name="Oven ", time="46"),
    ]
    result = run_on(
        orders.apply_rule_changes,
        orders_raw=raw_rows,
        restaurant_aliases=[(1, "figtree", "Fig Tree", datetime(2026, 4, 1))],
    )
    expected = [
        (
            "1",
            "1",
            date(2026, 4, 30),
            "2026-04",
            "C1",
            "NORTH",
            "Fig Tree",
            100.0,
            45,
            0,
            1,
            "figtree",
            1,
            0,
        ),
        (
            "2",
            "2",
            date(2026, 5, 15),
            "2026-05",
            "C1",
            "NORTH",
            "Oven",
            100.0,
            46,
            1,
            0,
            "Oven",
            1,
            None,
        ),
    ]
    assert_rows_equal(result, expected)


def test_rows_without_id_are_classified_as_known_lost_or_undecidable(run_on):
    expected_by_row = {
        load(None, "10/01/2026", area=None, name="figtree", amount="₹100"): (
            2,
            "known",
            2,
            " 2",
            False,
        ),
        load(None): (2, "lost", 0, None, True),
        load(None, "09/02/2026"): (2, "lost", 0, None, True),
        load(None, "2026-02-10"): (2, "lost", 0, None, False),
        load(None, "2026-01-09"): (2, "lost", 0, None, False),
        load(None, customer="C2"): (2, "lost", 0, None, False),
        load(None, "soon"): (2, "undecidable", None, None, None),
        load(None, customer=None): (2, "undecidable", None, None, None),
        load(None, name=None): (2, "undecidable", None, None, None),
    }
    raw_rows = [
        load("1", area=None),
        load(" 2", area=None),
        load("3", customer=None),
        *expected_by_row,
        *expected_by_row,
    ]
    result = run_on(
        orders.link_loads_without_id,
        orders_raw=raw_rows,
        restaurant_aliases=[make_alias_rule(1, "figtree", "Fig Tree")],
    )
    assert_rows_equal(
        result, [(*row[1:7], *outcome) for row, outcome in expected_by_row.items()]
    )
