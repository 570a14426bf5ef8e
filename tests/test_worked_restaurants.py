"""Tests for the restaurant master data jobs against hand-computed results."""

from datetime import datetime

from orderloom.queries import restaurants
from tests.support import assert_rows_equal, load, make_alias_rule

APRIL_1 = datetime(2026, 4, 1)
SIMILAR_NAME_ORDERS = [
    load("1", name=name)
    for name in (
        "Fig",
        "Fig - East",
        "Figs",
        "Figs",
        "fogs",
        "fogs",
        "Oven",
        "?",
        "!",
        None,
    )
]


def test_stale_master_matches_only_exact_previously_loaded_names(run_on):
    raw_rows = [load("1"), load("2", at=APRIL_1), load("3", name=None, amount="n/a")]
    raw_rows += [
        load(None, name="fig tree", at=APRIL_1),
        load("4", name="fig tree", amount="0.5", at=datetime(2026, 5, 1)),
    ]
    expected = [
        ("fig tree", 2, 100.5, APRIL_1),
        (None, 1, None, datetime(2026, 1, 10, 12)),
    ]
    assert_rows_equal(
        run_on(restaurants.stale_master_losses, orders_raw=raw_rows), expected
    )


def test_ties_share_rank_and_null_revenue_ranks_last(run_on):
    revenue_by_name = {
        "a1": "60",
        "a2": "50",
        "B": "100",
        "C": "100.2",
        "D": None,
        None: "999",
    }
    raw_rows = [
        load("1", name=name, amount=amount) for name, amount in revenue_by_name.items()
    ]
    result = run_on(
        restaurants.revenue_rank_shift,
        orders_raw=raw_rows,
        restaurant_aliases=[
            make_alias_rule(1, "a1", "A"),
            make_alias_rule(2, "a2", "A"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("A", 110.0, 2, 3, 1, 2),
            ("B", 100.0, 1, 1, 2, -1),
            ("C", 100.0, 1, 1, 2, -1),
            ("D", None, 1, 5, 4, 1),
        ],
    )


def test_each_raw_row_is_reconciled_under_its_own_restaurant_name(run_on):
    raw_rows = [
        load("1"),
        load("1"),
        load(None, amount="7"),
        load("1", name="Oven", amount=None),
        load("2", name=None),
    ]
    expected = [
        ("Fig Tree", 3, 1, 1, 1, 207.0, 7.0, 100.0, 100.0),
        ("Oven", 1, 0, 1, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        run_on(restaurants.revenue_reconciliation, orders_raw=raw_rows), expected
    )


def test_alias_rule_audit(run_on):
    rules = [
        make_alias_rule(2, "fig", "Fig"),
        make_alias_rule(3, " FIG", "Fig"),
        make_alias_rule(4, "fig", "fig"),
        make_alias_rule(1, "oven", "Oven"),
    ]
    raw_rows = [load("1", name=name) for name in ("Fig ", "fig", "fig", "\toven", None)]
    expected = [
        (1, "oven", 1, "unused", 0, 0),
        (2, "fig", 2, "active", 2, 3),
        (3, "fig", 2, "redundant", 2, 3),
        (4, "fig", 2, "contradicting", 2, 3),
    ]
    assert_rows_equal(
        run_on(
            restaurants.audit_alias_rules, orders_raw=raw_rows, restaurant_aliases=rules
        ),
        expected,
    )


def test_alias_chains_resolve_to_fixed_point_or_report_cycle(run_on):
    alias_pairs = [
        ("a", "b"),
        ("b", "c "),
        ("c", "C"),
        ("A", "ignored"),
        ("into", "x"),
        ("x", "y"),
        ("y", "X"),
    ]
    expected = [
        ("a", "b", "C", 2, False),
        ("b", "c ", "C", 1, False),
        ("c", "C", "C", 0, False),
        ("into", "x", None, None, True),
        ("x", "y", None, None, True),
        ("y", "X", None, None, True),
    ]
    rules = [
        make_alias_rule(rule_id, *pair) for rule_id, pair in enumerate(alias_pairs)
    ]
    assert_rows_equal(
        run_on(restaurants.resolve_alias_chains, restaurant_aliases=rules), expected
    )


def test_clusters_are_transitive_and_break_ties_by_code_point(run_on):
    expected = [
        (name, row_count, "Figs", 4, 6)
        for name, row_count in {"Fig": 1, "Fig - East": 1, "Figs": 2, "fogs": 2}.items()
    ]
    expected += [(name, 1, name, 1, 1) for name in ("Oven", "?", "!")]
    assert_rows_equal(
        run_on(restaurants.cluster_golden_names, orders_raw=SIMILAR_NAME_ORDERS),
        expected,
    )


def test_proposed_rules_update_conflicting_rule(run_on):
    result = run_on(
        restaurants.propose_alias_rules,
        orders_raw=SIMILAR_NAME_ORDERS,
        restaurant_aliases=[make_alias_rule(5, "fig", "FIG")],
    )
    assert_rows_equal(
        result,
        [
            ("fig", "Figs", 5, 1),
            ("fig - east", "Figs", None, 1),
            ("fogs", "Figs", None, 2),
        ],
    )


def test_similar_name_cores_row_count_is_independent_of_branch_count(run_on):
    branch_rows = [load("1", name=f"Fig - {number}") for number in range(1000)]
    expected = [
        ("fig", "fig", 0, 1002, 1002, 1002, 1002, "Fig", "Fig"),
        ("fig", "figs", 1, 1002, 1, 1002, 2, "Fig", "Figs"),
        ("figs", "fogs", 1, 1, 1, 2, 2, "Figs", "fogs"),
    ]
    assert_rows_equal(
        run_on(
            restaurants.similar_name_cores, orders_raw=SIMILAR_NAME_ORDERS + branch_rows
        ),
        expected,
    )


def test_name_matching_is_evaluated_against_majority_vote(run_on):
    votes = [
        ("Figs", "Fig", 1),
        ("Fig", "Figs", 1),
        ("Fig", "Figs", 0),
        ("Fig", "fogs", 1),
        ("Figs", "Figs", 0),
    ]
    votes += [("new", "Oven", 0), ("x", "y", 0), ("y", "x", 1), ("open", "pair", None)]
    reviews = [(review_id, *vote, APRIL_1) for review_id, vote in enumerate(votes)]
    expected = [
        ("Fig", "Figs", 2, 1, "Fig", "Fig", "right_merge", 3),
        ("Fig", "fogs", 1, 0, "Fig", "fogs", "missed_merge", 3),
        ("Figs", "Figs", 0, 1, "Fig", "Fig", "wrong_merge", 2),
        ("Oven", "new", 0, 1, "Oven", "new", "right_split", 1),
        ("x", "y", 1, 1, "x", "y", "disputed", 0),
    ]
    tables = {
        "name_reviews": reviews,
        "orders_raw": SIMILAR_NAME_ORDERS,
        "restaurant_aliases": [make_alias_rule(1, "figs", "Fig")],
    }
    assert_rows_equal(run_on(restaurants.audit_name_matching, **tables), expected)
