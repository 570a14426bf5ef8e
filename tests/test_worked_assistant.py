"""Tests for the assistant reports against hand-computed results. All questions and replies are synthetic."""

from datetime import date, datetime

import pytest

from orderloom.queries import assistant
from tests.support import assert_rows_equal, replying, write_tables

COST = 0.00006


def make_model_call(
    call_id,
    reply="SELECT 1",
    user=1,
    day=(1, 1),
    question="Why?",
    latency=None,
    error=None,
    model="small",
):
    response = ("ollama", None) if reply is None else replying(reply)
    return (
        call_id,
        user,
        datetime(2026, *day),
        *response,
        model,
        question,
        latency,
        error,
    )


CALLS = [
    make_model_call(1, error="failed", latency=10),
    make_model_call(2, latency=20),
    make_model_call(2, latency=20),
    make_model_call(3, "select 1", question=" WHY? ", latency=30),
    make_model_call(4, None, latency=40),
    make_model_call(5),
    make_model_call(6),
    make_model_call(7, day=(3, 1)),
    make_model_call(8, user=None, question=None, model=None),
    make_model_call(9, None, user=2, day=(2, 1), question="How?", model="large"),
]


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("logged"), model_calls=CALLS)


def test_sql_screening_ignores_only_terminated_string_literals(run_on):
    flags_by_sql = {
        "select 'drop;' from ORDERS_CLEAN": (True, False, False, True, True),
        "select 'drop; from orders_clean": (True, True, True, True, False),
        "WITH updated AS (SELECT 1 FROM orders_clean2)": (
            True,
            False,
            False,
            False,
            False,
        ),
        "DROP VIEW orders_clean": (False, False, True, True, False),
        "": (False, False, False, False, False),
    }
    calls = [
        make_model_call(call_id, sql)
        for call_id, sql in enumerate([*flags_by_sql, *flags_by_sql, None])
    ]
    result = run_on(assistant.screen_generated_sql, model_calls=calls + calls[:1])
    assert_rows_equal(result, [(sql, 2, *flags) for sql, flags in flags_by_sql.items()])


def test_reliability_requires_at_least_five_calls(run_on):
    five_calls = [make_model_call(10 + n, model=None) for n in range(5)]
    four_calls = [make_model_call(20 + n, question="When?") for n in range(4)]
    result = run_on(
        assistant.question_reliability,
        model_calls=CALLS + five_calls + four_calls + four_calls,
    )
    assert_rows_equal(
        result, [("why?", "small", 7, 2, 2, False), ("why?", None, 5, 0, 1, True)]
    )


def test_scorecard_percentiles_are_observed_latencies(spark, logged):
    expected = [
        ("ollama", "small", 7, 1, 1, 500 / 7, 20, 40, 6 * COST / 5),
        ("ollama", None, 1, 0, 0, 100.0, None, None, COST),
        ("ollama", "large", 1, 1, 0, 0.0, None, None, None),
    ]
    assert_rows_equal(assistant.model_scorecard(spark, logged), expected)


def test_sixth_call_exceeds_daily_quota(run_on):
    expected = [
        (1, "2026-01", 6, 2250, 5 * COST, 1, 1, 50.0, 5 * COST),
        (None, "2026-01", 5, 2250, 5 * COST, 1, 0, 50.0, 5 * COST),
        (2, "2026-02", 1, 0, 0.0, 1, 0, None, 0.0),
        (1, "2026-03", 1, 450, COST, 1, 0, 100.0, 6 * COST),
    ]
    assert_rows_equal(
        run_on(
            assistant.user_monthly_spend,
            model_calls=CALLS + [make_model_call(10 + n, user=None) for n in range(4)],
        ),
        expected,
    )


def test_repeat_questions_are_counted_after_first_answer_of_day(spark, logged):
    expected = [("why?", 7, 4, 1, 6 * COST, 3 * COST), ("how?", 1, 0, 1, 0.0, 0.0)]
    assert_rows_equal(assistant.repeat_question_savings(spark, logged), expected)


def test_unapproved_queries_are_grouped_by_normalized_sql(run_on):
    queries = [
        "SELECT 1.5,'it''s' FROM orders_clean",
        "select  2 , 'b'\nfrom Orders_Clean",
        "SELECT É, a1, 'x''y",
        "SELECT ? FROM t",
    ]
    calls = [
        make_model_call(call_id, sql, user=call_id or None)
        for call_id, sql in enumerate([*queries, "select 7 from T", "", None])
    ]
    expected = [
        ("select ? , ? from orders_clean", 2, 0, 1, 2 * COST, queries[0], 1),
        ("select É , a1 , ? ' y", 1, 1, 1, COST, queries[2], 2),
        ("select ? from t", 1, 1, 1, COST, queries[3], 2),
    ]
    approved_queries = [(1, "any", "SELECT ? FROM t"), (2, "none", None)]
    assert_rows_equal(
        run_on(
            assistant.unapproved_sql_shapes,
            model_calls=calls,
            approved_queries=approved_queries,
        ),
        expected,
    )


def test_parquet_path_query_preserves_nulls_and_case(run_on):
    march_date = date(2026, 3, 7)
    order_values = [
        (march_date, "North", 10),
        (march_date, "North", 15),
        (march_date, "North", None),
        (march_date, "north", 1),
        (None, None, None),
    ]
    typed_rows = [
        (order_id, order_date, "C", area, "Fig", 1, minutes)
        for order_id, (order_date, area, minutes) in enumerate(order_values)
    ]
    expected = [
        ("North", "2026-03", 3, 12.5),
        ("north", "2026-03", 1, 1.0),
        (None, None, 1, None),
    ]
    assert_rows_equal(
        run_on(assistant.query_parquet_path, typed_orders=typed_rows), expected
    )
