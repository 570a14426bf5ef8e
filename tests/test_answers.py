"""Tests for answering logged questions with approved templates. All replies, including malicious ones, are synthetic."""

import json
from collections import defaultdict

import duckdb
import pytest

from orderloom.plans import answers, approvals, model
from orderloom.queries import assistant
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_call_log_df,
    create_df,
    load,
    replying,
)

SPECIAL_CHARS_NAME = "O'Neil\\ ${x} --?\n😀"


@pytest.fixture
def ask(spark):
    raw_rows = [
        load("1", time="50"),
        load("2", "2026-02-01", amount="7"),
        load("3", customer="C2", area="South", name=SPECIAL_CHARS_NAME),
    ]
    orders_df = model.clean_orders(
        create_df(spark, "orders_raw", raw_rows),
        create_df(spark, "restaurant_aliases", []),
    )
    materialize(orders_df, "test").createOrReplaceTempView("orders_clean")

    def run(templates, replies):
        calls_df = create_call_log_df(
            spark,
            [
                ("ollama", None) if reply is None else replying(reply)
                for reply in replies
            ],
        )
        approved_df = create_df(
            spark,
            "approved_queries",
            [(query_id, "", template) for query_id, template in enumerate(templates)],
        )
        return answers.answer_calls(calls_df, approved_df)

    return run


def collect_answers_by_call(df):
    answers_by_call = defaultdict(list)
    for row in df.orderBy("call_id", "answer").collect():
        answers_by_call[row.call_id] += (
            [list(json.loads(row.answer).values())] if row.answer else []
        )
    return list(answers_by_call.values())


def test_every_call_has_status_and_cost(ask, caplog):
    templates = [
        None,
        "SELECT rider FROM orders_clean",
        *["SELECT 1 AS n FROM orders_clean LIMIT ?"] * 2,
        "DROP VIEW orders_clean",
    ]
    outcomes = {
        None: ("no_reply", None, None, None),
        "I cannot tell.": ("no_sql", None, None, None),
        "DROP VIEW orders_clean": ("refused", None, None, None),
        "SELECT 2 AS n FROM orders_clean LIMIT 1": (
            "awaiting_approval",
            None,
            None,
            None,
        ),
        "SELECT rider FROM orders_clean": ("failed", 1, None, None),
        "select 1 as N\nfrom orders_clean limit 1": ("answered", 2, 1, '{"n":1}'),
        "SELECT 1 AS n FROM orders_clean LIMIT 0": ("answered", 2, 0, None),
        "SELECT 1 AS n FROM orders_clean LIMIT 'x'": ("failed", 2, None, None),
    }
    expected = [
        (call_id, reply, *outcome, *((450, 0.00006) if reply else (0, 0.0)))
        for call_id, (reply, outcome) in enumerate(outcomes.items())
    ]
    assert_rows_equal(ask(templates, outcomes).drop("error"), expected)
    assert "approved query 1 failed: [UNRESOLVED_COLUMN" in caplog.text


def test_supports_arbitrary_templates_and_result_sizes(ask):
    cases = {
        "SELECT area, sum(is_late) AS late FROM orders_clean GROUP BY area ORDER BY late DESC LIMIT ?": (
            "1",
            [["NORTH", 1]],
        ),
        "SELECT is_late, avg(reordered_within_30_days) * ? FROM orders_clean GROUP BY 1": (
            "100",
            [[0, 0], [1, 100]],
        ),
        "SELECT restaurant FROM orders_clean GROUP BY 1 HAVING sum(amount_inr) >= ?": (
            "106.5",
            [["Fig Tree"]],
        ),
        "SELECT order_month, avg(delivery_minutes) FROM orders_clean WHERE area = ? GROUP BY 1": (
            "'NORTH'",
            [["2026-01", 50], ["2026-02", 30]],
        ),
        "SELECT explode(array_repeat(0, 2000)) FROM orders_clean LIMIT ?": (
            "5000",
            [[0]] * 5000,
        ),
    }
    result_df = ask(
        cases, [template.replace("?", value) for template, (value, _) in cases.items()]
    )
    assert collect_answers_by_call(result_df) == [rows for _, rows in cases.values()]


def test_batches_lookups_and_treats_literals_as_data(ask, monkeypatch):
    materializations = []
    monkeypatch.setattr(
        answers,
        "materialize",
        lambda df, purpose: materializations.append(purpose)
        or materialize(df, purpose),
    )
    totals_sql = "SELECT count(*), sum(amount_inr) FROM orders_clean WHERE area <> 'Who''s?' AND restaurant = ?"
    latest_order_sql = (
        "WITH own AS (SELECT * FROM orders_clean WHERE customer_id=?) "
        "SELECT order_date FROM own ORDER BY 1 DESC LIMIT 1"
    )
    unbatched_sql = "SELECT order_id FROM orders_clean WHERE ? = restaurant"
    escaped_name = "'" + SPECIAL_CHARS_NAME.replace("'", "''") + "'"
    names = ["'Fig Tree'", "'x\\'' OR true --'", *(f"'{n}'" for n in range(300))]
    replies = [totals_sql[:-1] + name for name in [escaped_name, *names]] + [
        latest_order_sql.replace("?", f"'C{n}'") for n in (1, 2, 3)
    ]
    expected = [
        [[1, 100]],
        [[2, 107]],
        *[[[0, None]]] * 301,
        [["2026-02-01"]],
        [["2026-01-10"]],
        [],
        [["3"]],
    ]
    assert (
        collect_answers_by_call(
            ask(
                [totals_sql, latest_order_sql, unbatched_sql],
                [*replies, unbatched_sql.replace("?", escaped_name)],
            )
        )
        == expected
    )
    assert materializations.count("answers") == 2


def test_invalid_literal_does_not_fail_other_calls(ask):
    template = "SELECT count(*) FROM orders_clean WHERE order_date = ?"
    result_df = ask(
        [template],
        [
            template.replace("?", f"'{day}'")
            for day in ("2026-01-10", "soon", "2026-02-01", "2026-03-01")
        ],
    )
    assert collect_answers_by_call(result_df) == [[[2]], [], [[1]], [[0]]]
    assert_rows_equal(
        result_df.filter("error LIKE '%CAST_INVALID_INPUT%'").select(
            "call_id", "status"
        ),
        [(1, "failed")],
    )


def test_template_answers_match_duckdb(spark, small_dir):
    approved_df = read_table(spark, small_dir, "approved_queries")
    result_df = assistant.answer_questions(spark, small_dir)
    deterministic_df = result_df.filter(
        "status = 'answered' AND sql_text NOT RLIKE '(?is)group.*limit'"
    )
    calls_df = deterministic_df.select("call_id", "sql_text").distinct()
    matched_calls = (
        calls_df.join(approvals.match_templates(calls_df, approved_df), "sql_text")
        .orderBy("call_id")
        .collect()
    )
    assert len(matched_calls) > 50
    with duckdb.connect() as connection:
        connection.register("orders_clean", spark.table("orders_clean").toArrow())
        for call, rows in zip(matched_calls, collect_answers_by_call(deterministic_df)):
            params = [
                text[1:-1].replace("''", "'") if text[0] == "'" else json.loads(text)
                for text in call.literals
            ]
            expected = connection.execute(call.sql_template, params).fetchall()
            assert sorted([*map(str, row)] for row in rows) == sorted(
                [*map(str, row)] for row in expected
            )


def test_empty_call_log_returns_no_answers(spark, empty_dir):
    assert assistant.answer_questions(spark, empty_dir).count() == 0
