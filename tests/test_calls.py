"""Tests for parsing LLM calls and computing their cost. All prompts and responses are synthetic."""

import pytest

from orderloom.plans import calls, spend
from orderloom.settings import TokenPrices
from tests.support import assert_rows_equal, create_call_log_df, create_df, replying


def test_parses_valid_and_malformed_responses_from_both_providers(spark):
    chat_template = '{"choices": [{"message": {"content": " a\\n"}}, {"message": {"content": "b"}}], "usage": %s}'
    cases = {
        ("lmstudio", chat_template % '{"prompt_tokens": 3, "completion_tokens": 4}'): (
            " a\n",
            3,
            4,
        ),
        (
            "lmstudio",
            chat_template % '{"prompt_tokens": "3", "completion_tokens": 4.0}',
        ): (" a\n", 0, 0),
        (
            "lmstudio",
            chat_template
            % '{"prompt_tokens": 3, "k": 1, "k": 2, "completion_tokens": 4}',
        ): (" a\n", 3, 4),
        (
            "lmstudio",
            '{"choices": [{"k": 1, "k": 2, "message": {"k": 1, "k": 2, "content": "a"}}]}',
        ): ("a", 0, 0),
        ("lmstudio", chat_template % '"none"'): (" a\n", 0, 0),
        ("lmstudio", chat_template % '[1, {"prompt_tokens": 3}]'): (" a\n", 0, 0),
        (
            "lmstudio",
            '{"choices": [{"message": {"content": "a"}}, 7, []], "usage": {"prompt_tokens": 3}}',
        ): ("a", 3, 0),
        (
            "lmstudio",
            '{"choices": [7, {"message": {"content": "a"}}], "usage": {"prompt_tokens": 3}}',
        ): (None, 3, 0),
        (
            "lmstudio",
            '{"choices": [{"message": ["a"]}], "usage": {"prompt_tokens": 3}}',
        ): (None, 3, 0),
        (
            "ollama",
            '{"choices": {"a": [1]}, "usage": 5, "response": "a", "eval_count": 4}',
        ): ("a", 0, 4),
        ("lmstudio", '{"choices": [], "usage": {"prompt_tokens": 3}}'): (None, 3, 0),
        (
            "ollama",
            '{"eval_count": 9223372036854775807, "prompt_eval_count": 9223372036854775808}',
        ): ("", 0, 2**63 - 1),
        ("ollama", '{"response": "a", "other": 1, "other": 2}'): ("a", 0, 0),
        ("ollama", '{"eval_count": 4, "response": "cut'): (None, 0, 0),
        ("ollama", '{"eval_count": 4} and more'): (None, 0, 0),
        ("ollama", None): (None, 0, 0),
        ("other", '{"response": "a", "eval_count": 4}'): (None, 0, 0),
    }
    ledger_df = calls.build_ledger(
        create_call_log_df(spark, cases), ["reply", "tokens_in", "tokens_out"]
    )
    assert_rows_equal(
        ledger_df,
        [(call_id, *expected) for call_id, expected in enumerate(cases.values())],
    )


def test_extracts_sql_from_reply(spark):
    cases = {
        "SELECT 1;": "SELECT 1",
        "<think>select x\n</think>\nSELECT 2": "SELECT 2",
        "Here:\n```SQL\nselect 3;;\n```\n```sql\nselect 4\n```": "select 3",
        "Start with this: SELECT 5": "with this: SELECT 5",
        "\u3000 no idea;\t": "no idea",
        "SELECT 6; ;": "SELECT 6;",
        "SELECT 9 ``````": "",
        "<think>" * 100_000 + "select a": "select a",
        "𠮷select unselected; SELECT '$1\\'": "SELECT '$1\\'",
        "<think>"
        + "hmm " * 200_000
        + "</think>"
        + "so " * 200_000
        + "SELECT 10": "SELECT 10",
    }
    ledger_df = calls.build_ledger(
        create_call_log_df(spark, map(replying, cases)), ["sql_text"]
    )
    assert_rows_equal(ledger_df, enumerate(cases.values()))


@pytest.mark.parametrize(
    ("prices", "cost"),
    [
        (TokenPrices(), 0.00006),
        (TokenPrices(0, 0), 0.0),
        (TokenPrices(0.1, None), None),
    ],
)
def test_cost_requires_input_and_output_prices(spark, prices, cost):
    assert_rows_equal(
        calls.build_ledger(
            create_call_log_df(spark, [replying("")]),
            ["tokens_total", "cost_usd"],
            prices,
        ),
        [(0, 450, cost)],
    )


def test_projected_bill(spark):
    call_log_df = create_call_log_df(spark, [replying("SELECT 1"), ("ollama", None)])
    price_plans_df = create_df(spark, "price_plans", [(1, "quote", 0.1, 0.4, 80.0)])
    assert_rows_equal(
        spend.project_bill(call_log_df, price_plans_df),
        [("small", 1, 1, 0.00006, 3.0, 1095.0, 87600.0)],
    )
