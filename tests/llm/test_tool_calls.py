"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic test data."""

import json
import random

from pyspark.sql.functions import lit, parse_json

from orderloom.llm import tool_calls
from orderloom.llm.json_schema import find_schema_violations
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, create_df

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"properties": {"at": {"items": {"type": "number"}}}},
        },
    },
}


def make_tool_call_event(
    turn, call_id, *dependencies, tool="any", arguments=None, conv=1
):
    return (
        conv,
        turn,
        "assistant",
        None,
        call_id,
        tool,
        arguments or json.dumps({"of": [{"$ref": dep} for dep in dependencies]}),
    )


def result(turn, call_id, text="done", conv=1):
    return conv, turn, "tool", text, call_id, None, None


def make_message_event(turn, role, text, conv=1):
    return conv, turn, role, text, None, None, None


def collect_formatted_chats(spark, rows):
    tools_df = create_df(
        spark,
        tool_calls.TOOLS_SCHEMA,
        [("any", "{}"), ("any", "{}"), ("weather", json.dumps(SCHEMA)), (None, None)],
    )
    events_df = with_extra_columns(
        create_df(spark, tool_calls.EVENTS_SCHEMA, rows), "position", "depth", "name"
    ).repartition(3)
    return (
        tool_calls.format_chats(events_df, tools_df)
        .orderBy("conv_id", "position")
        .collect()
    )


def test_validates_json_schema_keywords_at_any_depth(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1, "stops": [{"at": [1, 2.5]}]}': [],
        '{"city": {"any": 1}, "days": null}': [],
        '{"days": 1.5, "more": 1}': [
            "$ lacks city",
            "$.days has the wrong type",
            "$.more is not allowed",
        ],
        '{"city": "O", "days": 8, "unit": "1"}': [
            "$.city has the wrong length",
            "$.days is out of range",
            "$.unit is not among the options",
        ],
        '{"city": null, "stops": [{}, {"at": [1, "2"]}, 3]}': [
            "$.city has the wrong type",
            "$.stops has the wrong length",
            "$.stops[1].at[1] has the wrong type",
        ],
        "[]": ["$ has the wrong type"],
    }
    violations = find_schema_violations(
        parse_json("text"), parse_json(lit(json.dumps(SCHEMA))), r'^\{"any":1\}$'
    )
    assert_rows_equal(
        create_df(spark, "text string", zip(cases)).select("text", violations),
        cases.items(),
    )


def test_orders_calls_by_dependency_and_emits_canonical_json(spark):
    rows = [
        result(9, "a", 'say "é"\n'),
        make_message_event(1, "assistant", "Mild."),
        make_tool_call_event(
            1, "a", tool="weather", arguments=' {"days": 2, "city": {"$ref": "b\\""}} '
        ),
        make_tool_call_event(1, 'b"'),
        result(0, 'b"'),
        make_message_event(0, "user", "Weather?"),
    ]
    messages = collect_formatted_chats(spark, rows + rows)
    assert [
        (row.position, row.role, row.call_id, row.problems) for row in messages
    ] == [
        (1, "user", None, []),
        (2, "assistant", 'b"', []),
        (3, "tool", 'b"', []),
        (4, "assistant", "a", []),
        (5, "tool", "a", []),
        (6, "assistant", None, []),
    ]
    function = {"arguments": '{"city":{"$ref":"b\\""},"days":2}', "name": "weather"}
    assert json.loads(messages[3].message)["tool_calls"] == [
        {"function": function, "id": "a", "type": "function"}
    ]
    assert json.loads(messages[4].message) == {
        "content": 'say "é"\n',
        "role": "tool",
        "tool_call_id": "a",
    }
    for row in messages:
        assert row.message == json.dumps(
            json.loads(row.message),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_random_dag_is_topologically_sorted_by_depth(spark):
    rng, depths, rows = random.Random(1), {}, []
    for call_id in map(str, rng.sample(range(1000), 150)):
        candidates = [other_id for other_id in depths if depths[other_id] < 4]
        dependencies = rng.sample(candidates, min(len(candidates), rng.randint(0, 3)))
        depths[call_id] = max((depths[dep] + 1 for dep in dependencies), default=0)
        rows.append(make_tool_call_event(0, call_id, *dependencies))
    assert [row.call_id for row in collect_formatted_chats(spark, rows)] == sorted(
        depths, key=lambda call_id: (depths[call_id], call_id)
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    long_text = "x" * 1_000_000
    rows = [
        make_tool_call_event(1, "a", "b"),
        make_tool_call_event(1, "b", "a"),
        make_tool_call_event(1, "c", "a"),
        make_tool_call_event(1, "d", "e"),
        make_tool_call_event(1, "e"),
        make_tool_call_event(2, "f", "g"),
    ]
    rows += [
        make_tool_call_event(3, "g", tool="lost", arguments="{"),
        make_tool_call_event(4, "g"),
        make_tool_call_event(5, "h", tool="weather", arguments=f'"{long_text}"'),
    ]
    rows += [result(6, call_id) for call_id in "abcdefgx"] + [
        result(7, "e", "again"),
        result(0, "h", conv=2),
    ]
    rows += [
        make_message_event(None, None, None),
        make_message_event(0, "user", long_text),
        make_message_event(0, "user", "no conversation", conv=None),
    ]
    cycle_errors = ["it waits for a cycle of calls"]
    messages = collect_formatted_chats(spark, rows)
    assert {
        (row.conv_id, row.role, row.call_id): row.problems
        for row in messages
        if row.problems
    } == {
        (1, "assistant", "a"): cycle_errors,
        (1, "assistant", "b"): cycle_errors,
        (1, "assistant", "c"): cycle_errors,
        (1, "tool", "e"): ["the id has several results"],
        (1, "assistant", "f"): ["it refers to no earlier call"],
        (1, "assistant", "g"): [
            "the id has several calls",
            "the tool is unknown",
            "the arguments are not JSON",
        ],
        (1, "assistant", "h"): ["$ has the wrong type", "it has no result"],
        (1, "tool", "x"): ["it answers no call"],
        (1, None, None): ["it has no role"],
        (2, "tool", "h"): ["it answers no call"],
    }
    assert [row.position for row in messages] == [*range(1, 19), 1]
    assert messages[17].message == '{"content":"","role":null}'


def test_empty_table(spark):
    assert collect_formatted_chats(spark, []) == []
