"""Convert chat logs with tool calls into ordered, validated messages in canonical JSON, using only Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from orderloom.llm.batches import store, store_outcome
from orderloom.llm.json_schema import find_schema_violations
from orderloom.operators.ordered import with_running_total

EVENTS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, arguments string"
TOOLS_SCHEMA = "name string, parameters string"

# Matches a canonical JSON argument that references another call's result: {"$ref":"<call id>"}.
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'
_CALL_KEYS = ["conv_id", "call_id"]


def format_chats(events: DataFrame, tools: DataFrame) -> DataFrame:
    """Join tool calls to their results, sort them by dependency, validate them, and serialize them as JSON.

    ``events`` follows ``EVENTS_SCHEMA``. Rows with the role ``tool`` are results, other rows with a
    non-null ``tool`` are calls, and the rest are plain messages. ``tools`` gives each tool's ``parameters``
    as a JSON Schema; if a name has several, the lexicographically smallest is used.

    Messages are ordered by turn, nulls last. Within a turn, a call follows all calls that it references,
    ties are broken by ascending id, and plain messages come last. A result directly follows its call,
    regardless of when it was logged. Conversations are never collected into a single row or task.

    Identical rows are deduplicated, and the earliest is kept when calls or results with one id conflict.
    Rows with a null ``conv_id`` are dropped, null text is treated as empty, and other columns are ignored.
    Any other validation error is reported in ``problems`` and the message is kept.

    Returns:
        One row per message: ``conv_id``, 1-based ``position``, ``turn``, ``role``, ``call_id``, ``problems``
        and ``message``, which is compact JSON with sorted keys.
    """
    events = events.select(
        *(
            col(name).cast(dtype)
            for name, dtype in map(str.split, EVENTS_SCHEMA.split(","))
        )
    )
    events = events.filter(col("conv_id").isNotNull()).fillna("", "text")
    messages = store_outcome(
        events.sparkSession, lambda: _build_messages(events, tools), "messages"
    )
    # Compute positions from the sort keys alone. Plain messages with the same turn and role are ordered by hash.
    sort_cols = {
        "untimed": col("turn").isNull(),
        "turn": col("turn"),
        "plain": col("call_id").isNull(),
        "depth": col("depth"),
        "call_id": col("call_id"),
        "place": col("place"),
        "content": xxhash64("message"),
    }
    sort_keys = messages.withColumns(sort_cols).select(
        "row_id", "conv_id", *sort_cols, lit(1).alias("one")
    )
    positions = with_running_total(
        store(sort_keys, "sort-keys"), ["conv_id"], list(sort_cols), "one", "position"
    )
    numbered = messages.join(
        positions.select("row_id", "position").hint("shuffle_hash"), "row_id"
    )
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "problems", "message"
    )


def _build_messages(events: DataFrame, tools: DataFrame) -> DataFrame:
    is_result = col("role").eqNullSafe("tool")
    has_tool = col("tool").isNotNull()
    calls = store(
        _validate_calls(events.filter(~is_result & has_tool), tools), "tool-calls"
    )
    results = _deduplicate_events(events.filter(is_result), "result", "turn", "text")
    results = results.withColumnsRenamed(
        {"turn": "result_turn", "conflicting": "disputed"}
    )
    joined = calls.join(_resolve_dependencies(calls), _CALL_KEYS, "left").join(
        results.hint("shuffle_hash"), _CALL_KEYS, "full"
    )
    messages = _build_tool_messages(joined).unionByName(
        _build_plain_messages(events.filter(~is_result & ~has_tool))
    )
    return messages.withColumn("row_id", monotonically_increasing_id())


def _deduplicate_events(events: DataFrame, event_type: str, *columns: str) -> DataFrame:
    """Keep the earliest row per call id and flag conflicting duplicates. Missing ids derive from a content hash."""
    call_id = coalesce(
        "call_id", concat(lit(f"unnamed-{event_type}-"), md5(to_json(struct(*columns))))
    )
    content = struct(col("turn").isNull().alias("untimed"), *columns)
    grouped = events.groupBy("conv_id", call_id.alias("call_id")).agg(
        F.min(content).alias("first"), F.max(content).alias("last")
    )
    return grouped.select(
        *_CALL_KEYS,
        *(f"first.{name}" for name in columns),
        expr("first != last AS conflicting"),
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = store(
        tools.groupBy("name").agg(F.min("parameters").alias("parameters")),
        "tool-schemas",
    )
    calls_with_schemas = _deduplicate_events(
        calls, "call", "turn", "tool", "arguments", "text"
    ).join(schemas, col("tool") == col("name"), "left")
    parsed = calls_with_schemas.withColumns(
        {
            "parsed": try_parse_json(coalesce("arguments", lit("{}"))),
            "schema": try_parse_json("parameters"),
        }
    ).withColumn("canonical", to_json("parsed"))
    problems = _true_condition_names(
        {
            "the id has several calls": col("conflicting"),
            "the tool is unknown": col("name").isNull(),
            "the tool's schema is not JSON": col("parameters").isNotNull()
            & col("schema").isNull(),
            "the arguments are not JSON": col("canonical").isNull(),
        }
    )
    quoted_ids = regexp_extract_all("canonical", lit(_REFERENCE_PATTERN), 1)
    dependency_ids = transform(
        quoted_ids,
        lambda quoted: try_variant_get(try_parse_json(quoted), "$", "string"),
    )
    return parsed.select(
        *_CALL_KEYS,
        "turn",
        "tool",
        col("text").alias("remark"),
        coalesce("canonical", "arguments").alias("arguments"),
        array_distinct(dependency_ids).alias("needs"),
        concat(
            problems,
            find_schema_violations(
                col("parsed"), col("schema"), f"^{_REFERENCE_PATTERN}$"
            ),
        ).alias("faults"),
    )


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """For calls with references, compute ``depth`` in the turn's dependency graph and flag ``cyclic`` or ``dangling``.

    Uses Kahn's algorithm with one join per level: a call is pending while any of its dependencies is.
    Calls still pending when a level makes no progress are in a cycle or downstream of one.
    """
    targets = calls.select(
        "conv_id",
        col("call_id").alias("need"),
        col("turn").alias("need_turn"),
        lit(True),
    )
    edges = calls.select(*_CALL_KEYS, "turn", explode("needs").alias("need"))
    edges = edges.join(
        targets.toDF("conv_id", "need", "need_turn", "exists"),
        ["conv_id", "need"],
        "left",
    )
    same_turn = col("exists") & col("need_turn").eqNullSafe(col("turn"))
    earlier_turn = (col("need_turn") < col("turn")) | (
        col("need_turn").isNotNull() & col("turn").isNull()
    )
    dangling = ~coalesce(same_turn | earlier_turn, lit(False))
    edges = store(
        edges.select(
            *_CALL_KEYS,
            "need",
            same_turn.alias("same_turn"),
            dangling.alias("dangling"),
        ),
        "references",
    )

    pending = edges.filter("same_turn")
    prev_count = None
    levels = [edges.select(*_CALL_KEYS, "dangling", lit(0).alias("depth"))]
    while (count := pending.count()) not in (0, prev_count):
        levels.append(pending.select(*_CALL_KEYS, "dangling", lit(len(levels))))
        blocking = pending.select("conv_id", col("call_id").alias("need"))
        pending = store(
            pending.join(blocking, ["conv_id", "need"], "left_semi"), "waiting-calls"
        )
        prev_count = count
    cyclic = lit(count > 0) & (F.max("depth") == len(levels) - 1)
    return (
        reduce(DataFrame.union, levels)
        .groupBy(*_CALL_KEYS)
        .agg(
            F.max("depth").alias("depth"),
            cyclic.alias("cyclic"),
            F.max("dangling").alias("dangling"),
        )
    )


def _build_tool_messages(calls_with_results: DataFrame) -> DataFrame:
    has_call = col("tool").isNotNull()
    has_result = col("text").isNotNull()
    function = struct("arguments", col("tool").alias("name")).alias("function")
    request = struct(
        function, col("call_id").alias("id"), lit("function").alias("type")
    )
    call_problems = {
        "it refers to no earlier call": col("dangling"),
        "it waits for a cycle of calls": col("cyclic"),
        "it has no result": ~has_result,
    }
    result_problems = {
        "the id has several results": col("disputed"),
        "it answers no call": ~has_call,
    }
    call_message = _make_message_struct(
        lit("assistant"),
        "remark",
        concat("faults", _true_condition_names(call_problems)),
        array(request).alias("tool_calls"),
    )
    result_message = _make_message_struct(
        lit("tool"),
        "text",
        _true_condition_names(result_problems),
        col("call_id").alias("tool_call_id"),
    )
    return calls_with_results.select(
        *_CALL_KEYS,
        when(has_call, col("turn")).otherwise(col("result_turn")).alias("turn"),
        coalesce("depth", lit(0)).alias("depth"),
        inline(
            array_compact(
                array(when(has_call, call_message), when(has_result, result_message))
            )
        ),
    )


def _build_plain_messages(events: DataFrame) -> DataFrame:
    message = _make_message_struct(
        col("role"),
        "text",
        _true_condition_names({"it has no role": col("role").isNull()}),
    )
    distinct_events = events.select("conv_id", "turn", "role", "text").distinct()
    default_call_cols = lit(None).cast("string").alias("call_id"), lit(0).alias("depth")
    return distinct_events.select(
        "conv_id", "turn", *default_call_cols, inline(array(message))
    )


def _make_message_struct(
    role: Column, text_col: str, problems: Column, *extra_fields: Column
) -> Column:
    fields = struct(col(text_col).alias("content"), role.alias("role"), *extra_fields)
    body = to_json(fields, {"ignoreNullFields": False})
    role_rank = array_position(lit(["system", "user", "assistant", "tool"]), role)
    return struct(
        role.alias("role"),
        role_rank.alias("place"),
        problems.alias("problems"),
        body.alias("message"),
    )


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, lit(name)) for name, condition in conditions.items()))
    )
