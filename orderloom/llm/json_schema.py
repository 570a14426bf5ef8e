"""JSON Schema validation in Spark SQL, at any nesting depth.

Supported keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``,
``maxItems``, ``items``, ``properties``, ``required`` and ``additionalProperties``. Others are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Maps the first character of a JSON value to its type. Any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"


def find_schema_violations(
    value: Column, schema: Column, placeholder_pattern: str
) -> Column:
    """Validate ``value`` against ``schema`` and return a sorted array of violation messages.

    Both are variant columns, and the array is empty if either is null. Values whose canonical JSON
    matches ``placeholder_pattern`` are treated as wildcards and skip validation.
    """

    def validate_level(state: Column, _: Column) -> Column:
        nodes = F.filter(
            state["open"],
            lambda node: node["rule"].isNotNull()
            & ~node["json"].rlike(placeholder_pattern),
        )
        violations = concat(state["found"], flatten(transform(nodes, _validate_node)))
        return struct(
            flatten(transform(nodes, _get_child_nodes)).alias("open"),
            violations.alias("found"),
        )

    # The number of nesting keywords is an upper bound on the schema's depth.
    max_depth = regexp_count(
        to_json(schema), lit('"(?:properties|additionalProperties|items)":')
    )
    empty_array = array().cast("array<string>")
    initial_state = struct(
        array(_make_node(lit("$"), value, schema)).alias("open"),
        empty_array.alias("found"),
    )
    return array_sort(
        coalesce(
            aggregate(sequence(lit(0), max_depth), initial_state, validate_level)[
                "found"
            ],
            empty_array,
        )
    )


def _make_node(path: Column, value: Column, subschema: Column) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        to_json(value).alias("json"),
        subschema.alias("rule"),
    )


def _get_schema_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["rule"], f"$.{keyword}", data_type)


def _cast_node_value(node: Column, data_type: str) -> Column:
    return try_variant_get(node["value"], "$", data_type)


def _get_child_nodes(node: Column) -> Column:
    def make_property_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_schema_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        subschema = coalesce(
            property_schema,
            _get_schema_keyword(node, "additionalProperties", "variant"),
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], subschema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    property_nodes = transform(
        map_entries(_cast_node_value(node, _OBJECT_TYPE)), make_property_node
    )
    item_nodes = transform(_cast_node_value(node, _ARRAY_TYPE), make_item_node)
    return coalesce(property_nodes, item_nodes, array())


def _validate_node(node: Column) -> Column:
    type_map = create_map(
        *(lit(literal) for pair in _TYPE_BY_FIRST_CHAR.items() for literal in pair)
    )
    json_type = coalesce(
        try_element_at(type_map, substring(node["json"], 1, 1)), lit("number")
    )
    numeric_value = when(json_type == "number", _cast_node_value(node, "double"))
    string_length = when(
        json_type == "string", length(_cast_node_value(node, "string"))
    )
    num_items = array_size(_cast_node_value(node, _ARRAY_TYPE))

    allowed_types = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    is_integer = coalesce(numeric_value % 1 == 0, lit(False))
    enum_values = transform(
        _get_schema_keyword(node, "enum", _ARRAY_TYPE),
        lambda enum_value: to_json(enum_value),
    )

    def is_out_of_range(value: Column, min_keyword: str, max_keyword: str) -> Column:
        return (value < _get_schema_keyword(node, min_keyword, "double")) | (
            value > _get_schema_keyword(node, max_keyword, "double")
        )

    checks = {
        "is not allowed": ~try_variant_get(node["rule"], "$", "boolean"),
        "has the wrong type": ~(
            array_contains(allowed_types, json_type)
            | (is_integer & array_contains(allowed_types, "integer"))
        ),
        "is not among the options": ~array_contains(enum_values, node["json"]),
        "is out of range": is_out_of_range(numeric_value, "minimum", "maximum"),
        "has the wrong length": is_out_of_range(string_length, "minLength", "maxLength")
        | is_out_of_range(num_items, "minItems", "maxItems"),
    }
    check_errors = array_compact(
        array(
            *(
                when(is_violated, lit(message))
                for message, is_violated in checks.items()
            )
        )
    )
    missing_keys = array_except(
        _get_schema_keyword(node, "required", "array<string>"),
        map_keys(_cast_node_value(node, _OBJECT_TYPE)),
    )
    missing_key_errors = transform(
        coalesce(missing_keys, array()), lambda key: concat_ws(" ", lit("lacks"), key)
    )
    return transform(
        concat(check_errors, missing_key_errors),
        lambda message: concat_ws(" ", node["path"], message),
    )
