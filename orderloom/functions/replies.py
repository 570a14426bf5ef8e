"""Parse LLM response bodies, extract SQL from replies and compute token costs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType


class ResponseShape(NamedTuple):
    """A backend's JSON paths for the reply and token counts, and its default for a missing reply."""

    reply: str
    tokens_in: str
    tokens_out: str
    missing_reply: str | None


# The JSON response layout of each backend.
RESPONSE_SHAPES = {
    "lmstudio": ResponseShape(
        "choices[0].message.content",
        "usage.prompt_tokens",
        "usage.completion_tokens",
        None,
    ),
    "ollama": ResponseShape("response", "prompt_eval_count", "eval_count", ""),
}

_RESPONSE_FIELDS = ("reply", "tokens_in", "tokens_out")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for reasoning blocks, code fences and the keywords that start a query.
_REASONING_PATTERN = r"<think>.*?</think>"
_UNCLOSED_REASONING_PATTERN = r"<think>.*"
_FENCED_CODE_PATTERN = r"```(?iu:sql)?(.*?)```"
_SQL_STATEMENT_PATTERN = r"(?:\A|[^\p{L}\p{N}_])((?iu:WITH|SELECT)(?![\p{L}\p{N}_]).*)"
_TRAILING_SEMICOLONS_PATTERN = r"(?<!;);++\z"

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

TOKENS_PER_PRICE_UNIT = 1e6


def _split_json_path(path: str) -> list[str]:
    return re.findall(r"\w+", path)


def _build_schema_for_paths(paths: Sequence[Sequence[str]]) -> DataType:
    """Build a schema for just these paths. Only leaf values are variants, since variants reject duplicate keys."""
    if not paths[0]:
        return VariantType()
    children = {
        key: _build_schema_for_paths([rest for first, *rest in paths if first == key])
        for key, *_ in paths
    }
    if paths[0][0].isdigit():
        return ArrayType(*children.values())
    return StructType(
        [StructField(name, data_type) for name, data_type in children.items()]
    )


def parse_body(body: Column) -> Column:
    """Parse a response body once for ``extract_response_fields``, keeping only the fields in ``RESPONSE_SHAPES``.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an array whose second element is a checksum of the body. The checksum appears
    at that index only if the body was exactly one complete value.
    """
    paths = [
        _split_json_path(getattr(shape, name))
        for shape in RESPONSE_SHAPES.values()
        for name in _RESPONSE_FIELDS
    ]
    wrapped = concat(
        lit("["), body, lit(',{"_checksum":'), xxhash64(body).cast("string"), lit("}]")
    )
    return from_json(
        wrapped,
        ArrayType(_build_schema_for_paths(paths).add("_checksum", "long")),
        _STRICT_JSON_OPTIONS,
    )


def extract_response_fields(backend: Column, body: Column, parsed: Column) -> Column:
    """Extract the JSON values at the backend's paths into a struct with the fields of ``ResponseShape``.

    Return null if the backend is unknown or the body is not exactly one JSON object.
    """
    response = get(parsed, 0)

    def extract_path(path: str) -> Column:
        value = reduce(
            lambda node, key: get(node, int(key)) if key.isdigit() else node[key],
            _split_json_path(path),
            response,
        )
        if "[" not in path:
            return value
        # A single element of the wrong type makes a typed array null. Reparse the body only as a fallback.
        return coalesce(
            value, try_variant_get(try_parse_json(body), f"$.{path}", "variant")
        )

    def build_struct(shape: ResponseShape) -> Column:
        fields = (
            extract_path(getattr(shape, name)).alias(name) for name in _RESPONSE_FIELDS
        )
        return struct(*fields, lit(shape.missing_reply).alias("missing_reply"))

    is_valid = response.isNotNull() & get(parsed, 1)["_checksum"].eqNullSafe(
        xxhash64(body)
    )
    response_fields = when(~is_valid, None)
    for name, shape in RESPONSE_SHAPES.items():
        response_fields = response_fields.when(backend == name, build_struct(shape))
    return response_fields


def extract_reply_text(response_fields: Column) -> Column:
    """Return the reply from an ``extract_response_fields`` struct, or the backend's default if it is missing."""
    return coalesce(
        response_fields["reply"].try_cast("string"), response_fields["missing_reply"]
    )


def parse_token_count(value: Column) -> Column:
    """Return the JSON value as a count if it is a 64-bit integer, else 0."""
    return when(
        schema_of_variant(value) == "BIGINT", value.try_cast("bigint")
    ).otherwise(0)


def _extract_if_matches(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match, even if empty, or the original text if nothing matches."""
    return regexp_replace(text, rf"(?s)\A.*?(?:{pattern}).*", "$1")


def extract_sql(reply: Column) -> Column:
    """Extract SQL from a reply, removing reasoning blocks, code fences, leading prose and trailing semicolons."""
    # Match and preserve an unclosed tag with all that follows, so that later tags do not each scan to the end.
    answer = regexp_replace(
        reply, f"(?s){_REASONING_PATTERN}|({_UNCLOSED_REASONING_PATTERN})", "$1"
    )
    statement = _extract_if_matches(
        _extract_if_matches(answer, _FENCED_CODE_PATTERN), _SQL_STATEMENT_PATTERN
    )
    whitespace = lit(_WHITE_SPACE)
    return btrim(
        regexp_replace(btrim(statement, whitespace), _TRAILING_SEMICOLONS_PATTERN, ""),
        whitespace,
    )


def token_cost(
    tokens_in: Column,
    tokens_out: Column,
    price_in: Column | float | None,
    price_out: Column | float | None,
) -> Column:
    """Return the cost in USD given prices per million tokens, or null if either price is missing."""
    input_cost = tokens_in * lit(price_in).cast("double")
    output_cost = tokens_out * lit(price_out).cast("double")
    return (input_cost + output_cost) / TOKENS_PER_PRICE_UNIT
