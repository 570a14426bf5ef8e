"""Strict validation of individual CSV lines.

Spark's CSV reader pads short lines, truncates long ones and reads past an unclosed quote. Ingesting
a feed exactly as it arrived requires quarantining these malformed lines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

HEADER, EMPTY, GOOD, REJECTED = LINE_KINDS = ("header", "empty", "good", "rejected")

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^",\r\n]*+)'


def classify_line(line: Column, header: Sequence[str]) -> Column:
    """Return one of ``LINE_KINDS``. A valid line has as many fields as the header, each unquoted or fully quoted."""
    line_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header) - 1}}}\z"
    # Fast path: most lines have no quotes or line breaks, and counting commas is much cheaper than a regex match.
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_valid = when(is_plain, comma_count == len(header) - 1).otherwise(
        line.rlike(line_pattern)
    )
    return (
        when(line == "", EMPTY)
        .when(line == ",".join(header), HEADER)
        .when(is_valid, GOOD)
        .otherwise(REJECTED)
    )


def split_fields(line: Column) -> Column:
    """Split a properly quoted line into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def rejection_reason(line: Column, header: Sequence[str]) -> Column:
    """Return the reason code for a rejected line."""
    return (
        when(line.rlike(r"[\r\n]"), "line_break")
        .when(
            ~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "broken_quotes",
        )
        .when(size(split_fields(line)) < len(header), "too_few_fields")
        .otherwise("too_many_fields")
    )
