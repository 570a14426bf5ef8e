"""Lenient parsers for string columns: unparseable values become null and never fail a job.

Each parser first validates the whole string against a regex, because Spark's casts also accept inputs
such as ``NaN``, ``1e3`` or a date followed by a time, which should surface as data quality defects.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    replace,
    trim,
    try_to_date,
    when,
)

RUPEE_SIGN = "₹"
MINUTES_UNIT = "min"


class DateFormat(NamedTuple):
    """A supported date format.

    Attributes:
        name: The format's label in reports.
        shape: A regular expression that must match the whole trimmed string.
        pattern: The Spark datetime pattern used for parsing, or ``None`` to use a plain cast.
    """

    name: str
    shape: str
    pattern: str | None

    def read(self, text: Column | str) -> Column:
        """Parse the text, returning null unless it is a valid date in this format."""
        trimmed = trim(text)
        parsed_date = (
            try_to_date(trimmed, self.pattern)
            if self.pattern
            else trimmed.try_cast("date")
        )
        return when(trimmed.rlike(rf"\A(?:{self.shape})\z"), parsed_date)


# The calendar has no year zero.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"

# Date formats used in the order feed, most common first.
DATE_FORMATS = (
    DateFormat("iso", _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}", None),
    DateFormat("day_first", "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN, "d/M/yyyy"),
    DateFormat("month_name", "[A-Za-z]{3} [0-9]{1,2} " + _YEAR_PATTERN, "MMM d yyyy"),
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def parse_date(
    text: Column | str, forms: Sequence[DateFormat] = DATE_FORMATS
) -> Column:
    """Parse a date using the first format that succeeds."""
    return coalesce(*(fmt.read(text) for fmt in forms))


def date_form(text: Column | str, forms: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Return the name of the format that ``parse_date`` uses for the text."""
    return coalesce(*(when(fmt.read(text).isNotNull(), fmt.name) for fmt in forms))


def month_key(date_col: Column | str) -> Column:
    """Format a date or timestamp as a month key, such as ``2026-03``."""
    return date_format(date_col, "yyyy-MM")


def parse_money(text: Column | str, symbol: str = RUPEE_SIGN) -> Column:
    """Parse a plain decimal number with an optional currency symbol as a double."""
    number = trim(replace(text, lit(symbol)))
    return when(number.rlike(_DECIMAL_PATTERN), number.try_cast("double"))


def parse_quantity(text: Column | str, unit: str = MINUTES_UNIT) -> Column:
    """Parse a 32-bit integer with an optional, case-sensitive unit."""
    number = trim(replace(text, lit(unit)))
    return when(number.rlike(_INTEGER_PATTERN), number.try_cast("int"))
