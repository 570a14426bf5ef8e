"""Normalize manually entered text. Trimming removes plain spaces only, not tabs or non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    upper,
)

BRANCH_SEPARATOR = " - "


def match_key(text: Column | str) -> Column:
    """Return the trimmed, lowercase key used to match names and questions."""
    return lower(trim(text))


def standard_area(text: Column | str) -> Column:
    """Normalize an area to the clean model's format: trimmed and uppercase."""
    return upper(trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def strip_branch_suffix(name: Column | str) -> Column:
    """Lowercase a restaurant name and remove any branch suffix, such as ``" - Central"``."""
    return substring_index(lower(name), BRANCH_SEPARATOR, 1)


def name_core(name: Column | str) -> Column:
    """Lowercase a restaurant name and remove its branch suffix, whitespace and punctuation, preserving accents."""
    return regexp_replace(strip_branch_suffix(name), r"[^\p{L}\p{M}\p{N}]+", "")
