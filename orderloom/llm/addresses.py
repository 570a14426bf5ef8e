"""Column expressions that extract the host, registered domain and top-level domain from a URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

# Captures the host: after the optional scheme and user info, and before the port and path.
_HOST_PATTERN = r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Matches a top-level domain, or a country-code second-level suffix such as co.uk.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname. A null URL yields an empty string."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


def extract_registered_domain(host: Column) -> Column:
    """The name that was registered, such as ``example.co.uk``; a host without a dot is its own domain."""
    return regexp_extract(host, rf"(?:^|\.)([^.]*(?:\.{_PUBLIC_SUFFIX_PATTERN})?)$", 1)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, or an empty string if the host has no dot."""
    return regexp_extract(host, r"\.([^.]+)$", 1)
