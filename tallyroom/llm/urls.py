"""Lenient URL parsing: the scheme is optional and malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    split,
)

# Optional scheme and user info, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def extract_host_labels(url: Column) -> Column:
    """Return the lowercase host labels, without user info, port or trailing dot. A null URL gives an empty array."""
    return array_remove(split(lower(_extract_url_part(url, 1)), r"\."), "")


def extract_host(url: Column) -> Column:
    return array_join(extract_host_labels(url), ".")


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, without the query string or fragment."""
    return array_remove(split(_extract_url_part(url, 2), "/"), "")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
