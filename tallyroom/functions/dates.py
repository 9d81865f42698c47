"""Column expressions for dates."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    lit,
    make_date,
    regexp_replace,
    when,
    year,
)

MONTH_DAY_YEAR = "M/d/yyyy"

# Regex for each date part. Leading zeros are optional for month and day, and year 0 is invalid.
_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}


def build_date_regex(form: str, **part_patterns: str) -> str:
    """Build a regex for a date format such as ``d.M.yyyy`` from the patterns for ``yyyy``, ``M`` and ``d``."""
    tokens = re.split("([-./ ])", form)
    if sorted(tokens[::2]) != sorted(_DATE_PART_PATTERNS):
        raise ValueError(
            f"a date form is yyyy, M and d in any order, separated by one of '-./ ': {form!r}"
        )
    return "".join(
        f"(?:{part_patterns[token]})" if token in part_patterns else re.escape(token)
        for token in tokens
    )


def parse_date(text: Column, form: str = MONTH_DAY_YEAR) -> Column:
    """Parse a date in the given format (by default ``3/7/2016`` or ``03/07/2016``); null if malformed or invalid."""
    named_groups = {
        name: f"(?<{name}>{part_pattern})"
        for name, part_pattern in _DATE_PART_PATTERNS.items()
    }
    pattern = rf"\A{build_date_regex(form, **named_groups)}\z"
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, "${yyyy}-${M}-${d}").try_cast("date"),
    )


def in_year_range(
    date_col: Column, start_year: int, end_year: int | None = None
) -> Column:
    """Check whether a date is in a year or inclusive year range. Unlike ``year()``, this allows predicate pushdown."""
    return date_col.between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def month_name(month: Column) -> Column:
    """Return the full English name for a month number; Spark's ``monthname`` abbreviates it."""
    return date_format(make_date(lit(2000), month, lit(1)), "MMMM")


def month_index(date_col: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + F.month(date_col)
