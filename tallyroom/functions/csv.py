"""Column expressions for validating and parsing raw CSV records.

Fields are delimited by a separator. A quoted field must close immediately before a separator or the end of the record;
it may contain separators and line breaks, and quotes are escaped by doubling. Backslashes are literal and whitespace is
not trimmed. Spark's CSV reader and casts silently accept some malformed input (an unclosed quote, ``1,200`` or `` 7``
as a number), but loads have to report it, so this module defines the accepted syntax with regular expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyroom.functions.dates import MONTH_DAY_YEAR, build_date_regex, parse_date

ENCODINGS = ("windows-1252", "iso-8859-1", "utf-8")

# Allowed separator and quote characters. None of them can appear in a number or a date.
_ALLOWED_FORMAT_CHARS = frozenset(",;:|\t~^\"'`")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Values that a regex alone can validate: numbers too short to overflow, and dates that exist in every year.
_SIMPLE_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,30}+\.?[0-9]*+",
}
_DAY_PATTERNS_BY_MONTH = {
    "0?[1-9]|1[0-2]": "1[0-9]|2[0-8]|0?[1-9]",
    "0?[13-9]|1[0-2]": "29|30",
    "0?[13578]|1[02]": "31",
}


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of a sender's files. A single carriage return before the line terminator is always ignored."""

    encoding: str = "windows-1252"
    separator: str = ","
    quote: str = '"'
    line_end: str = "\n"
    header_lines: int = 1
    date_form: str = MONTH_DAY_YEAR

    def __post_init__(self):
        if self.encoding not in ENCODINGS:
            raise ValueError(f"the encoding must be one of {', '.join(ENCODINGS)}")
        if len({self.separator, self.quote} & _ALLOWED_FORMAT_CHARS) != 2:
            raise ValueError(
                f"the separator and the quote must be two of {''.join(sorted(_ALLOWED_FORMAT_CHARS))!r}"
            )
        if self.header_lines < 0 or not self.line_end:
            raise ValueError(
                "a format needs a line end and a header of zero or more lines"
            )
        build_date_regex(self.date_form)

    def pattern(self, template: str) -> str:
        """Expand the ``<sep>``, ``<quote>``, ``<quoted text>`` and ``<field>`` placeholders in a regex template."""
        for placeholder, replacement in {
            "<field>": "(?:<quote><quoted text><quote>|(?!<quote>)[^<sep>]*+)",
            "<quoted text>": "(?:[^<quote>]++|<quote><quote>)*+",
            "<quote>": re.escape(self.quote),
            "<sep>": re.escape(self.separator),
        }.items():
            template = template.replace(placeholder, replacement)
        return template


STANDARD_CSV = CsvFormat()

_UNCLOSED_FIELD_TEMPLATE = "(?:<field><sep>)*+<quote><quoted text>"


def passes_fast_validation(
    record: Column, data_types: Sequence[str], csv_format: CsvFormat = STANDARD_CSV
) -> Column:
    """Check with a single regex that a record has exactly the expected fields, each empty or parseable.

    Accepts nearly all valid records and no invalid ones. Records that fail need full validation.
    """
    date_patterns = (
        build_date_regex(csv_format.date_form, yyyy="[1-9][0-9]{3}", M=m, d=d)
        for m, d in _DAY_PATTERNS_BY_MONTH.items()
    )
    value_patterns = {**_SIMPLE_NUMBER_PATTERNS, "date": "|".join(date_patterns)}
    field_patterns = {
        data_type: f"(?:{pattern}|<quote>(?:{pattern})?<quote>|)"
        for data_type, pattern in value_patterns.items()
    }
    field_patterns["string"] = "<field>"
    return _matches_template(
        record,
        "<sep>".join(field_patterns[data_type] for data_type in data_types),
        csv_format,
    )


def has_valid_field_count(
    record: Column,
    at_least: int = 1,
    at_most: int | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
) -> Column:
    """Check that a record is correctly quoted and its field count is within the given bounds."""
    separator_bounds = f"{at_least - 1},{'' if at_most is None else at_most - 1}"
    return _matches_template(
        record, f"<field>(?:<sep><field>){{{separator_bounds}}}+", csv_format
    )


def split_fields(record: Column, csv_format: CsvFormat = STANDARD_CSV) -> Column:
    """Split a correctly quoted record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2),
            lit(2 * csv_format.quote),
            lit(csv_format.quote),
        )
        return when(field.startswith(csv_format.quote), unescaped).otherwise(field)

    field_pattern = csv_format.pattern(
        "((?:<quote>[^<quote>]*+<quote>)++|[^<sep>]*+)<sep>"
    )
    raw_fields = regexp_extract_all(
        concat(record, lit(csv_format.separator)), lit(field_pattern), 1
    )
    simple_split = split(record, csv_format.pattern("<sep>"))
    return when(
        record.contains(csv_format.quote), transform(raw_fields, unquote)
    ).otherwise(simple_split)


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return _matches_template(line, _UNCLOSED_FIELD_TEMPLATE)


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts inside one."""
    return _matches_template(
        line, f"<quoted text>(?:<quote><sep>{_UNCLOSED_FIELD_TEMPLATE})?"
    )


def ends_quoted_record(line: Column) -> Column:
    """Check whether a line completes a correctly quoted record, assuming it starts inside a quoted field."""
    return _matches_template(line, r"<quoted text><quote>(?:<sep><field>)*+\r?")


def _matches_template(
    text: Column, template: str, csv_format: CsvFormat = STANDARD_CSV
) -> Column:
    return text.rlike(csv_format.pattern(rf"\A{template}\z"))


def parse_field(
    text: Column, data_type: str, csv_format: CsvFormat = STANDARD_CSV
) -> Column:
    """Parse a field as the given data type, returning null for invalid values."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, csv_format.date_form)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast("double")
        return when(
            text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    raise ValueError(f"CSV fields cannot be read as {data_type}")
