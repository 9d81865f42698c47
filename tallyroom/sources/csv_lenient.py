"""Parse CSV records into typed rows, accepting the various null markers that DataFrame libraries write.

Missing trailing fields, null markers and unparseable numbers all become null. Blank records are
skipped. A record is malformed only if it has too many fields or invalid quoting.
"""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode,
    size,
    struct,
    when,
)

from tallyroom.functions.csv import has_valid_field_count, parse_field, split_fields
from tallyroom.operators.joins import lookup_join
from tallyroom.operators.ordering import OrderedRows
from tallyroom.operators.sizing import repartition_if_small
from tallyroom.sources.csv_files import order_by_file_and_line
from tallyroom.sources.scratch import materialize
from tallyroom.sources.tables import literal_dataframe
from tallyroom.spec import Field

# Values treated as null when they match an entire field, quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SEQ_COLUMN = "seq"


class Headers(NamedTuple):
    """The merged columns of a set of files, in order of first appearance.

    ``titles`` maps each column identifier to its original header name. ``files`` holds each ``file_id`` with its
    column count (``width``) and column positions (``places``), which are null for missing columns.
    """

    titles: dict[str, str]
    files: DataFrame

    def lacking(self) -> DataFrame:
        """Return the ``file_id`` and original ``column_name`` of each column that is missing from a file."""
        missing_columns = F.filter(
            lit(list(self.titles.values())), lambda _, i: isnull(get("places", i))
        )
        return self.files.select(
            "file_id",
            explode(missing_columns.cast("array<string>")).alias("column_name"),
        )


def read_headers(records_df: DataFrame) -> Headers:
    """Match columns across files by exact name. Duplicate names within a header are separate columns."""
    headers_df = materialize(
        records_df.filter(col("line_no") == 0).select("file_id", "content")
    )
    without_bom = ltrim("content", lit("\ufeff"))
    fields = when(has_valid_field_count(without_bom), split_fields(without_bom))
    # Only distinct headers are collected to the driver.
    distinct_headers = sorted(
        headers_df.groupBy("content").agg(F.min("file_id"), fields).collect(),
        key=lambda row: row[1],
    )
    for _, file_id, header_names in distinct_headers:
        if header_names is None:
            raise ValueError(f"the header of file {file_id} has broken quoting")

    positions_by_header = {
        header: _column_positions(header_names)
        for header, _, header_names in distinct_headers
    }
    columns = list(
        dict.fromkeys(
            column for positions in positions_by_header.values() for column in positions
        )
    )
    layouts = (
        {
            "content": header,
            "width": len(positions),
            "places": list(map(positions.get, columns)),
        }
        for header, positions in positions_by_header.items()
    )
    layouts_df = literal_dataframe(
        records_df.sparkSession, "content string, width int, places array<int>", layouts
    )
    return Headers(
        _titles_by_identifier([title for title, _ in columns]),
        headers_df.join(layouts_df, "content").drop("content"),
    )


def _column_positions(header: Sequence[str]) -> dict[tuple[str, int], int]:
    """Map each column's ``(name, occurrence number)`` to its position in the header."""
    occurrences, positions = Counter(), {}
    for position, title in enumerate(header):
        occurrences[title] += 1
        positions[title, occurrences[title]] = position
    return positions


def _titles_by_identifier(titles: Sequence[str]) -> dict[str, str]:
    mapping = {}
    for ordinal, title in enumerate(titles, 1):
        identifier = (
            re.sub(r"\W+", "_", title).strip("_").lower() or f"column_{ordinal}"
        )
        while identifier == SEQ_COLUMN or identifier in mapping:
            identifier = f"{identifier}_{ordinal}"
        mapping[identifier] = title
    return mapping


def split_records(records_df: DataFrame, num_columns: int) -> DataFrame:
    """Split records into positional string ``cells``, null where missing. Malformed records keep their ``content``.

    This step is expensive. Materialize the result if more than one of the functions below will use it.
    """
    return _parse_records(
        records_df,
        has_valid_field_count(col("content"), at_most=num_columns),
        [str(i) for i in range(num_columns)],
    )


def split_by_header(records_df: DataFrame, headers: Headers) -> DataFrame:
    """Split records like ``split_records``, aligning each file's cells to the order of ``headers.titles``."""
    position_exprs = [f"places[{i}]" for i in range(len(headers.titles))]
    joined_df = lookup_join(records_df, headers.files, "file_id")
    return _parse_records(
        joined_df,
        has_valid_field_count(col("content")) & (size("fields") <= col("width")),
        position_exprs,
    )


def _parse_records(
    records_df: DataFrame, is_valid: Column, position_exprs: Sequence[str]
) -> DataFrame:
    content = col("content")
    null_markers_sql = ", ".join(map(repr, NULL_MARKERS))
    normalized_fields = F.expr(
        f"transform(fields, field -> if(field IN ({null_markers_sql}), NULL, field))"
    )
    cells_sql = ", ".join(
        f"get(fields, {position}) AS cell_{i}"
        for i, position in enumerate(position_exprs)
    )
    return (
        repartition_if_small(records_df, "file_id", "line_no")
        .withColumn("fields", split_fields(content))
        .withColumn("readable", when((col("line_no") != 0) & (content != ""), is_valid))
        .withColumn("fields", when(col("readable"), normalized_fields))
        .withColumn("content", when(~col("readable"), content))
        .selectExpr(
            "file_id", "line_no", "readable", f"struct({cells_sql}) AS cells", "content"
        )
    )


def cast_cells(fields: Sequence[Field]) -> list[Column]:
    """Build expressions that cast the ``cells`` of split records to the given fields."""
    return [
        parse_field(col(f"cells.cell_{i}"), field.type).alias(field.name)
        for i, field in enumerate(fields)
    ]


def read_rows(parsed_df: DataFrame, fields: Sequence[Field]) -> OrderedRows:
    """Return valid records as typed rows with a leading ``seq`` column, a zero-based index across all files."""
    typed_df = parsed_df.filter("readable").select(
        "file_id", "line_no", struct(*cast_cells(fields)).alias("row")
    )
    return (
        order_by_file_and_line(typed_df)
        .numbered(SEQ_COLUMN)
        .select(SEQ_COLUMN, "row.*")
    )


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw records that have too many fields or invalid quoting."""
    return parsed_df.filter("NOT readable").select("file_id", "line_no", "content")


def infer_types(parsed_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer each column's type from all of its values and return it with the supporting counts.

    A column is ``string`` if any value is non-numeric, ``bigint`` if it has values and all are integers, and
    ``double`` otherwise. Nulls do not affect the inferred type.
    """
    value = col("value")
    value_kind = (
        when(isnull(value), "missing")
        .when(isnotnull(parse_field(value, "bigint")), "whole")
        .when(isnotnull(parse_field(value, "double")), "fraction")
        .otherwise("text")
    )
    exploded_cells = posexplode(when(col("readable"), array("cells.*"))).alias(
        "place", "value"
    )
    cells_df = parsed_df.select(exploded_cells).select(
        "place", value_kind.alias("kind")
    )
    count_exprs = {
        f"{name}_count": count_if(col("kind") == name)
        for name in ("missing", "whole", "fraction", "text")
    }
    counts_df = cells_df.groupBy("place").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    column_rows = (
        {"place": position, "column_name": name}
        for position, name in enumerate(column_names)
    )
    columns_df = literal_dataframe(
        parsed_df.sparkSession, "place int, column_name string", column_rows
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when((col("whole_count") > 0) & (col("fraction_count") == 0), "bigint")
        .otherwise("double")
    )
    stats_df = columns_df.join(counts_df, "place", "left").fillna(0, list(count_exprs))
    ordinal = (col("place") + 1).alias("ordinal")
    return stats_df.select(
        ordinal, "column_name", inferred_type.alias("inferred_type"), *count_exprs
    )


def inferred_fields(types_df: DataFrame) -> list[Field]:
    """Convert the result of ``infer_types`` (one row per column) into fields for reading the records."""
    return [
        Field(row.column_name, row.inferred_type) for row in sorted(types_df.collect())
    ]
