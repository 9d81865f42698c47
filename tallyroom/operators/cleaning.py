"""Fill missing values, drop columns and deduplicate rows. Null and NaN count as missing; empty strings do not."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tallyroom.functions.names import quoted, make_unique_column_name
from tallyroom.operators.joins import union_all
from tallyroom.sources.scratch import materialize_unless_small


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass ``rating >= 4.5``."""
    return df.withColumns(
        {
            name: when(~isnan(name), col(name))
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with a constant per column.

    Unlike ``fillna``, a fractional fill value widens an integer column instead of being truncated.
    """
    return nan_to_null(df).withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising ``KeyError`` for unknown names, which ``drop`` would silently ignore."""
    unknown = [name for name in columns if name not in df.columns]
    if unknown:
        raise KeyError(f"no such columns: {', '.join(unknown)}")
    return df.drop(*columns)


def deduplicate_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum and adding a ``copies`` count.

    Missing values compare equal. Duplicates are aggregated before the shuffle, however many there are.
    """
    data_cols = [name for name in df.columns if name != order_col]
    deduplicated = (
        nan_to_null(df)
        .groupBy(*data_cols)
        .agg(F.min(order_col).alias(order_col), count("*").alias("copies"))
    )
    return deduplicated.select(*df.columns, "copies")


def deduplicate_and_sort(df: DataFrame, order_col: str) -> DataFrame:
    """Return the rows that ``deduplicate_keep_first`` keeps, sorted by ``order_col``.

    Suited to wide stored tables, as full rows are shuffled only for the sort. First occurrences are found by
    fingerprint, and their positions are unioned in as marker rows that identify the rows to keep.
    """
    df, flag_col = nan_to_null(df), make_unique_column_name("_is_row", *df.columns)
    first_positions = (
        df.groupBy(row_fingerprint(df.drop(order_col)))
        .agg(F.min(order_col).alias(order_col))
        .select(order_col)
    )
    combined = union_all(
        [df.withColumn(flag_col, lit(True)), materialize_unless_small(first_positions)]
    )
    has_marker = count("*").over(Window.partitionBy(order_col)) == 2
    return (
        combined.repartitionByRange(order_col)
        .withColumn(flag_col, col(flag_col) & has_marker)
        .filter(flag_col)
        .drop(flag_col)
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Return a SHA-256 hash of each row. Adding zero normalises -0.0 to 0.0 so that both hash the same."""
    values = (
        col(quoted(name)) + 0.0 if dtype == "double" else col(quoted(name))
        for name, dtype in df.dtypes
    )
    return unhex(
        sha2(
            to_json(struct(*(value.alias(str(i)) for i, value in enumerate(values)))),
            256,
        )
    )
