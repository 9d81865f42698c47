"""Table profiling: shape, column types, head and tail, missing values and value ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyroom.operators.cleaning import nan_to_null
from tallyroom.operators.sizing import is_small_input
from tallyroom.sources.tables import literal_dataframe


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts as a single row."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the column names and data types in schema order."""
    columns = (
        {"ordinal": ordinal, "column_name": name, "data_type": data_type}
        for ordinal, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return literal_dataframe(
        df.sparkSession, "ordinal int, column_name string, data_type string", columns
    )


def head(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_col``, which must be unique."""
    return _take_ordered(df, order_col, asc(order_col), n)


def tail(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ascending order of ``order_col``, which must be unique."""
    return _take_ordered(df, order_col, desc(order_col), n).orderBy(order_col)


def _take_ordered(
    df: DataFrame, order_col: str, sort_expr: Column, n: int
) -> DataFrame:
    """Take ``n`` sorted rows. For large inputs, first find bounds from ``order_col`` alone to enable data skipping."""
    if not is_small_input(df):
        lower_bound, upper_bound = (
            df.select(order_col)
            .orderBy(sort_expr)
            .limit(n)
            .agg(F.min(order_col), F.max(order_col))
            .first()
        )
        df = df.filter(col(order_col).between(lower_bound, upper_bound))
    return df.orderBy(sort_expr).limit(n)


def head_and_tail(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``side`` and numbered within each side by ``place``."""
    row_number = F.row_number().over(Window.orderBy(order_col)).alias("place")
    head_df = head(df, order_col, n).select(lit("head").alias("side"), row_number, "*")
    return head_df.union(tail(df, order_col, n).select(lit("tail"), row_number, "*"))


def null_mask(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return a boolean mask that is true for null or NaN values, leaving ``passthrough_cols`` unmasked."""
    return nan_to_null(df).withColumns(
        {name: isnull(name) for name in df.columns if name not in passthrough_cols}
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    count_exprs = [count_if(isnull(name)).alias(name) for name in df.columns]
    return (
        nan_to_null(df)
        .agg(*count_exprs)
        .unpivot([], df.columns, "column_name", "missing_count")
    )


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the total, distinct-key and duplicate counts as a single row. Null keys count as duplicates."""
    counts_df = df.agg(
        count("*").alias("total_rows"), count_distinct(key).alias("unique_rows")
    )
    return counts_df.withColumn(
        "duplicate_rows", col("total_rows") - col("unique_rows")
    )


def profile_columns(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Compute per-column missing and exact distinct counts, max string length, and min/max/mean of ``measure_cols``.

    The table is scanned once. All statistics are derived from value counts, which combine repeated values
    before the shuffle and distribute the rest evenly.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]

    def build_cell_struct(name: str) -> Column:
        # Casting integers or decimals to double can lose precision, so they are counted by their string form.
        numeric_value = col(name) if name in measure_cols else lit(None)
        string_value = (
            lit(None) if name in measure_cols and name in float_cols else col(name)
        )
        return struct(
            lit(name).alias("column_name"),
            numeric_value.cast("double").alias("number"),
            string_value.cast("string").alias("text"),
        )

    unpivoted_df = nan_to_null(df).select(
        inline(array(*map(build_cell_struct, df.columns)))
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "number", "text").count()
    is_missing = isnull("number") & isnull("text")
    stats_df = value_counts_df.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_missing, col("count"))).alias("missing_count"),
        count_if(~is_missing).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (
            F.sum(col("number") * col("count")) / F.sum(when(~is_missing, col("count")))
        ).alias("mean_value"),
        F.max(when(col("column_name").isin(string_cols), length("text"))).alias(
            "max_length"
        ),
    )
    profile_df = (
        column_types(df).select("column_name").join(stats_df, "column_name", "left")
    )
    return profile_df.fillna(0, ["row_count", "missing_count", "distinct_count"])
