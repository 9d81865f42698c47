"""Rank rows by a measure in descending order.

Null measures sort last. Ties are broken by ascending label with nulls first, so rankings are
deterministic. Each function adds a one-based ``rank_no`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
)

from tallyroom.operators.joins import lookup_join
from tallyroom.operators.ordering import order_by_ranges
from tallyroom.operators.sizing import is_small_input
from tallyroom.sources.scratch import materialize, materialize_unless_small

RANK = "rank_no"


def _ranking_order(measure_col: str, label_col: str) -> list[Column]:
    return [desc_nulls_last(measure_col), asc_nulls_first(label_col)]


def rank_in_single_partition(
    df: DataFrame, measure_col: str, label_col: str
) -> DataFrame:
    """Rank rows in a single partition. Use only for inputs known to be small, such as the twelve months."""
    return df.withColumn(
        RANK,
        F.row_number().over(Window.orderBy(*_ranking_order(measure_col, label_col))),
    )


def top_k(df: DataFrame, measure_col: str, label_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each partition keeps its own top ``k``, avoiding a global sort."""
    return rank_in_single_partition(
        df.orderBy(*_ranking_order(measure_col, label_col)).limit(k),
        measure_col,
        label_col,
    )


def top_k_per_group(
    df: DataFrame, group_cols: list[str], measure_col: str, label_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_ranking_order(measure_col, label_col))
    )
    return df.withColumn(RANK, row_number).filter(col(RANK) <= k)


def rank_distributed(df: DataFrame, measure_col: str, label_col: str) -> DataFrame:
    """Rank an input of any size in parallel, falling back to a single partition if it is small."""
    df = materialize_unless_small(df)
    if is_small_input(df):
        return rank_in_single_partition(df, measure_col, label_col)
    # A label prefix distributes tied rows across ranges while keeping the range boundaries short.
    measure_keys = isnull(measure_col), -col(measure_col)
    label_prefix = (
        left(label_col, lit(64))
        if dict(df.dtypes)[label_col] == "string"
        else col(label_col)
    )
    ordered = order_by_ranges(
        df, *measure_keys, label_col, position=struct(*measure_keys, label_prefix)
    )
    return ordered.numbered(RANK).rows.withColumn(RANK, (col(RANK) + 1).cast("int"))


def rank_with_ties(df: DataFrame, measure_col: str) -> DataFrame:
    """Rank an input of any size with SQL ``RANK`` semantics. Rows with a null measure get a null rank.

    Only distinct values are sorted, so a value shared by most rows costs no more to sort than a single row.
    """
    df = materialize(df)
    value_counts_df = df.filter(isnotnull(measure_col)).groupBy(measure_col).count()
    preceding_counts_df = (
        order_by_ranges(value_counts_df, -col(measure_col))
        .with_total_before("ahead", col("count"))
        .rows
    )
    ranks_df = preceding_counts_df.select(measure_col, (col("ahead") + 1).alias(RANK))
    return lookup_join(df, ranks_df, measure_col, "left").select(*df.columns, RANK)
