"""Column expressions and joins shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyroom.functions.literals import literal_array
from tallyroom.functions.names import quoted, make_unique_column_name
from tallyroom.operators.joins import lookup_join


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD so Python can decode the text. Spark strings may contain arbitrary bytes."""
    return make_valid_utf8(text_or_empty(col_name))


def document_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array column, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    strides = literal_array([1 << power for power in range(31)], "int")
    return let(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct passes through a generator, so it is evaluated once per row: the optimizer cannot inline the
    expression into a downstream filter or into each field reference.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        inline(array(struct_col))
    )


def join_on_key_expression(
    df: DataFrame, key_expr: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` by matching ``key_expr`` to its unique ``key`` column, handling skewed keys."""
    join_key = make_unique_column_name("_key", *df.columns, *lookup_df.columns)
    keyed_df = df.withColumn(join_key, key_expr).drop(*lookup_df.drop("key").columns)
    return lookup_join(
        keyed_df, lookup_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)
