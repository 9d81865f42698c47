"""Table-wide sketches built with a two-level tree aggregation.

A plain aggregation merges the sketches of all input splits in one task, and a large table can have a million splits.
Here the scan keeps its full parallelism, groups of splits are merged in parallel, and a final merge combines them.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from tallyroom.functions.literals import literal_array
from tallyroom.functions.names import make_unique_column_name
from tallyroom.operators.sizing import estimate_split_count

SPLITS_PER_PART = 1000

# With high probability, a KLL sketch of size k has a normalized rank error below 4 / k.
_SIZE_PER_ACCURACY = 4
_LEAST_SIZE, _GREATEST_SIZE = 8, 65_535


def group_by_partial(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` within each bucket of splits. Aggregate again by ``keys`` to merge the partial results."""
    num_buckets = math.ceil(estimate_split_count(df) / SPLITS_PER_PART)
    if num_buckets <= 1:
        return df.groupBy(*keys)
    bucket_col = make_unique_column_name("_part", *df.columns)
    return df.withColumn(bucket_col, spark_partition_id() % num_buckets).groupBy(
        *keys, bucket_col
    )


def build_quantile_sketches(
    df: DataFrame, values: Mapping[str, Column], accuracy: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a KLL sketch (Karnin, Lang and Liberty, 2016) of each named value, with one row per group of ``keys``.

    Null and NaN are ignored. The rank error is random and up to ``1 / accuracy``, so results may differ between runs.
    """
    sketch_size = min(max(_SIZE_PER_ACCURACY * accuracy, _LEAST_SIZE), _GREATEST_SIZE)
    sketch_exprs = (
        kll_sketch_agg_double(value.cast("double"), sketch_size).alias(name)
        for name, value in values.items()
    )
    partial_df = group_by_partial(df, *keys).agg(*sketch_exprs)
    return partial_df.groupBy(*keys).agg(
        *(kll_merge_agg_double(name, sketch_size).alias(name) for name in values)
    )


def value_count(sketch: str) -> Column:
    """Return the exact number of values added to a quantile sketch."""
    return kll_sketch_get_n_double(sketch)


def sketch_quantiles(sketch: str, probabilities: Sequence[float]) -> Column:
    """Return approximate quantiles for ``probabilities`` between 0 and 1, or null if the sketch is empty."""
    return when(
        value_count(sketch) > 0,
        kll_sketch_get_quantile_double(sketch, literal_array(probabilities, "double")),
    )


def estimate_frequent_values(df: DataFrame, value: Column, limit: int) -> dict:
    """Map up to ``limit`` of an expression's most frequent values to their estimated relative frequencies."""
    partial_df = group_by_partial(df.select(value.alias("value"))).agg(
        F.count("*").alias("count"),
        expr(f"approx_top_k_accumulate(value, {5 * limit})").alias("sketch"),
    )
    # Group by a constant: without a key, Spark also combines sketches in empty partitions, which raises an error.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("count"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {5 * limit}), {limit})"
        ),
    )
    return {
        item: count / total
        for _, total, counts in merged_df.collect()
        for item, count in counts
    }
