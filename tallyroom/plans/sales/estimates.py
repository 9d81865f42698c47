"""Approximate aggregates from small, mergeable sketches, for when shuffling every customer or amount is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
    xxhash64,
    year,
)

from tallyroom.operators.sketches import (
    group_by_partial,
    build_quantile_sketches,
    sketch_quantiles,
    value_count,
)
from tallyroom.sources.journal import publish_version

# 2 ** 15 registers give a standard error of 0.6 % in at most 32 KB.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def write_customer_sketches(lines: DataFrame, output: str) -> DataFrame:
    """Write a HyperLogLog sketch of customer ids for each region and year, and return the stored table."""
    # Hash first, because the sketch would skip an empty id as if it were null.
    customer_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    partial_sketches = group_by_partial(
        lines, "region", year("order_date").alias("year")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg(customer_hash, SKETCH_BITS).alias("customers"),
    )
    sketches = partial_sketches.groupBy("region", "year").agg(
        F.sum("line_count").alias("line_count"),
        hll_union_agg("customers").alias("customers"),
    )
    return publish_version(sketches, output, "customer_sketches")


def estimate_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct customers per region and ``period`` (a year, 'undated' or 'all')."""
    year_label = when(isnull("year"), "undated").otherwise(
        format_string("%04d", "year")
    )
    period_sketches = sketches.withColumn(
        "period", explode(array(year_label, lit("all")))
    )
    return period_sketches.groupBy("region", "period").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_sales_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return approximate percentiles of line sales, with one row per category and percentile."""
    lines_with_sales = lines.filter(isnotnull("sales"))
    sketches = build_quantile_sketches(
        lines_with_sales, {"sketch": col("sales")}, QUANTILE_ACCURACY, keys=["category"]
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    percentile_map = map_from_arrays(
        lit(list(percentiles)), sketch_quantiles("sketch", probabilities)
    )
    exploded = sketches.select(
        "*", explode(percentile_map).alias("percentile", "approx_sales")
    )
    return exploded.select(
        "category",
        "percentile",
        value_count("sketch").alias("value_count"),
        "approx_sales",
    )
