"""Listing cleaning rules: fill missing values, then deduplicate, then label discounts.

The order matters. Filling first merges rows that differed only in a missing value, and can make identical rows
distinct when they are forward-filled from different preceding rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tallyroom.functions.labels import sale_label
from tallyroom.operators.cleaning import (
    deduplicate_keep_first,
    fill_constants,
    nan_to_null,
)
from tallyroom.operators.ordering import OrderedRows, order_by_ranges

# Defaults for missing values, by column.
FILL_VALUES = {
    "discount": 0,
    "seller_name": "Unknown Seller",
    "seller_information": "No Information",
}

# A top-rated listing has at least this rating, from more than this many buyers.
TOP_RATED_MIN_RATING = 4.5
TOP_RATED_COUNT_THRESHOLD = 100


def fill_missing_values(ordered_listings: OrderedRows) -> DataFrame:
    """Fill missing values with defaults and forward-fill ``variations`` over the whole crawl, across products."""
    return fill_constants(
        ordered_listings.filled_forward("variations").rows, FILL_VALUES
    )


def with_sale_label(listings_df: DataFrame) -> DataFrame:
    """Add a ``sale`` label derived from the discount."""
    return listings_df.withColumn("sale", sale_label(col("discount")))


def deduplicate_and_label(filled_df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate rows, keeping the first occurrence and its original row number, and add the sale label."""
    return with_sale_label(deduplicate_keep_first(filled_df, order_col).drop("copies"))


def clean(listings_df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Apply all cleaning steps. ``order_col`` must be numeric and unique."""
    return deduplicate_and_label(
        fill_missing_values(order_by_ranges(listings_df, order_col)), order_col
    )


def is_top_rated() -> Column:
    """Return a predicate for listings that meet the top-rated thresholds. Missing ratings never qualify."""
    return (
        (col("rating") >= TOP_RATED_MIN_RATING)
        & ~isnan("rating")
        & (col("ratings_count") > TOP_RATED_COUNT_THRESHOLD)
    )


def top_rated(listings_df: DataFrame) -> DataFrame:
    """Return the listings that meet the rating and rating count thresholds."""
    return nan_to_null(listings_df.filter(is_top_rated()))


def select_ratings(listings_df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Select each listing's row number, product ID, title and rating."""
    return nan_to_null(listings_df.select(order_col, "product_id", "title", "rating"))


def summarise_cleaning(listings_df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Return one row with the table's shape before and after cleaning and the number of values filled per column."""
    data_cols = [name for name in listings_df.columns if name != order_col]
    null_flags = struct(
        *(isnull(name).alias(name) for name in [*FILL_VALUES, "variations"])
    )
    filled_df = fill_missing_values(
        order_by_ranges(
            nan_to_null(listings_df).withColumn("gap", null_flags), order_col
        )
    )
    metric_conditions = {
        "rows_before": lit(True),
        "discounts_filled": col("gap.discount"),
        "seller_names_filled": col("gap.seller_name"),
        "seller_information_filled": col("gap.seller_information"),
        "variations_filled": col("gap.variations") & isnotnull("variations"),
        "variations_unfilled": isnull("variations"),
    }
    deduplicated_df = filled_df.groupBy(*data_cols).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    rows_before, *fill_counts = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in metric_conditions
    )
    return deduplicated_df.agg(
        rows_before,
        count("*").alias("rows_after"),
        lit(len(data_cols)).alias("column_count"),
        *fill_counts
    )


def summarise_by_seller(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate cleaned listings by seller and sale label."""
    return cleaned_df.groupBy("seller_name", "sale").agg(
        count("*").alias("listing_count"),
        count_if(is_top_rated()).alias("top_rated_count"),
        avg("discount").alias("avg_discount"),
        avg("rating").alias("avg_rating"),
    )
