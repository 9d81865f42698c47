"""Listing reports and jobs over a data directory containing ``listings`` and the CSV archive ``listings_csv``.

Jobs write to ``output``, which defaults to a scratch directory that is removed when the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyroom.operators import profiling
from tallyroom.operators.cleaning import (
    deduplicate_keep_first,
    drop_columns,
    fill_constants,
    nan_to_null,
)
from tallyroom.operators.medians import fill_medians
from tallyroom.operators.ordering import order_by_ranges
from tallyroom.plans.listings import cleaning, jobs
from tallyroom.schemas import LISTINGS
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table, table_path

MEASURES = ("rating", "ratings_count", "discount")


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


def _crawl_path(data_dir: str) -> str:
    return table_path(data_dir, "listings_csv")


def clean_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw crawl, fill missing values, deduplicate, label discounts and export the result as CSV."""
    return jobs.clean_crawl(
        spark, _crawl_path(data_dir), output or new_scratch_path(spark)
    )


def read_listings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw crawl into a typed table with rows numbered in file order."""
    return jobs.import_crawl(
        spark, _crawl_path(data_dir), output or new_scratch_path(spark)
    )


def infer_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw crawl's schema from its header and all of its values."""
    return jobs.infer_crawl_types(spark, _crawl_path(data_dir))


def export_listings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the listings as CSV with their row numbers, and read the files back."""
    return jobs.export_listings(
        _read_listings(spark, data_dir), output or new_scratch_path(spark)
    )


def listings_head_and_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of the crawl."""
    return nan_to_null(
        profiling.head_and_tail(_read_listings(spark, data_dir), "row_no", n)
    )


def listings_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the listings, excluding ``row_no``."""
    return profiling.shape(_read_listings(spark, data_dir).drop("row_no"))


def listings_null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean mask of the missing values in the listings."""
    return profiling.null_mask(_read_listings(spark, data_dir), "row_no")


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column before cleaning: missing count, distinct count, numeric range and maximum string length."""
    return profiling.profile_columns(
        _read_listings(spark, data_dir).drop("row_no"), MEASURES
    )


def listing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product, title and rating of every listing."""
    return cleaning.select_ratings(_read_listings(spark, data_dir))


def top_rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a rating of at least 4.5 and more than 100 ratings."""
    return cleaning.top_rated(_read_listings(spark, data_dir))


def label_listing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's seller, discount and sale label, filling missing values with constants."""
    offers = _read_listings(spark, data_dir).select(
        "row_no", "product_id", *cleaning.FILL_VALUES
    )
    return cleaning.with_sale_label(fill_constants(offers, cleaning.FILL_VALUES))


def fill_listing_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing measures, imputing missing values with each column's exact median."""
    return fill_medians(
        _read_listings(spark, data_dir).select("row_no", "product_id", *MEASURES),
        MEASURES,
    )


def approx_fill_listing_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the listing measures with single-pass approximate medians and count the missing values per row."""
    measures_df = nan_to_null(
        _read_listings(spark, data_dir).select("row_no", "product_id", *MEASURES)
    )
    null_count = sum(isnull(name).cast("int") for name in MEASURES)
    return fill_medians(
        measures_df.withColumn("missing_cells", null_count), MEASURES, exact=False
    )


def drop_incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the mostly empty customer comments column, then drop listings with any missing value."""
    return drop_columns(_read_listings(spark, data_dir), "what_customers_said").dropna()


def fill_variations_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill ``variations`` and record the source row of each value."""
    source_row_no = when(isnotnull("variations"), col("row_no")).alias("source_row_no")
    listings = _read_listings(spark, data_dir).select(
        "row_no", "product_id", "variations", source_row_no
    )
    return (
        order_by_ranges(listings, "row_no")
        .filled_forward("variations", "source_row_no")
        .rows
    )


def dedup_listings_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings, keeping the first row of each group with its occurrence count."""
    return deduplicate_keep_first(_read_listings(spark, data_dir), "row_no")


def listings_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by cleaning and the values changed by each fill step."""
    return cleaning.summarise_cleaning(_read_listings(spark, data_dir))


def seller_sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, mean discount and mean rating of the cleaned listings by seller and sale label."""
    return cleaning.summarise_by_seller(cleaning.clean(_read_listings(spark, data_dir)))
