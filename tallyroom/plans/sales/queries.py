"""Sales reports and jobs over a data directory containing ``order_lines`` and the CSV archive ``sales_csv``.

Jobs write to ``output``, which defaults to a scratch directory that is deleted when the application exits.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyroom.operators.profiling import count_duplicate_keys
from tallyroom.plans.sales import (
    audit,
    breakdowns,
    corrections,
    customers,
    estimates,
    jobs,
    products,
    reports,
)
from tallyroom.plans.sales.star import SalesStar
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.csv_files import read_delivery
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES)


def _deliveries_path(data_dir: str) -> str:
    return table_path(data_dir, "sales_csv")


def sales_load_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered files, write all standard reports, and return the report metrics."""
    return jobs.load_and_report(
        spark, _deliveries_path(data_dir), output or new_scratch_path(spark)
    )


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the sales table with the delivered lines upserted by ``row_id``."""
    existing_df = _lines(spark, data_dir)
    return corrections.merge_corrections(
        existing_df, _deliveries_path(data_dir), output or new_scratch_path(spark)
    )


def dedup_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove exact duplicates from the sales table and flag lines that still share a ``row_id``."""
    return corrections.deduplicate_lines(
        _lines(spark, data_dir), output or new_scratch_path(spark)
    )


def audit_sales_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines with nulls, out-of-range values, duplicate row ids, or conflicting values for the same id."""
    return audit.audit_lines(_lines(spark, data_dir), output or new_scratch_path(spark))


def build_sales_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a star schema from the sales table, append the delivered files, and return all lines with surrogate keys."""
    star = SalesStar(spark, output or new_scratch_path(spark))
    star.start_from(_lines(spark, data_dir))
    star.add_delivery(_deliveries_path(data_dir))
    return star.lines()


def preview_order_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return ``n`` arbitrary lines with their customer and profit."""
    return reports.preview(_lines(spark, data_dir), n)


def lines_in_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = DEFAULT_REPORT_SETTINGS.first_day,
    last: date = DEFAULT_REPORT_SETTINGS.last_day,
) -> DataFrame:
    """Return lines ordered within an inclusive date range (default: 2016-01-01 to 2017-01-01)."""
    return reports.filter_by_order_date(_lines(spark, data_dir), first, last)


def first_class_shipments(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_REPORT_SETTINGS.ship_mode
) -> DataFrame:
    """Return the order id and date of each line with the given ship mode (default: First Class)."""
    return reports.filter_by_ship_mode(_lines(spark, data_dir), mode)


def negative_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with negative sales."""
    return reports.filter_negative_sales(_lines(spark, data_dir))


def duplicate_row_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct row ids and duplicate rows."""
    return count_duplicate_keys(_lines(spark, data_dir), "row_id")


def category_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total, average, maximum and minimum sales per category."""
    return reports.category_stats(_lines(spark, data_dir))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct customer count per region."""
    return reports.customers_per_region(_lines(spark, data_dir))


def profit_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by profit."""
    return reports.profit_by_segment(_lines(spark, data_dir))


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_REPORT_SETTINGS.top_products
) -> DataFrame:
    """Return the top ``k`` product names by revenue (default: 3)."""
    return reports.top_products(_lines(spark, data_dir), k)


def top_categories_by_profit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_REPORT_SETTINGS.top_categories
) -> DataFrame:
    """Return the top ``k`` categories by profit (default: 5)."""
    return reports.top_categories(_lines(spark, data_dir), k)


def revenue_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by total revenue across all years."""
    return reports.revenue_by_month_name(_lines(spark, data_dir))


def top_customers_by_orders(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_REPORT_SETTINGS.top_customers
) -> DataFrame:
    """Return the top ``k`` customer names by order count (default: 10)."""
    return reports.top_customers_by_orders(_lines(spark, data_dir), k)


def top_customers_by_profit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_REPORT_SETTINGS.top_customers
) -> DataFrame:
    """Return the top ``k`` customer names by profit (default: 10)."""
    return reports.top_customers_by_profit(_lines(spark, data_dir), k)


def high_sales_low_profit_cities(
    spark: SparkSession,
    data_dir: str,
    sales_above: Decimal = DEFAULT_REPORT_SETTINGS.sales_above,
    profit_below: Decimal = DEFAULT_REPORT_SETTINGS.profit_below,
) -> DataFrame:
    """Rank cities with high sales and low profit by revenue (default: sales above 10000, profit below 1000)."""
    return reports.high_sales_low_profit_cities(
        _lines(spark, data_dir), sales_above, profit_below
    )


def city_sales_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue and profit per city, ignoring case and accents in the city name."""
    return breakdowns.totals_by_normalised_key(_lines(spark, data_dir), "city")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category alongside the prior-month and prior-year values."""
    return breakdowns.monthly_trend(_lines(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product names by revenue for each region and year."""
    return breakdowns.top_products_per_region(_lines(spark, data_dir))


def profit_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and loss-making line counts by category and discount band."""
    return breakdowns.profit_by_discount_band(_lines(spark, data_dir))


def approx_customers_per_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per region, by year and overall, from persisted sketches."""
    sketches = estimates.write_customer_sketches(
        _lines(spark, data_dir), output or new_scratch_path(spark)
    )
    return estimates.estimate_customers_from_sketches(sketches)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th percentiles of line sales per category."""
    return estimates.estimate_sales_quantiles(_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids connected by shared names and include each group's size and revenue."""
    return products.build_identity_groups(_lines(spark, data_dir))


def customer_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer totals for customers who share a name and are merged in name-based rankings."""
    return customers.find_shared_names(_lines(spark, data_dir))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id and name variant to a resolved buyer, with the match evidence."""
    return customers.resolve_buyers(_lines(spark, data_dir))


def top_buyers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by profit, merging name variants and separating buyers who share a name."""
    return customers.top_buyers(customers.resolve_buyers(_lines(spark, data_dir)))
