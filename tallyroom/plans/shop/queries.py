"""Shop reports and jobs over a data directory with the four ``shop_*`` tables and the four ``*_inserts`` logs.

Jobs write to ``output``, which defaults to a scratch directory that is removed when the application exits.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyroom.operators import rules
from tallyroom.operators.joins import union_all
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS
from tallyroom.plans.shop import baskets, checks, jobs, loading, reports, revenue
from tallyroom.plans.shop.tables import read_shop, read_submissions
from tallyroom.schemas import (
    CUSTOMERS,
    CUSTOMERS_TARGET,
    ORDERS_TARGET,
    PRODUCTS_TARGET,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tallyroom.sources.journal import publish_version
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table

# Pin "today" so that log replays are deterministic. Pass None to use the current date.
REPLAY_DAY = date(2025, 1, 15)


def _read_customers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CUSTOMERS), read_table(spark, data_dir, ORDERS)


def shop_load_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date | None = REPLAY_DAY,
) -> DataFrame:
    """Load the shop tables, write all standard reports, and return their metrics."""
    stored = read_shop(spark, data_dir)
    submitted = read_submissions(spark, data_dir)
    return jobs.load_and_report(
        stored, submitted, output or new_scratch_path(spark), today=today
    )


def append_products_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append products from statements that pass validation and return the updated table."""
    stored = read_table(spark, data_dir, PRODUCTS)
    submitted = read_table(spark, data_dir, PRODUCTS_TARGET.log)
    return loading.append_statements(
        PRODUCTS_TARGET, stored, submitted, output or new_scratch_path(spark)
    )


def append_orders_validated(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date | None = REPLAY_DAY,
) -> DataFrame:
    """Append orders from statements that pass validation and return the updated table."""
    customers, stored = _read_customers_and_orders(spark, data_dir)
    submitted = read_table(spark, data_dir, ORDERS_TARGET.log)
    output = output or new_scratch_path(spark)
    return loading.append_statements(
        ORDERS_TARGET, stored, submitted, output, {CUSTOMERS: customers}, today
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid submission per product and return the updated table."""
    stored = read_table(spark, data_dir, PRODUCTS)
    submitted = read_table(spark, data_dir, PRODUCTS_TARGET.log)
    return loading.upsert_products(stored, submitted, output or new_scratch_path(spark))


def apply_insert_defaults(
    spark: SparkSession, data_dir: str, today: date | None = REPLAY_DAY
) -> DataFrame:
    """Return each submitted row's values after filling in column defaults and, where requested, today's date."""
    return checks.get_defaulted_values(read_submissions(spark, data_dir), today)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys across stored and submitted rows."""
    return checks.find_primary_key_violations(
        read_shop(spark, data_dir), read_submissions(spark, data_dir)
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate email addresses across stored and submitted customers, ignoring case."""
    stored = read_table(spark, data_dir, CUSTOMERS)
    submitted = read_table(spark, data_dir, CUSTOMERS_TARGET.log)
    return checks.find_duplicate_emails(stored, submitted)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of submitted rows."""
    return checks.find_cell_violations(
        read_submissions(spark, data_dir), rules.required_rules
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted prices, quantities, stock levels, totals and discounts that are out of range."""
    return checks.find_cell_violations(
        read_submissions(spark, data_dir), rules.range_rules
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted strings and decimals that exceed their column's length or precision."""
    return checks.find_cell_violations(
        read_submissions(spark, data_dir), rules.size_rules
    )


def check_allowed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted orders whose status is not an allowed value."""
    return checks.find_invalid_statuses(read_table(spark, data_dir, ORDERS_TARGET.log))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted orders and items whose foreign keys match no stored or submitted parent row."""
    return checks.find_foreign_key_violations(
        read_shop(spark, data_dir), read_submissions(spark, data_dir)
    )


def write_shop_clustered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables clustered for filtering on their indexed columns, and summarise the output per value."""
    clustered_tables = jobs.write_clustered(
        read_shop(spark, data_dir), output or new_scratch_path(spark)
    )
    return union_all(
        jobs.summarise_indexed_columns(df, table)
        for table, df in clustered_tables.items()
    )


def flatten_shop_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize the four tables to one row per order item, then write and return the result."""
    return jobs.write_order_lines(
        read_shop(spark, data_dir), output or new_scratch_path(spark)
    )


def export_customers_and_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left join customers to orders, then write and return the resulting wide table."""
    joined = reports.customers_and_orders(*_read_customers_and_orders(spark, data_dir))
    return publish_version(
        joined, output or new_scratch_path(spark), "customers_and_orders"
    )


def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customers table."""
    return read_table(spark, data_dir, CUSTOMERS)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name and city."""
    return reports.select_customer_directory(read_table(spark, data_dir, CUSTOMERS))


def customers_joined_in_year(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_REPORT_SETTINGS.join_year,
    state: str = DEFAULT_REPORT_SETTINGS.state,
) -> DataFrame:
    """Return customers in ``state`` who joined in ``year`` (default: Maharashtra, 2024)."""
    return reports.filter_by_join_year_and_state(
        read_table(spark, data_dir, CUSTOMERS), year, state
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return reports.categories(read_table(spark, data_dir, PRODUCTS))


def costly_electronics(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_REPORT_SETTINGS.category,
    price_above: Decimal = DEFAULT_REPORT_SETTINGS.price_above,
) -> DataFrame:
    """Return products in ``category`` priced above a threshold (default: electronics above 2000)."""
    return reports.filter_by_category_and_price(
        read_table(spark, data_dir, PRODUCTS), category, price_above
    )


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum product price per category."""
    return reports.price_stats(read_table(spark, data_dir, PRODUCTS))


def high_priced_categories(
    spark: SparkSession,
    data_dir: str,
    mean_above: Decimal = DEFAULT_REPORT_SETTINGS.price_above,
) -> DataFrame:
    """Return categories whose mean price exceeds ``mean_above`` (default: 2000)."""
    return reports.high_priced_categories(
        read_table(spark, data_dir, PRODUCTS), mean_above
    )


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as Budget, Mid-Range or Premium."""
    return reports.price_tiers(read_table(spark, data_dir, PRODUCTS))


def delivered_orders(
    spark: SparkSession, data_dir: str, status: str = DEFAULT_REPORT_SETTINGS.status
) -> DataFrame:
    """Return orders with the given status (default: Delivered)."""
    return reports.filter_by_status(read_table(spark, data_dir, ORDERS), status)


def orders_in_period_not_cancelled(
    spark: SparkSession,
    data_dir: str,
    first: date = DEFAULT_REPORT_SETTINGS.first_order_day,
    last: date = DEFAULT_REPORT_SETTINGS.last_order_day,
) -> DataFrame:
    """Return non-cancelled orders in an inclusive date range (default: 2024-08-10 to 2024-08-25)."""
    return reports.filter_not_cancelled_between(
        read_table(spark, data_dir, ORDERS), first, last
    )


def order_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, delivered and undelivered order counts, plus delivered revenue."""
    return reports.delivery_totals(read_table(spark, data_dir, ORDERS))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per status, ranked by revenue."""
    return reports.status_summary(read_table(spark, data_dir, ORDERS))


def orders_with_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    return reports.orders_with_names(*_read_customers_and_orders(spark, data_dir))


def customers_with_any_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return reports.customers_with_any_orders(
        *_read_customers_and_orders(spark, data_dir)
    )


def submitted_orders_with_any_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw submitted orders to stored customers."""
    orders = read_table(spark, data_dir, ORDERS_TARGET.log).select(
        "entry_id", *ORDERS.columns
    )
    joined = reports.orders_with_any_customer(
        read_table(spark, data_dir, CUSTOMERS), orders
    )
    return joined.select(
        "entry_id", *(name for name in joined.columns if name != "entry_id")
    )


def order_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their order ID, product name, charged price and discount."""
    return reports.item_details(
        *(
            read_table(spark, data_dir, table)
            for table in (ORDER_ITEMS, ORDERS, PRODUCTS)
        )
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total differs from the sum of their items."""
    return revenue.find_unreconciled_orders(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ORDER_ITEMS)
    )


def revenue_by_state_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders, customers, units and revenue by state, category and price tier."""
    return revenue.aggregate_by_state_and_tier(read_shop(spark, data_dir))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by delivered revenue, including those with no orders."""
    return revenue.rank_customers_by_revenue(
        *_read_customers_and_orders(spark, data_dir)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products with a minimum support of five orders and 0.05% of all orders."""
    return baskets.ordered_together(read_table(spark, data_dir, ORDER_ITEMS))
