"""Standard extracts and reports on sales lines.

Strings are compared exactly unless ``spelling`` sets another collation. Nulls form their own group, and
lines are not deduplicated.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, month

from tallyroom.functions.dates import month_name
from tallyroom.functions.money import (
    exact_sum,
    money_sum,
    round_total_to_cents,
    total_to_double,
)
from tallyroom.operators.ranking import (
    rank_in_single_partition,
    rank_distributed,
    top_k,
)
from tallyroom.operators.spelling import Collation
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS


def preview(lines_df: DataFrame, n: int = 3) -> DataFrame:
    """Return ``n`` arbitrary lines with their customer and profit, without a full table scan."""
    return lines_df.select(
        "order_id", "customer_id", "customer_name", "country", "profit"
    ).limit(n)


def filter_by_order_date(
    lines_df: DataFrame,
    start_date: date = DEFAULT_REPORT_SETTINGS.first_day,
    end_date: date = DEFAULT_REPORT_SETTINGS.last_day,
) -> DataFrame:
    """Return lines ordered between ``start_date`` and ``end_date``, inclusive."""
    return lines_df.filter(col("order_date").between(start_date, end_date))


def filter_by_ship_mode(
    lines_df: DataFrame,
    ship_mode: str = DEFAULT_REPORT_SETTINGS.ship_mode,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the order id and date of each line with the given ship mode."""
    return lines_df.filter(spelling.of("ship_mode") == ship_mode).select(
        "order_id", "order_date", "ship_mode"
    )


def filter_negative_sales(lines_df: DataFrame) -> DataFrame:
    """Return lines with negative sales, which indicate refunds or data errors."""
    return lines_df.filter(col("sales") < 0)


def category_stats(
    lines_df: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Return the line count and unrounded total, average, maximum and minimum sales per category."""
    return category_totals(lines_df, spelling).drop("revenue", "total_profit")


def category_totals(
    lines_df: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Return the ``category_stats`` columns plus revenue and profit rounded to cents."""
    return spelling.grouped(
        lines_df,
        "category",
        count("*").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        avg("sales").alias("avg_sales"),
        F.max("sales").alias("highest_sale"),
        F.min("sales").alias("lowest_sale"),
        money_sum("sales", lines_df).alias("revenue"),
        money_sum("profit", lines_df).alias("total_profit"),
    )


def customers_per_region(
    lines_df: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Return the exact count of distinct customer ids per region."""
    return spelling.grouped(
        lines_df,
        "region",
        count_distinct(spelling.of("customer_id")).alias("unique_customers"),
    )


def profit_by_segment(
    lines_df: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Rank all customer segments by profit."""
    return rank_distributed(
        _profit_by(lines_df, "segment", spelling), "total_profit", "segment"
    )


def top_products(
    lines_df: DataFrame,
    k: int = DEFAULT_REPORT_SETTINGS.top_products,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the top ``k`` product names by revenue, combining product ids that share a name."""
    revenue_df = spelling.grouped(
        lines_df, "product_name", money_sum("sales", lines_df).alias("revenue")
    )
    return top_k(revenue_df, "revenue", "product_name", k)


def top_categories(
    lines_df: DataFrame,
    k: int = DEFAULT_REPORT_SETTINGS.top_categories,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the top ``k`` categories by profit."""
    return top_k(
        _profit_by(lines_df, "category", spelling), "total_profit", "category", k
    )


def revenue_by_month_name(lines_df: DataFrame) -> DataFrame:
    """Rank calendar months by total revenue across all years."""
    monthly_df = lines_df.groupBy(month("order_date").alias("month")).agg(
        money_sum("sales", lines_df).alias("revenue")
    )
    return rank_in_single_partition(
        monthly_df.select(month_name(col("month")).alias("month_name"), "revenue"),
        "revenue",
        "month_name",
    )


def top_customers_by_orders(
    lines_df: DataFrame,
    k: int = DEFAULT_REPORT_SETTINGS.top_customers,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the top ``k`` customer names by distinct order count, combining customers who share a name."""
    order_counts_df = spelling.grouped(
        lines_df,
        "customer_name",
        count_distinct(spelling.of("order_id")).alias("orders_count"),
    )
    return top_k(order_counts_df, "orders_count", "customer_name", k)


def top_customers_by_profit(
    lines_df: DataFrame,
    k: int = DEFAULT_REPORT_SETTINGS.top_customers,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the top ``k`` customer names by profit, combining customers who share a name."""
    return top_k(
        _profit_by(lines_df, "customer_name", spelling),
        "total_profit",
        "customer_name",
        k,
    )


def high_sales_low_profit_cities(
    lines_df: DataFrame,
    sales_above: Decimal = DEFAULT_REPORT_SETTINGS.sales_above,
    profit_below: Decimal = DEFAULT_REPORT_SETTINGS.profit_below,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Rank cities with high sales and low profit by revenue. The thresholds apply to the unrounded sums."""
    city_totals_df = spelling.grouped(
        lines_df,
        "city",
        *(exact_sum(name, lines_df).alias(name) for name in ("sales", "profit"))
    )
    sales, profit = col("sales"), col("profit")
    filtered_df = city_totals_df.filter(
        (total_to_double(sales) > sales_above)
        & (total_to_double(profit) < profit_below)
    )
    rounded_df = filtered_df.select(
        "city",
        round_total_to_cents(sales).alias("revenue"),
        round_total_to_cents(profit).alias("total_profit"),
    )
    return rank_distributed(rounded_df, "revenue", "city")


def _profit_by(lines_df: DataFrame, group_key: str, spelling: Collation) -> DataFrame:
    return spelling.grouped(
        lines_df, group_key, money_sum("profit", lines_df).alias("total_profit")
    )
