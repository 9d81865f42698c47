"""Standard shop extracts, aggregates and joins. Strings match exactly unless ``spelling`` sets another collation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tallyroom.functions.dates import in_year_range
from tallyroom.functions.labels import price_tier
from tallyroom.operators.joins import lookup_join, union_all, left_join_children
from tallyroom.operators.ranking import rank_distributed
from tallyroom.operators.spelling import Collation
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS
from tallyroom.sources.scratch import materialize_unless_small

# Alias for the join key on the orders side, since a table cannot have duplicate column names.
_ORDER_KEY = "order_customer_id"


def is_delivered() -> Column:
    """Return a predicate for delivered orders, which count towards revenue."""
    return col("status") == "Delivered"


def select_customer_directory(customers: DataFrame) -> DataFrame:
    """Select each customer's name and city."""
    return customers.select("first_name", "last_name", "city")


def filter_by_join_year_and_state(
    customers: DataFrame,
    year: int = DEFAULT_REPORT_SETTINGS.join_year,
    state: str = DEFAULT_REPORT_SETTINGS.state,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return customers in ``state`` who joined in the given calendar year."""
    return customers.filter(
        in_year_range(col("join_date"), year) & (spelling.of("state") == state)
    )


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct product categories."""
    return products.select("category").distinct()


def filter_by_category_and_price(
    products: DataFrame,
    category: str = DEFAULT_REPORT_SETTINGS.category,
    price_above: Decimal = DEFAULT_REPORT_SETTINGS.price_above,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return products in ``category`` whose unit price exceeds ``price_above``."""
    return products.filter(
        (spelling.of("category") == category) & (col("unit_price") > price_above)
    )


def price_stats(
    products: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Return the unweighted mean, maximum and minimum product price per category."""
    return spelling.grouped(
        products,
        "category",
        (F.sum("unit_price").cast("double") / count("unit_price")).alias(
            "avg_unit_price"
        ),
        F.max("unit_price").alias("most_expensive"),
        F.min("unit_price").alias("cheapest"),
    )


def high_priced_categories(
    products: DataFrame, mean_above: Decimal = DEFAULT_REPORT_SETTINGS.price_above
) -> DataFrame:
    """Return categories whose mean price exceeds ``mean_above``, comparing sums to avoid rounding the mean."""
    excess_by_category = products.groupBy("category").agg(
        F.sum(col("unit_price") - mean_above).alias("excess")
    )
    return excess_by_category.filter(col("excess") > 0).select("category")


def price_tiers(products: DataFrame) -> DataFrame:
    """Return each product with its unit price and price tier."""
    tier = price_tier(col("unit_price")).alias("price_tier")
    return products.select("product_id", "product_name", "unit_price", tier)


def filter_by_status(
    orders: DataFrame,
    status: str = DEFAULT_REPORT_SETTINGS.status,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return orders with the given status (default: Delivered)."""
    return orders.filter(spelling.of("status") == status)


def filter_not_cancelled_between(
    orders: DataFrame,
    start_date: date = DEFAULT_REPORT_SETTINGS.first_order_day,
    end_date: date = DEFAULT_REPORT_SETTINGS.last_order_day,
    spelling: Collation = Collation.EXACT,
) -> DataFrame:
    """Return non-cancelled orders from ``start_date`` to ``end_date``, inclusive."""
    return orders.filter(
        col("order_date").between(start_date, end_date)
        & (spelling.of("status") != "Cancelled")
    )


def delivery_totals(orders: DataFrame) -> DataFrame:
    """Return one row of order counts and delivered revenue. Null statuses count only towards ``order_count``."""
    return orders.agg(
        count("order_id").alias("order_count"),
        F.sum(when(is_delivered(), 1).otherwise(0)).alias("delivered_orders"),
        F.sum(when(~is_delivered(), 1).otherwise(0)).alias("not_delivered_orders"),
        F.sum(when(is_delivered(), col("total_amount"))).alias("delivered_revenue"),
    )


def status_summary(
    orders: DataFrame, spelling: Collation = Collation.EXACT
) -> DataFrame:
    """Return order count and revenue per status, ranked by revenue."""
    aggregates = count("order_id").alias("order_count"), F.sum("total_amount").alias(
        "revenue"
    )
    return rank_distributed(
        spelling.grouped(orders, "status", *aggregates), "revenue", "status"
    )


def orders_with_names(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    customer_names = customers.select("customer_id", "first_name", "last_name")
    joined = lookup_join(orders.drop("status"), customer_names, "customer_id")
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customers_with_any_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customer names to orders. Customers with no orders appear once."""
    customer_names = customers.select("customer_id", "first_name", "last_name")
    return left_join_children(
        customer_names,
        orders.select("customer_id", "order_id", "order_date", "status"),
        "customer_id",
    )


def customers_and_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to orders, keeping all columns from both sides."""
    keyed_orders = orders.withColumnRenamed("customer_id", _ORDER_KEY).withColumn(
        "customer_id", col(_ORDER_KEY)
    )
    return left_join_children(customers, keyed_orders, "customer_id")


def orders_with_any_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join orders to customers, keeping all columns from both sides."""
    orders = orders.withColumnRenamed("customer_id", _ORDER_KEY)
    keyed_customers = customers.withColumn(_ORDER_KEY, col("customer_id"))
    return lookup_join(orders, keyed_customers, _ORDER_KEY, "left").select(
        *customers.columns, *orders.columns
    )


def customer_order_reports(
    customers: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    """Build the four reports above, keyed by name, from one shared join plus the customers with no orders."""
    by_order = materialize_unless_small(orders_with_any_customer(customers, orders))
    matched = by_order.filter(isnotnull("customer_id"))
    order_customer_ids = orders.select("customer_id").distinct()
    by_customer = union_all(
        [
            matched,
            materialize_unless_small(
                customers.join(order_customer_ids, "customer_id", "anti")
            ),
        ]
    )
    name_columns = "first_name", "last_name"
    return {
        "orders_with_names": matched.select(
            "order_id", "order_date", *name_columns, "total_amount"
        ),
        "customers_with_any_orders": by_customer.select(
            "customer_id", *name_columns, "order_id", "order_date", "status"
        ),
        "customers_and_orders": by_customer,
        "orders_with_any_customer": by_order,
    }


def item_details(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return items that have a matching order and product, with the product name and the price actually charged."""
    matched_items = lookup_join(items, orders.select("order_id"), "order_id", "semi")
    enriched_items = lookup_join(
        matched_items,
        products.select("product_id", "product_name"),
        "product_id",
        keys_from=items,
    )
    return enriched_items.select(
        "item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )
