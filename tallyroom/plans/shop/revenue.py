"""Revenue across the shop's tables, computed exactly and rounded once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tallyroom.functions.labels import price_tier
from tallyroom.functions.money import apply_percent_discount, round_decimal_to_cents
from tallyroom.operators.joins import lookup_join
from tallyroom.operators.ranking import rank_with_ties
from tallyroom.plans.shop.reports import is_delivered, filter_by_status
from tallyroom.plans.shop.tables import Shop


def gross_amount() -> Column:
    """Return an item's quantity multiplied by the unit price charged."""
    return col("quantity") * col("unit_price")


def net_amount() -> Column:
    """Return an item's gross amount minus its discount, unrounded."""
    return apply_percent_discount(gross_amount(), col("discount_pct"))


def order_lines(shop: Shop) -> DataFrame:
    """Build one denormalized row per item by left joining its order, customer and product."""
    customer_name = concat("first_name", lit(" "), "last_name").alias("customer_name")
    customers = shop.customers.select("customer_id", customer_name, "city", "state")
    orders = lookup_join(
        shop.orders.drop("total_amount"), customers, "customer_id", "left"
    )
    items = shop.order_items.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        round_decimal_to_cents(net_amount()).alias("net_amount"),
    )
    enriched_items = lookup_join(
        items,
        shop.products.select("product_id", "product_name", "category"),
        "product_id",
        "left",
    )
    return lookup_join(
        enriched_items, orders, "order_id", "left", keys_from=items
    ).select(
        "item_id",
        "order_id",
        "order_date",
        "status",
        *customers.columns,
        "product_id",
        "product_name",
        "category",
        "quantity",
        "net_amount",
    )


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose stored total differs from the sum of their items after discounts, with the difference."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        round_decimal_to_cents(F.sum(gross_amount())).alias("gross_amount"),
        round_decimal_to_cents(F.sum(net_amount())).alias("net_amount"),
    )
    joined = orders.join(item_totals, "order_id", "left").fillna(
        0, ["item_count", "gross_amount", "net_amount"]
    )
    difference = round_decimal_to_cents(col("total_amount") - col("net_amount")).alias(
        "difference"
    )
    mismatches = joined.filter(col("total_amount") != col("net_amount"))
    return mismatches.select(
        "order_id",
        "item_count",
        "total_amount",
        "gross_amount",
        "net_amount",
        difference,
    )


def aggregate_by_state_and_tier(shop: Shop) -> DataFrame:
    """Aggregate delivered revenue by customer state, product category and price tier."""
    delivered_orders = filter_by_status(shop.orders).select("order_id", "customer_id")
    orders = lookup_join(
        delivered_orders, shop.customers.select("customer_id", "state"), "customer_id"
    )
    products = shop.products.select(
        "product_id", "category", price_tier(col("unit_price")).alias("price_tier")
    )
    items = shop.order_items.select(
        "order_id", "product_id", "quantity", net_amount().alias("net")
    )
    delivered_items = lookup_join(
        lookup_join(items, products, "product_id"), orders, "order_id", keys_from=items
    )

    # Each order has one customer, so pre-aggregating by order gives both distinct counts without expanding rows.
    group_keys = ["state", "category", "price_tier"]
    per_order = delivered_items.groupBy(*group_keys, "customer_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("net").alias("net")
    )
    return per_order.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units"),
        round_decimal_to_cents(F.sum("net")).alias("net_revenue"),
    )


def rank_customers_by_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all customers by delivered revenue. Customers with no orders tie at zero revenue."""
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_if(is_delivered()).alias("delivered_orders"),
        F.sum(when(is_delivered(), col("total_amount"))).alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_stats = customers.select("customer_id").join(
        order_stats, "customer_id", "left"
    )
    customer_stats = customer_stats.fillna(
        0, ["order_count", "delivered_orders", "delivered_revenue"]
    )
    return rank_with_ties(customer_stats, "delivered_revenue")
