"""Streaming validation of submitted orders and incremental joins of orders with their items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyroom.operators import rules
from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.plans.shop.tables import fill_submission_defaults
from tallyroom.schemas import ORDER_ITEMS_TARGET, ORDERS_TARGET, ORDERS
from tallyroom.sources.journal import JournalEntry, Journal
from tallyroom.sources.scratch import materialize_unless_small
from tallyroom.streaming.runner import read_inbox, write_batches

_VALIDATED_SCHEMA = (
    "entry_id bigint, order_id bigint, customer_id bigint, order_date date, status string, "
    "total_amount decimal(18,2), verdict string"
)
_ORDER_SCHEMA = "order_entry_id bigint, order_id bigint, customer_id bigint"
_ITEM_SCHEMA = (
    "item_entry_id bigint, order_id bigint, product_name string, "
    "quantity int, unit_price decimal(18,2), discount_pct decimal(18,2)"
)
_MATCHED_SCHEMA = (
    "item_entry_id bigint, order_entry_id bigint, order_id bigint, customer_id bigint, product_name string, "
    "quantity int, unit_price decimal(18,2), discount_pct decimal(18,2)"
)


def with_validation_result(
    submitted: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    today: date | None = None,
) -> DataFrame:
    """Fill in order defaults and add a ``verdict``: the first failed row-level or key constraint, or ``ok``."""
    existing_customers = customers.select(
        "customer_id", lit(True).alias("has_customer")
    )
    existing_orders = orders.select("order_id", lit(True).alias("is_stored"))
    joined = lookup_join(
        fill_submission_defaults(submitted, ORDERS_TARGET, today),
        existing_customers,
        "customer_id",
        "left",
    )
    joined = lookup_join(
        joined, existing_orders, "order_id", "left", keys_from=submitted
    )
    amount_rules = [
        rule for rule in rules.build_cell_rules(ORDERS) if rule.column == "total_amount"
    ]
    validation_result = (
        when(rules.violates_any_rule(rules.required_rules(ORDERS)), "required")
        .when(
            rules.violates_any_rule(rules.build_allowed_value_rules(ORDERS)), "status"
        )
        .when(rules.violates_any_rule(amount_rules), "amount")
        .when(isnull("has_customer"), "unknown_customer")
        .when(col("is_stored"), "known_order")
        .otherwise("ok")
    )
    return joined.select(
        "entry_id", *ORDERS.columns, validation_result.alias("verdict")
    )


def start_order_validation_stream(
    inbox_dir: str,
    output_dir: str,
    customers: DataFrame,
    orders: DataFrame,
    today: date | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate each order independently and route it to ``passed`` or ``failed``. Stored tables are not modified."""

    def process_batch(batch: DataFrame, entry: JournalEntry) -> None:
        validated = materialize_unless_small(
            with_validation_result(batch, customers, orders, today)
        )
        entry.write_all(
            {
                "passed": validated.filter("verdict = 'ok'"),
                "failed": validated.filter("verdict != 'ok'"),
            }
        )

    return write_batches(
        read_inbox(customers.sparkSession, inbox_dir, ORDERS_TARGET.log.schema),
        output_dir,
        process_batch,
        trigger_interval,
    )


def read_validated_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all passed and failed orders written so far by ``start_order_validation_stream``."""
    passed, failed = (
        Journal(spark, output_dir).read_all(name, _VALIDATED_SCHEMA)
        for name in ("passed", "failed")
    )
    return passed.union(failed)


def start_order_item_join(
    orders_inbox: str,
    items_inbox: str,
    output_dir: str,
    products: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join items of known products to their orders, appending each match once both sides have arrived.

    Either side can arrive arbitrarily late, so every order and item is persisted once in a state table. Each
    micro-batch joins new items to all orders and new orders to earlier items, spreading out that batch's skewed keys.
    """
    spark = products.sparkSession
    orders = read_inbox(spark, orders_inbox, ORDERS_TARGET.log.schema).select(
        col("entry_id").alias("order_entry_id"), "order_id", "customer_id"
    )
    items = fill_submission_defaults(
        read_inbox(spark, items_inbox, ORDER_ITEMS_TARGET.log.schema),
        ORDER_ITEMS_TARGET,
    ).select(
        col("entry_id").alias("item_entry_id"),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
    )

    def process_batch(batch: DataFrame, entry: JournalEntry) -> None:
        batch_items = batch.filter(isnotnull("item_entry_id")).select(*items.columns)
        new_rows = entry.write_all(
            {
                "orders": batch.filter(isnotnull("order_entry_id")).select(
                    *orders.columns
                ),
                "items": lookup_join(
                    batch_items,
                    products.select("product_id", "product_name"),
                    "product_id",
                ),
            }
        )
        history = Journal(entry.spark, output_dir)
        new_item_matches = lookup_join(
            new_rows["items"],
            history.read_all("orders", _ORDER_SCHEMA).union(new_rows["orders"]),
            "order_id",
        )
        new_order_matches = lookup_join(
            history.read_all("items", _ITEM_SCHEMA), new_rows["orders"], "order_id"
        )
        entry.write(
            "pairs", new_item_matches.drop("product_id").unionByName(new_order_matches)
        )

    return write_batches(
        union_all([orders, items]).filter(isnotnull("order_id")),
        output_dir,
        process_batch,
        trigger_interval,
    )


def read_matched_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all order-item pairs written so far by ``start_order_item_join``."""
    return Journal(spark, output_dir).read_all("pairs", _MATCHED_SCHEMA)
