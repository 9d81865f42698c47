"""Market basket analysis: products that are frequently ordered together."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size

from tallyroom.operators.itemsets import find_frequent_itemsets


def ordered_together(
    items_df: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Find product sets that occur in at least ``min_orders`` orders and at least ``min_support`` of all orders.

    Product ids fill the columns from ``product_1`` onwards in ascending order; unused columns are null.
    """
    itemsets_df = find_frequent_itemsets(
        items_df, "order_id", "product_id", min_orders, min_support, max_size
    )
    product_columns = [
        get("items", index).alias(f"product_{index + 1}") for index in range(max_size)
    ]
    return itemsets_df.select(
        *product_columns,
        size("items").alias("set_size"),
        col("count").alias("order_count"),
    )
