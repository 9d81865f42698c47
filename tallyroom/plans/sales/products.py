"""Entity resolution for product ids and names, since the revenue ranking groups by name only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull

from tallyroom.functions.money import exact_sum, sum_totals, round_total_to_cents
from tallyroom.operators.components import connected_components
from tallyroom.operators.joins import lookup_join
from tallyroom.sources.scratch import materialize


def build_identity_groups(lines: DataFrame) -> DataFrame:
    """Map each product id to its connected component of ids with shared names, with that group's size and revenue.

    The revenue ranking merges products in groups with multiple ids and splits them in groups with multiple names.
    Each id is linked only to the smallest id with the same name, so the edge count is linear rather than
    quadratic in the number of ids per name.
    """
    grouped_by_product = lines.filter(isnotnull("product_id")).groupBy(
        "product_id", "product_name"
    )
    product_sales = materialize(
        grouped_by_product.agg(exact_sum("sales", lines).alias("sales"))
    )

    grouped_by_name = product_sales.filter(isnotnull("product_name")).groupBy(
        "product_name"
    )
    shared_names = grouped_by_name.agg(
        F.min("product_id").alias("first_id"), count("*").alias("ids")
    ).filter(col("ids") > 1)
    components = connected_components(
        lookup_join(product_sales, shared_names, "product_name").select(
            "product_id", "first_id"
        )
    )

    members = lookup_join(
        product_sales,
        components.withColumnRenamed("node", "product_id"),
        "product_id",
        "left",
    )
    members = members.withColumn("component", coalesce("component", "product_id"))
    group_stats = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count_distinct("product_id").alias("id_count"),
        count_distinct("product_name").alias("name_count"),
        round_total_to_cents(sum_totals("sales")).alias("group_revenue"),
    )
    return lookup_join(
        members.select("product_id", "component").distinct(), group_stats, "component"
    ).drop("component")
