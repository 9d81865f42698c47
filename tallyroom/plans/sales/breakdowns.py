"""Drill-downs of the standard reports by time, location and discount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    trunc,
    year,
)

from tallyroom.functions.dates import month_index
from tallyroom.functions.labels import sale_label_of_fraction
from tallyroom.functions.money import (
    exact_sum,
    money_sum,
    sum_totals,
    round_total_to_cents,
)
from tallyroom.functions.text import collate_ignore_case_and_accents
from tallyroom.operators.ranking import RANK, top_k_per_group


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return orders and revenue by category and calendar month, with the revenue one month and one year earlier."""
    monthly_totals = (
        lines.filter(isnotnull("order_date"))
        .groupBy("category", trunc("order_date", "month").alias("month_start"))
        .agg(
            count_distinct("order_id").alias("orders_count"),
            money_sum("sales", lines).alias("revenue"),
        )
    )
    month_window = Window.partitionBy("category").orderBy(
        month_index(col("month_start"))
    )

    def lag_revenue(months: int) -> Column:
        return first("revenue").over(month_window.rangeBetween(-months, -months))

    return monthly_totals.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )


def top_products_per_region(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` product names by revenue for each region and year."""
    grouped = lines.groupBy(
        "region", year("order_date").alias("order_year"), "product_name"
    )
    product_revenue = grouped.agg(money_sum("sales", lines).alias("revenue"))
    top_products = top_k_per_group(
        product_revenue, ["region", "order_year"], "revenue", "product_name", k
    )
    return top_products.select("region", "order_year", RANK, "product_name", "revenue")


def profit_by_discount_band(lines: DataFrame) -> DataFrame:
    """Aggregate lines, loss-making lines, revenue and profit by category and sale label. Null discounts count as zero."""
    sale_label = sale_label_of_fraction(coalesce("discount", lit(0.0)))
    return lines.groupBy("category", sale_label.alias("sale")).agg(
        count("*").alias("line_count"),
        count_if(col("profit") < 0).alias("loss_lines"),
        money_sum("sales", lines).alias("revenue"),
        money_sum("profit", lines).alias("total_profit"),
    )


def totals_by_normalised_key(lines: DataFrame, key: str) -> DataFrame:
    """Aggregate by a string column, ignoring case and accents. Each group is labelled with the spelling that sorts first."""
    totals_by_spelling = lines.groupBy(key).agg(
        count("*").alias("lines"),
        *(exact_sum(name, lines).alias(name) for name in ("sales", "profit"))
    )
    totals = totals_by_spelling.groupBy(
        collate_ignore_case_and_accents(key).alias("_folded")
    ).agg(
        F.min(key).alias(key),
        count(key).alias("spelling_count"),
        F.sum("lines").alias("line_count"),
        round_total_to_cents(sum_totals("sales")).alias("revenue"),
        round_total_to_cents(sum_totals("profit")).alias("total_profit"),
    )
    return totals.drop("_folded")
