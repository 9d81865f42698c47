"""Shop jobs that write reports and clustered table copies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyroom.functions.labels import PRICE_TIERS
from tallyroom.operators.joins import union_all
from tallyroom.operators.ranking import RANK
from tallyroom.plans.shop import reports, revenue
from tallyroom.plans.shop.loading import load_shop
from tallyroom.plans.shop.tables import Shop, read_shop_database
from tallyroom.schemas import TARGETS
from tallyroom.sources.catalog import new_database
from tallyroom.sources.journal import Journal, replacing
from tallyroom.sources.layout import cluster_as_declared, cluster_by
from tallyroom.spec import Table

# Maps summary labels to the extract and join reports whose row counts are included in the summary.
_ROW_COUNT_REPORTS = {
    "delivered": "delivered_orders",
    "electronics": "costly_electronics",
    "joined": "customers_joined_in_year",
    "august": "orders_in_period",
    "inner": "orders_with_names",
    "left": "customers_and_orders",
    "right": "orders_with_any_customer",
    "items": "item_details",
}


def load_and_report(
    existing: Shop,
    incoming: Shop,
    output_dir: str,
    database: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load the shop tables, write the reports to ``output_dir``, and return summary metrics in long format.

    Rejected statements are reported without failing the job. If ``database`` is not given, a new one is created
    in the run directory.
    """
    spark = existing.customers.sparkSession
    with Journal(spark, output_dir).new_entry() as run:
        database = database or new_database(spark, "shop", run.path("database"))
        results_df = load_shop(existing, incoming, database, today)
        shop = read_shop_database(spark, database)
        report_dfs = run.write_all(
            {
                "rejected_statements": results_df.filter("NOT accepted"),
                **build_standard_reports(shop),
            }
        )
    return summarise_reports(shop, report_dfs)


def build_standard_reports(shop: Shop) -> dict[str, DataFrame]:
    """Return the standard listing, extract, aggregate and join reports, keyed by name."""
    customers, products, orders, items = shop
    return {
        "customers": customers,
        "customer_directory": reports.select_customer_directory(customers),
        "customers_joined_in_year": reports.filter_by_join_year_and_state(customers),
        "categories": reports.categories(products),
        "costly_electronics": reports.filter_by_category_and_price(products),
        "price_stats": reports.price_stats(products),
        "high_priced_categories": reports.high_priced_categories(products),
        "price_tiers": reports.price_tiers(products),
        "delivered_orders": reports.filter_by_status(orders),
        "orders_in_period": reports.filter_not_cancelled_between(orders),
        "delivery_totals": reports.delivery_totals(orders),
        "status_summary": reports.status_summary(orders).orderBy(RANK),
        **reports.customer_order_reports(customers, orders),
        "item_details": reports.item_details(items, orders, products),
    }


def summarise_reports(shop: Shop, report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return table row counts and ``build_standard_reports`` metrics as ``report``, ``label`` and ``value`` columns."""

    def figures(df: DataFrame, label_col: str, **metrics: str) -> DataFrame:
        metric_cols = [
            col(column).cast("double").alias(report)
            for report, column in metrics.items()
        ]
        return df.select(col(label_col).alias("label"), *metric_cols).unpivot(
            "label", list(metrics), "report", "value"
        )

    def count_rows(report: str, label: str, df: DataFrame) -> DataFrame:
        return figures(
            df.agg(lit(label).alias("name"), count("*").alias("rows")),
            "name",
            **{report: "rows"},
        )

    price_metrics = {
        "avg_price": "avg_unit_price",
        "max_price": "most_expensive",
        "min_price": "cheapest",
    }
    tier_counts = report_dfs["price_tiers"].agg(
        *(count_if(col("price_tier") == tier).alias(tier) for tier in PRICE_TIERS)
    )
    return union_all(
        [
            *(
                count_rows("table_rows", name, df)
                for name, df in shop._asdict().items()
            ),
            *(
                count_rows("extract_rows", label, report_dfs[name])
                for label, name in _ROW_COUNT_REPORTS.items()
            ),
            figures(
                report_dfs["status_summary"],
                "status",
                status_orders="order_count",
                status_revenue="revenue",
            ),
            figures(report_dfs["price_stats"], "category", **price_metrics),
            figures(
                tier_counts.unpivot([], PRICE_TIERS, "tier", "count"),
                "tier",
                price_tier="count",
            ),
        ]
    ).select("report", "label", "value")


def write_order_lines(shop: Shop, output_dir: str) -> DataFrame:
    """Write the denormalised ``order_lines`` table clustered by order date, overwriting any previous version."""
    order_lines_df = cluster_by(revenue.order_lines(shop), ["order_date"], "item_id")
    with replacing(order_lines_df.sparkSession, output_dir, "order_lines") as path:
        order_lines_df.write.parquet(path)
    return order_lines_df.sparkSession.read.schema(order_lines_df.schema).parquet(
        f"{output_dir}/order_lines"
    )


def write_clustered(shop: Shop, output_dir: str) -> dict[Table, DataFrame]:
    """Write and return a copy of each table that has indexed columns, clustered for filtering on those columns."""
    indexed_targets = [target for target in TARGETS if target.table.indexed]
    with Journal(shop.customers.sparkSession, output_dir).new_entry() as run:
        clustered_dfs = run.write_all(
            {
                t.table.name: cluster_as_declared(shop.of(t), t.table)
                for t in indexed_targets
            }
        )
    return {
        target.table: clustered_dfs[target.table.name] for target in indexed_targets
    }


def summarise_indexed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return the row count and the minimum and maximum key for each value of each indexed column."""

    def to_name_value_struct(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"), col(name).cast("string").alias("value")
        )

    unpivoted_df = df.select(
        lit(table.name).alias("table_name"),
        table.key,
        inline(array(*map(to_name_value_struct, table.indexed))),
    )
    return unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("row_count"),
        F.min(table.key).alias("min_id"),
        F.max(table.key).alias("max_id"),
    )
