"""Sales and shop reports over stored tables, using shared settings and a single collation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyroom.operators.joins import union_all
from tallyroom.operators.profiling import shape
from tallyroom.operators.ranking import RANK
from tallyroom.operators.spelling import Collation
from tallyroom.plans.sales import reports as sales
from tallyroom.plans.sales.jobs import (
    unpivot_metrics,
    summarise_grouped_reports,
    build_grouped_reports,
)
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS, ReportSettings
from tallyroom.plans.shop import reports as shop
from tallyroom.plans.shop.tables import read_shop
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table


def write_reports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Write the extracts and grouped reports for ``data_dir`` and return the collation-dependent sales metrics.

    Extracts preserve the original text. For those that filter on text, the row count is labelled with the filter value.
    """
    lines, (customers, products, orders, _) = read_table(
        spark, data_dir, ORDER_LINES
    ), read_shop(spark, data_dir)
    collation = settings.spelling
    tables = {
        "shipments": sales.filter_by_ship_mode(lines, settings.ship_mode, collation),
        "orders_with_status": shop.filter_by_status(orders, settings.status, collation),
        "costly_products": shop.filter_by_category_and_price(
            products, settings.category, settings.price_above, collation
        ),
        "customers_joined": shop.filter_by_join_year_and_state(
            customers, settings.join_year, settings.state, collation
        ),
        "lines_in_period": sales.filter_by_order_date(
            lines, settings.first_day, settings.last_day
        ),
        "orders_in_period": shop.filter_not_cancelled_between(
            orders, settings.first_order_day, settings.last_order_day, collation
        ),
        "status_summary": shop.status_summary(orders, collation).orderBy(RANK),
        "price_stats": shop.price_stats(products, collation),
    }
    with Journal(spark, output).new_entry() as run:
        report_dfs = run.write_all(tables | build_grouped_reports(lines, settings))

    filter_values = {
        "shipments": settings.ship_mode,
        "orders_with_status": settings.status,
        "costly_products": settings.category,
        "customers_joined": settings.state,
    }
    row_counts = (
        unpivot_metrics(
            shape(report_dfs[name]), "extract", lit(value), rows="row_count"
        )
        for name, value in filter_values.items()
    )
    return union_all(
        [
            summarise_grouped_reports(report_dfs, revenue="revenue").filter(
                col("report") != "month"
            ),
            *row_counts,
        ]
    )


def reports_any_spelling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sales and shop reports, ignoring case and accents in every filter, grouping and distinct count."""
    return write_reports(
        spark,
        data_dir,
        output or new_scratch_path(spark),
        replace(DEFAULT_REPORT_SETTINGS, spelling=Collation.ANY),
    )
