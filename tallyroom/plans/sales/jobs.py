"""End-to-end sales job: load the source files, then write every extract, report and audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyroom.functions.csv import STANDARD_CSV, CsvFormat
from tallyroom.operators.joins import union_all
from tallyroom.operators.profiling import count_duplicate_keys, shape
from tallyroom.operators.ranking import RANK, top_k
from tallyroom.plans.sales import reports
from tallyroom.plans.sales.loading import load_files
from tallyroom.plans.settings import DEFAULT_REPORT_SETTINGS, ReportSettings
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources import catalog
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize_unless_small


def load_and_report(
    spark: SparkSession,
    source: str,
    output: str,
    table_name: str | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Load ``source``, write the reports to ``output``, and return their metrics in long format.

    The files are appended to ``table_name`` and the reports cover the full table. If no name is given, the files
    are loaded into a new table in the run's directory.
    """
    with Journal(spark, output).new_entry() as run:
        table_name = (
            table_name
            or f"{catalog.new_database(spark, 'sales', run.path('database'))}.{ORDER_LINES.name}"
        )
        lines = load_files(spark, source, table_name, csv_format).select(
            *ORDER_LINES.columns
        )
        standard_reports = build_standard_reports(lines, settings)
        report_dfs = run.write_all(
            {
                "schema": catalog.describe(
                    spark, table_name, standard_reports["shape"]
                ),
                **standard_reports,
            }
        )
    return summarise_reports(report_dfs)


def build_standard_reports(
    lines: DataFrame, settings: ReportSettings = DEFAULT_REPORT_SETTINGS
) -> dict[str, DataFrame]:
    """Build every extract, report and audit, keyed by name. A large table's row count is computed only once."""
    duplicate_audit = materialize_unless_small(count_duplicate_keys(lines, "row_id"))
    return {
        "shape": duplicate_audit.select(
            col("total_rows").alias("row_count"),
            lit(len(lines.columns)).alias("column_count"),
        ),
        "preview": reports.preview(lines),
        "lines_in_period": reports.filter_by_order_date(
            lines, settings.first_day, settings.last_day
        ),
        "first_class_shipments": reports.filter_by_ship_mode(
            lines, settings.ship_mode, settings.spelling
        ),
        **build_grouped_reports(lines, settings),
        "negative_sales": reports.filter_negative_sales(lines),
        "duplicate_audit": duplicate_audit,
    }


def build_grouped_reports(
    lines: DataFrame, settings: ReportSettings = DEFAULT_REPORT_SETTINGS
) -> dict[str, DataFrame]:
    """Build the grouped reports, keyed by name. Ranked reports are sorted by their metric in descending order."""
    collation = settings.spelling
    category_totals = materialize_unless_small(
        reports.category_totals(lines, collation)
    )
    category_profits = category_totals.select("category", "total_profit")
    cities = reports.high_sales_low_profit_cities(
        lines, settings.sales_above, settings.profit_below, collation
    )
    return {
        "category_stats": category_totals.drop("total_profit"),
        "customers_per_region": reports.customers_per_region(lines, collation),
        "profit_by_segment": reports.profit_by_segment(lines, collation).orderBy(RANK),
        "top_products": reports.top_products(lines, settings.top_products, collation),
        "top_categories": top_k(
            category_profits, "total_profit", "category", settings.top_categories
        ),
        "revenue_by_month_name": reports.revenue_by_month_name(lines),
        "top_customers_by_orders": reports.top_customers_by_orders(
            lines, settings.top_customers, collation
        ),
        "top_customers_by_profit": reports.top_customers_by_profit(
            lines, settings.top_customers, collation
        ),
        "high_sales_low_profit_cities": cities.orderBy(RANK),
    }


def summarise_reports(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return the metrics from ``build_standard_reports`` as ``report``, ``label``, ``measure`` and ``value``."""
    sales_metrics = {"total_sales": "total_sales", "avg_sales": "avg_sales"}
    min_max_metrics = {"max_sales": "highest_sale", "min_sales": "lowest_sale"}
    count_metrics = {
        "lines": "total_rows",
        "unique_rows": "unique_rows",
        "duplicate_rows": "duplicate_rows",
    }
    return union_all(
        [
            summarise_grouped_reports(report_dfs, **sales_metrics, **min_max_metrics),
            unpivot_metrics(
                shape(report_dfs["negative_sales"]),
                "audit",
                lit("all"),
                negative_lines="row_count",
            ),
            unpivot_metrics(
                report_dfs["duplicate_audit"], "audit", lit("all"), **count_metrics
            ),
        ]
    )


def summarise_grouped_reports(
    report_dfs: dict[str, DataFrame], **category_metrics: str
) -> DataFrame:
    """Return the metrics from ``build_grouped_reports``. Categories report line count, profit and ``category_metrics``."""
    return union_all(
        [
            unpivot_metrics(
                report_dfs["category_stats"],
                "category",
                "category",
                lines="line_count",
                **category_metrics,
            ),
            unpivot_metrics(
                report_dfs["top_categories"],
                "category",
                "category",
                profit="total_profit",
            ),
            unpivot_metrics(
                report_dfs["customers_per_region"],
                "region",
                "region",
                customers="unique_customers",
            ),
            unpivot_metrics(
                report_dfs["profit_by_segment"],
                "segment",
                "segment",
                profit="total_profit",
            ),
            unpivot_metrics(
                report_dfs["top_products"],
                "product_name",
                "product_name",
                revenue="revenue",
            ),
            unpivot_metrics(
                report_dfs["revenue_by_month_name"],
                "month",
                "month_name",
                revenue="revenue",
            ),
            unpivot_metrics(
                report_dfs["top_customers_by_orders"],
                "customer_name",
                "customer_name",
                orders="orders_count",
            ),
            unpivot_metrics(
                report_dfs["top_customers_by_profit"],
                "customer_name",
                "customer_name",
                profit="total_profit",
            ),
            unpivot_metrics(
                report_dfs["high_sales_low_profit_cities"],
                "city",
                "city",
                revenue="revenue",
                profit="total_profit",
            ),
        ]
    )


def unpivot_metrics(
    rows: DataFrame, report_name: str, label: Column | str, /, **metrics: str
) -> DataFrame:
    """Unpivot a report to one row per input row and metric. ``metrics`` maps metric names to source columns."""
    values = (col(column).cast("double") for column in metrics.values())
    labelled = rows.select(lit(report_name), label, *values).toDF(
        "report", "label", *metrics
    )
    return labelled.unpivot(["report", "label"], list(metrics), "measure", "value")
