"""Run the jobs, streams and reports from a shell or a scheduler."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import Field, fields, is_dataclass
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyroom.functions.csv import CsvFormat
from tallyroom.models import queries as model_queries
from tallyroom.plans.listings import jobs as listing_jobs
from tallyroom.plans.listings import queries as listing_queries
from tallyroom.plans.reporting import reports_any_spelling, write_reports
from tallyroom.plans.sales import jobs as sales_jobs
from tallyroom.plans.sales import loading as sales_loading
from tallyroom.plans.sales import queries as sales_queries
from tallyroom.plans.sales.star import SalesStar
from tallyroom.plans.sales.totals import CategoryTotals
from tallyroom.plans.settings import ReportSettings
from tallyroom.plans.shop import jobs as shop_jobs
from tallyroom.plans.shop import loading as shop_loading
from tallyroom.plans.shop import queries as shop_queries
from tallyroom.plans.shop.tables import read_shop, read_submissions
from tallyroom.plans.warehouse import create_and_describe_tables
from tallyroom.schemas import LISTING_FIELDS, ORDER_LINES
from tallyroom.session import build_session
from tallyroom.sources.catalog import load_log
from tallyroom.sources.journal import publish_version
from tallyroom.sources.tables import read_table
from tallyroom.streaming import listings as listing_streams
from tallyroom.streaming import sales as sales_streams
from tallyroom.streaming import shop as shop_streams


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a Spark session and a data directory."""
    registry = {
        query_fn.__name__: query_fn
        for query_fn in (create_and_describe_tables, reports_any_spelling)
    }
    for module in (listing_queries, sales_queries, shop_queries, model_queries):
        for name, query_fn in inspect.getmembers(module, inspect.isfunction):
            if query_fn.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = query_fn
    return registry


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None,
    param: list[str],
) -> DataFrame:
    """Run a query on a data directory. Use 'list' to see the available queries."""
    query_fn, kwargs = get_query_registry()[name], {}
    query_params = _get_query_parameters(query_fn)
    for key, _, raw_value in (assignment.partition("=") for assignment in param):
        if key not in query_params:
            raise SystemExit(
                f"{name} has no parameter {key!r}; it has {', '.join(query_params) or 'none'}"
            )
        kwargs[key] = _get_type_converter(query_params[key].annotation)(raw_value)
    if "output" in inspect.signature(query_fn).parameters:
        return query_fn(spark, data_dir, output, **kwargs)
    result_df = query_fn(spark, data_dir, **kwargs)
    return publish_version(result_df, output, name) if output else result_df


def clean_listings(
    spark: SparkSession, source: str, output: str, *, infer_columns: bool
) -> DataFrame:
    """Clean a crawl's CSV files and export the result."""
    return listing_jobs.clean_crawl(
        spark, source, output, None if infer_columns else LISTING_FIELDS
    )


def combine_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export CSV files with differing headers as one table."""
    return listing_jobs.combine_files(spark, source, output)


def load_sales(
    spark: SparkSession, source: str, table: str, *, form: CsvFormat
) -> DataFrame:
    """Load each new sales file into a table atomically, and show the load status of each file."""
    sales_loading.load_files(spark, source, table, form)
    return _sort_rejected_first(
        sales_loading.delivery_report(load_log(spark, table).latest())
    )


def load_senders(spark: SparkSession, senders: str, table: str) -> DataFrame:
    """Load files from multiple senders, each with its own CSV format, and show the load status of each file."""
    configs = json.loads(Path(senders).read_text())
    sender_specs = [
        sales_loading.Sender(name, cfg.pop("folder"), CsvFormat(**cfg))
        for name, cfg in configs.items()
    ]
    return _sort_rejected_first(sales_loading.load_senders(spark, sender_specs, table))


def salvage_sales(
    spark: SparkSession, source: str, output: str, *, form: CsvFormat
) -> DataFrame:
    """Load all well-formed sales lines, and show the quarantined lines."""
    return sales_loading.load_leniently(spark, source, output, form).drop("content")


def report_sales(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    table: str | None,
    form: CsvFormat,
    settings: ReportSettings,
) -> DataFrame:
    """Load sales files and write every standard report."""
    return sales_jobs.load_and_report(spark, source, output, table, form, settings)


def report_tables(
    spark: SparkSession, data_dir: str, output: str, *, settings: ReportSettings
) -> DataFrame:
    """Write the sales and shop reports from stored tables; '--spelling any' ignores case and accents."""
    return write_reports(spark, data_dir, output, settings)


def refresh_totals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str | None,
    form: CsvFormat,
) -> DataFrame:
    """Add new sales files to the category totals, optionally bootstrapping from stored order lines."""
    totals = CategoryTotals(spark, output)
    if data_dir:
        totals.start_from(read_table(spark, data_dir, ORDER_LINES))
    totals.add_delivery(source, form)
    return totals.report()


def extend_star(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str | None,
    form: CsvFormat,
) -> DataFrame:
    """Add new sales files to the dimension and fact tables, optionally bootstrapping from stored order lines."""
    star_schema = SalesStar(spark, output)
    if data_dir:
        star_schema.start_from(read_table(spark, data_dir, ORDER_LINES))
    star_schema.add_delivery(source, form)
    return star_schema.facts().groupBy("run_no").count().orderBy("run_no")


def load_shop(
    spark: SparkSession,
    data_dir: str,
    statements: str,
    database: str,
    *,
    today: date | None,
) -> DataFrame:
    """Apply insert statements to a shop database, and show the rejected ones."""
    result_df = shop_loading.load_shop(
        read_shop(spark, data_dir), read_submissions(spark, statements), database, today
    )
    return result_df.filter("NOT accepted")


def report_shop(
    spark: SparkSession,
    data_dir: str,
    statements: str,
    output: str,
    *,
    database: str | None,
    today: date | None,
) -> DataFrame:
    """Apply insert statements to the shop tables and write every standard report."""
    shop = read_shop(spark, data_dir)
    submissions = read_submissions(spark, statements)
    return shop_jobs.load_and_report(shop, submissions, output, database, today)


def stream_sales(
    spark: SparkSession, inbox: str, output: str, *, every: str | None, form: CsvFormat
) -> StreamingQuery:
    """Ingest sales files as they arrive."""
    return sales_streams.ingest_files(spark, inbox, output, every, form)


def stream_revenue(
    spark: SparkSession, inbox: str, output: str, *, every: str | None
) -> StreamingQuery:
    """Update daily revenue totals as sales lines arrive."""
    return sales_streams.track_daily_revenue(spark, inbox, output, every)


def stream_listings(
    spark: SparkSession, inbox: str, output: str, *, every: str | None
) -> StreamingQuery:
    """Clean listings as they arrive."""
    return listing_streams.start_cleaning_stream(spark, inbox, output, every)


def stream_orders(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    *,
    today: date | None,
    every: str | None,
) -> StreamingQuery:
    """Validate incoming orders against the stored shop tables."""
    shop = read_shop(spark, data_dir)
    return shop_streams.start_order_validation_stream(
        inbox, output, shop.customers, shop.orders, today, every
    )


def stream_items(
    spark: SparkSession,
    data_dir: str,
    orders_inbox: str,
    items_inbox: str,
    output: str,
    *,
    every: str | None,
) -> StreamingQuery:
    """Match items to their orders with a stream-stream join."""
    return shop_streams.start_order_item_join(
        orders_inbox, items_inbox, output, read_shop(spark, data_dir).products, every
    )


def _sort_rejected_first(report_df: DataFrame) -> DataFrame:
    return report_df.drop("content").orderBy(
        report_df.status != "rejected", "status", "path", "file_id"
    )


# A command's positional parameters become CLI arguments, and its keyword-only parameters become options.
# A dataclass parameter expands to one option per field.
COMMANDS = (
    query,
    clean_listings,
    combine_files,
    load_sales,
    load_senders,
    salvage_sales,
    report_sales,
    report_tables,
    refresh_totals,
    extend_star,
    load_shop,
    report_shop,
    stream_sales,
    stream_revenue,
    stream_listings,
    stream_orders,
    stream_items,
)

PARAMETERS = {
    "name": {
        "help": "the query's name",
        "choices": get_query_registry(),
        "metavar": "name",
    },
    "data_dir": {"help": "a folder of stored tables, each as <table>.parquet"},
    "statements": {"help": "a folder with the four *_inserts.parquet logs"},
    "source": {"help": "a folder of CSV files, or a .parquet archive of their records"},
    "output": {"help": "the folder to write to; each run adds a numbered subfolder"},
    "table": {"help": "a catalog table, as database.table"},
    "database": {"help": "a catalog database"},
    "inbox": {"help": "the folder that new files are moved into"},
    "orders_inbox": {
        "help": "the folder that files of submitted orders are moved into"
    },
    "items_inbox": {"help": "the folder that files of submitted items are moved into"},
    "senders": {
        "help": 'a JSON file such as {"west": {"folder": "in/west", "encoding": "utf-8"}}'
    },
    "param": {
        "help": "a parameter that 'list' shows",
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "infer_columns": {
        "help": "type the columns by their values, not as the usual nine",
        "action": "store_true",
    },
    "today": {
        "help": "the day of the run (default: the current date)",
        "type": date.fromisoformat,
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser("tallyroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, param in list(inspect.signature(command).parameters.items())[1:]:
            if is_dataclass(param.annotation):
                for field in fields(param.annotation):
                    subparser.add_argument(
                        _to_option_flag(field.name), **_get_option_kwargs(field)
                    )
            else:
                is_option = param.kind is param.KEYWORD_ONLY
                subparser.add_argument(
                    _to_option_flag(name) if is_option else name, **PARAMETERS[name]
                )
    return parser


def _to_option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_option_kwargs(field: Field) -> dict:
    return {
        "type": _get_type_converter(field.type),
        "default": field.default,
        "help": f"default: {str(field.default)!r}",
    }


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    """Return a callable that parses a CLI argument as the annotated type, unwrapping optional types."""
    base_type, *_ = get_args(annotation) or [annotation]
    return date.fromisoformat if base_type is date else base_type


def _get_query_parameters(
    query_fn: Callable[..., DataFrame],
) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in list(inspect.signature(query_fn).parameters.items())[2:]
        if name != "output"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or wait for its streaming query to terminate."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, query_fn in sorted(get_query_registry().items()):
            defaults = "".join(
                f" [{key}={param.default}]"
                for key, param in _get_query_parameters(query_fn).items()
            )
            print(f"{name:36}{query_fn.__doc__}{defaults}")
        return
    for name, param in inspect.signature(command).parameters.items():
        if is_dataclass(param_type := param.annotation):
            args[name] = param_type(
                **{field.name: args.pop(field.name) for field in fields(param_type)}
            )
    result = command(build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=120)
