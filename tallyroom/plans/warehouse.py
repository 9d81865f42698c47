"""Create and seed the sales and shop databases in the catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyroom.operators.joins import union_all
from tallyroom.schemas import ORDER_LINES, TARGETS
from tallyroom.session import run_concurrently
from tallyroom.sources import catalog
from tallyroom.sources.tables import read_table
from tallyroom.spec import Table


def create_warehouse(
    spark: SparkSession, data_dir: str, sales_database: str, shop_database: str
) -> DataFrame:
    """Create both databases and their tables, seed empty tables from ``data_dir``, and return all column metadata."""

    def initialize_table(database: str, table: Table) -> DataFrame:
        qualified_name = f"{database}.{table.name}"
        catalog.create_table(spark, qualified_name, table)
        _seed_table(read_table(spark, data_dir, table), qualified_name, table)
        return catalog.describe(spark, qualified_name).select(
            lit(table.name).alias("table_name"), "*"
        )

    for database in (sales_database, shop_database):
        catalog.create_database(spark, database)
    shop_tasks = [
        partial(initialize_table, shop_database, target.table) for target in TARGETS
    ]
    return union_all(
        run_concurrently(
            spark, [partial(initialize_table, sales_database, ORDER_LINES), *shop_tasks]
        )
    )


def _seed_table(source: DataFrame, qualified_name: str, table: Table) -> None:
    """Seed an empty table or resume interrupted seeding. Any other table is left unchanged."""
    existing = source.sparkSession.table(qualified_name)
    seed_log = catalog.load_log(source.sparkSession, qualified_name, "_copies")
    is_empty = existing.isEmpty()
    if not seed_log.latest() and (is_empty or seed_log.stopped()):
        with seed_log.new_entry():
            catalog.append(
                source if is_empty else source.exceptAll(existing),
                qualified_name,
                table,
            )


def create_and_describe_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``data_dir`` into two new databases and return each column's type, nullability, key and default."""
    sales_database, shop_database = (
        catalog.new_database(spark, name, output and f"{output}/{name}")
        for name in ("sales", "shop")
    )
    return create_warehouse(spark, data_dir, sales_database, shop_database)
