"""Read the shop's stored tables and insert logs, and apply defaults to submitted rows."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_date, lit, when

from tallyroom.operators.rules import apply_defaults
from tallyroom.schemas import TARGETS, InsertTarget
from tallyroom.sources.tables import read_table


class Shop(NamedTuple):
    """One DataFrame for each of the four shop tables, in ``TARGETS`` order."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def of(self, target: InsertTarget) -> DataFrame:
        return getattr(self, target.name)


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the stored shop tables from ``data_dir``."""
    return Shop(*(read_table(spark, data_dir, target.table) for target in TARGETS))


def read_submissions(spark: SparkSession, data_dir: str) -> Shop:
    """Read the submitted rows from the insert logs in ``data_dir``."""
    return Shop(*(read_table(spark, data_dir, target.log) for target in TARGETS))


def read_shop_database(spark: SparkSession, database: str) -> Shop:
    """Read the shop tables from a catalog database."""
    return Shop(*(spark.table(f"{database}.{target.table.name}") for target in TARGETS))


def fill_submission_defaults(
    submitted: DataFrame, target: InsertTarget, today: date | None = None
) -> DataFrame:
    """Fill in the column default where ``use_default`` is set, and ``today`` where ``use_today`` is set.

    ``today`` defaults to the current date. If the defaulted column is missing, every row gets its default value.
    """
    use_default = col("use_default") if "use_default" in submitted.columns else None
    with_defaults = apply_defaults(submitted, target.table, use_default)
    if "use_today" not in submitted.columns:
        return with_defaults
    today_col = current_date() if today is None else lit(today)
    return with_defaults.withColumn(
        target.dated, when(col("use_today"), today_col).otherwise(col(target.dated))
    )
