"""Helpers for reading declared tables and building small metadata DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tallyroom.functions.literals import literal_structs
from tallyroom.spec import Table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a small metadata DataFrame from literals in the query plan, so that no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(schema, rows)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return literal_dataframe(spark, schema, []).filter(lit(False))


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select the table's columns in order, cast to their declared types, followed by any extra columns."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        ),
        *extra_cols,
    )
