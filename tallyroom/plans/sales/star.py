"""Star schema for sales: a fact table with customer, place and product dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyroom.functions.csv import STANDARD_CSV, CsvFormat
from tallyroom.operators.joins import join_dimensions, lookup_join
from tallyroom.plans.sales.loading import DELIVERY, new_files, validate_files
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.journal import JournalEntry, Journal
from tallyroom.sources.scratch import materialize

DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "place": ("country", "city", "state", "postal_code", "region"),
    "product": ("product_id", "category", "sub_category", "product_name"),
}

_DIMENSION_KEYS = [f"{name}_key" for name in DIMENSIONS]
_FACT_COLUMNS = [
    name
    for name in ORDER_LINES.columns
    if not any(name in columns for columns in DIMENSIONS.values())
]
_COLUMN_TYPES = (
    {"run_no": "int"}
    | dict.fromkeys(_DIMENSION_KEYS, "bigint")
    | {field.name: field.type for field in ORDER_LINES.fields}
)


class SalesStar:
    """An append-only star schema. Each run commits its facts and new dimension rows atomically.

    A dimension has one row and surrogate key per distinct attribute combination, using exact, null-safe equality.
    Keys are never changed or reused. A member's key is the hash of its attributes, so fact rows are keyed without a
    shuffle. Only members with a hash collision get a negative fallback key, which their fact rows resolve by lookup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def start_from(self, lines_df: DataFrame) -> None:
        """Initialise the star schema from existing lines. Do nothing if it already exists."""
        if self._journal.latest() is None:
            with self._journal.new_entry() as run:
                self._add(lines_df, run)

    def add_delivery(
        self, source_path: str, csv_format: CsvFormat = STANDARD_CSV
    ) -> None:
        """Append all lines from valid files that have not been processed yet."""
        with self._journal.new_entry(DELIVERY) as run:
            self._add(
                materialize(
                    validate_files(
                        new_files(self._journal, source_path, csv_format),
                        run,
                        csv_format,
                    )
                ),
                run,
            )

    def dimension(self, name: str) -> DataFrame:
        return self._read(name, f"{name}_key", *DIMENSIONS[name])

    def facts(self) -> DataFrame:
        """Return the fact table: the three dimension keys, the fact columns and the ``run_no`` that added each row."""
        return self._read("facts", "run_no", *_DIMENSION_KEYS, *_FACT_COLUMNS)

    def lines(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        joined_df = join_dimensions(
            self.facts(), dict(zip(_DIMENSION_KEYS, map(self.dimension, DIMENSIONS)))
        )
        return joined_df.select("run_no", *_DIMENSION_KEYS, *ORDER_LINES.columns)

    def _read(self, table: str, *columns: str) -> DataFrame:
        return self._journal.read_all(
            table, ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
        )

    def _add(self, lines_df: DataFrame, run: JournalEntry) -> None:
        nested_df = lines_df.select(*_FACT_COLUMNS, *map(_dimension_struct, DIMENSIONS))
        new_members = run.write_all(
            {name: self._new_members(nested_df, name) for name in DIMENSIONS}
        )
        facts_df = nested_df
        for name, key in zip(DIMENSIONS, _DIMENSION_KEYS):
            members_df = (
                self.dimension(name)
                .union(new_members[name])
                .select(_dimension_struct(name), key)
            )
            key_expr = _surrogate_key(name)
            collisions_df = members_df.filter(col(key) != key_expr)
            if collisions_df.count():
                facts_df = lookup_join(
                    facts_df,
                    materialize(collisions_df),
                    name,
                    "left",
                    keys_from=nested_df,
                )
                key_expr = coalesce(key, key_expr)
            facts_df = facts_df.withColumn(key, key_expr).drop(name)
        run.write(
            "facts",
            facts_df.withColumn("run_no", lit(len(self._journal.entries()) + 1)),
        )

    def _new_members(self, nested_df: DataFrame, name: str) -> DataFrame:
        """Return the members missing from a dimension, with surrogate keys assigned.

        Each gets its hash, unless an existing member or a new member that sorts earlier has that key. Each task
        allocates fallback keys from its own range. Once the keys are written, retries cannot change them.
        """
        existing_df = self.dimension(name)
        key = f"{name}_key"
        combined_df = existing_df.select(_dimension_struct(name), key).unionByName(
            nested_df.select(name), allowMissingColumns=True
        )
        members_df = combined_df.groupBy(name).agg(F.max(key).alias("stored"))
        candidates_df = members_df.withColumn(
            key, coalesce("stored", _surrogate_key(name))
        )
        collision_rank = row_number().over(
            Window.partitionBy(key).orderBy(isnull("stored"), name)
        )
        new_members_df = candidates_df.withColumn("turn", collision_rank).filter(
            isnull("stored")
        )
        first_fallback_key = min(existing_df.agg(F.min(key)).first()[0] or 0, 0) - 1
        assigned_key = when(col("turn") == 1, col(key)).otherwise(
            first_fallback_key - monotonically_increasing_id()
        )
        return new_members_df.select(assigned_key.alias(key), f"{name}.*")


def _dimension_struct(name: str) -> Column:
    """Pack a dimension's columns into a struct for null-safe comparison."""
    return struct(*DIMENSIONS[name]).alias(name)


def _surrogate_key(name: str) -> Column:
    """Return a non-negative hash of the ``_dimension_struct`` column.

    Spark's hash skips nulls, so each field's null flag is hashed too.
    """
    fields = [col(name)[column] for column in DIMENSIONS[name]]
    return shiftrightunsigned(xxhash64(*fields, *map(isnull, fields)), 1)
