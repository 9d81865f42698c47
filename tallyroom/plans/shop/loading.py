"""Validate submitted rows and load them into the shop tables. Assumes a single writer per table."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from tallyroom.operators.joins import union_all
from tallyroom.operators.merge import get_latest_per_key, upsert
from tallyroom.operators.rules import build_cell_rules, first_violation_message
from tallyroom.operators.statements import get_accepted_rows, validate_statements
from tallyroom.plans.shop.tables import Shop, fill_submission_defaults
from tallyroom.schemas import (
    CUSTOMERS_TARGET,
    ORDER_ITEMS_TARGET,
    ORDERS_TARGET,
    PRODUCTS_TARGET,
    PRODUCTS,
    TARGETS,
    InsertTarget,
)
from tallyroom.session import run_concurrently
from tallyroom.sources import catalog
from tallyroom.sources.journal import Journal
from tallyroom.sources.tables import conform_to_schema
from tallyroom.spec import Table

# Targets depend only on earlier stages, so those within a stage can load concurrently.
_LOAD_STAGES = (
    (CUSTOMERS_TARGET, PRODUCTS_TARGET),
    (ORDERS_TARGET,),
    (ORDER_ITEMS_TARGET,),
)

# Completion marker, set on a load log entry once all its accepted rows have been appended.
_APPENDED = "_APPENDED"


def load_shop(
    stored: Shop, submitted: Shop, database: str, today: date | None = None
) -> DataFrame:
    """Apply the submitted statements to a database and return their validation results.

    The first load creates the tables and seeds them with the ``stored`` rows, without validation. Parent tables
    load before child tables, so a statement that references a rejected parent row is also rejected. Loading the
    same statements again adds nothing, because their keys already exist.

    Each table's ``verdicts`` and ``accepted`` rows are logged before the append. If an append is interrupted,
    the next load first adds the missing rows, so that no statement stays partially applied.
    """
    spark = stored.customers.sparkSession
    catalog.create_database(spark, database)
    run_concurrently(
        spark,
        [
            partial(_prepare_table, stored.of(target), target.table, database)
            for target in TARGETS
        ],
    )
    validation_results = []
    for stage in _LOAD_STAGES:
        load_tasks = [
            partial(
                _load_target,
                fill_submission_defaults(submitted.of(target), target, today),
                target,
                database,
            )
            for target in stage
        ]
        validation_results += run_concurrently(spark, load_tasks)
    return union_all(validation_results)


def _prepare_table(stored: DataFrame, table: Table, database: str) -> None:
    """Create the table if needed, then seed it on the first load or recover an interrupted append."""
    spark = stored.sparkSession
    qualified_name = f"{database}.{table.name}"
    catalog.create_table(spark, qualified_name, table)
    last_load = catalog.load_log(spark, qualified_name).latest()
    if last_load is None:
        catalog.append_missing(stored, qualified_name, table)
    elif not last_load.has(_APPENDED):
        catalog.append_missing(
            last_load.read("accepted", table.schema), qualified_name, table
        )
        last_load.mark(_APPENDED)


def _load_target(rows: DataFrame, target: InsertTarget, database: str) -> DataFrame:
    spark, table = rows.sparkSession, target.table
    qualified_name = f"{database}.{table.name}"
    parents = {
        field.parent: spark.table(f"{database}.{field.parent.name}")
        for field in table.foreign_keys
    }
    with catalog.load_log(spark, qualified_name).new_entry() as entry:
        validation_results = entry.write(
            "verdicts",
            validate_statements(rows, table, spark.table(qualified_name), parents),
        )
        accepted = entry.write(
            "accepted", get_accepted_rows(rows, validation_results, table)
        )
    catalog.append(accepted.select(*table.columns), qualified_name, table)
    entry.mark(_APPENDED)
    return validation_results.select(lit(target.name).alias("target"), "*")


def append_statements(
    target: InsertTarget,
    stored: DataFrame,
    submitted: DataFrame,
    output: str,
    parents: Mapping[Table, DataFrame] | None = None,
    today: date | None = None,
) -> DataFrame:
    """Append rows from valid statements to the table journaled at ``output`` and return the full table.

    The first run seeds the table with the ``stored`` rows. Appended rows include their ``statement_id``, and each
    run's ``rejected`` output lists the invalid statements with a rule that they violate.
    """
    journal = Journal(stored.sparkSession, output)
    table = target.table
    schema = f"{table.schema}, statement_id bigint"
    is_first_run = journal.latest() is None
    current = stored if is_first_run else journal.read_all(target.name, schema)
    rows = fill_submission_defaults(submitted, target, today)
    with journal.new_entry() as entry:
        rejected = entry.write(
            "rejected",
            validate_statements(rows, table, current, parents).filter("NOT accepted"),
        )
        accepted = get_accepted_rows(rows, rejected, table)
        entry.write(
            target.name,
            (
                union_all([conform_to_schema(stored, table), accepted])
                if is_first_run
                else accepted
            ),
        )
    return journal.read_all(target.name, schema)


def upsert_products(stored: DataFrame, submitted: DataFrame, output: str) -> DataFrame:
    """Upsert the latest valid row per product into the table at ``output`` and return the new version.

    Validation is per row rather than per statement, and failing rows are written to ``invalid`` with a reason.
    The first upsert starts from ``stored``. Readers see the previous version until the upsert commits.
    """
    journal = Journal(stored.sparkSession, output)
    previous = journal.latest()
    current = previous.read("products", PRODUCTS.schema) if previous else stored
    rows = fill_submission_defaults(submitted, PRODUCTS_TARGET).withColumn(
        "reason", first_violation_message(build_cell_rules(PRODUCTS))
    )
    latest_valid = conform_to_schema(
        get_latest_per_key(rows.filter(isnull("reason")), PRODUCTS.key, "entry_id"),
        PRODUCTS,
    )
    with journal.new_entry() as entry:
        tables = {
            "products": upsert(current, latest_valid, PRODUCTS.key),
            "invalid": rows.filter(isnotnull("reason")),
        }
        return entry.write_all(tables)["products"]
