"""Data quality checks on all submitted shop rows, one rule type at a time, ignoring statement boundaries.

A load reports one violation per statement. These checks list every violation so the sender can fix them all at once.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, lower

from tallyroom.operators import rules
from tallyroom.operators.joins import union_all
from tallyroom.plans.shop.tables import Shop, fill_submission_defaults
from tallyroom.schemas import ORDERS_TARGET, ORDERS, TARGETS, InsertTarget
from tallyroom.spec import Table


def find_cell_violations(
    submitted: Shop, build_rules: Callable[[Table], list[rules.CellRule]]
) -> DataFrame:
    """Return every submitted cell that violates one of the given rules after defaults and dates are filled in."""
    violation_dfs = []
    for target in TARGETS:
        if cell_rules := build_rules(target.table):
            filled_df = fill_submission_defaults(submitted.of(target), target)
            violation_dfs.append(
                _with_target(
                    target,
                    rules.find_violations(
                        filled_df, cell_rules, "entry_id", "statement_id"
                    ),
                )
            )
    return _reorder_violation_columns(union_all(violation_dfs))


def find_invalid_statuses(orders_df: DataFrame) -> DataFrame:
    """Return submitted orders whose status is set but is not an allowed value."""
    invalid_df = fill_submission_defaults(orders_df, ORDERS_TARGET).filter(
        rules.violates_any_rule(rules.build_allowed_value_rules(ORDERS))
    )
    return invalid_df.select("entry_id", "statement_id", "order_id", "status")


def find_primary_key_violations(existing: Shop, submitted: Shop) -> DataFrame:
    """Return primary keys that would be duplicated or null if every submitted row were inserted."""
    violation_dfs = []
    for target in TARGETS:
        key = target.table.key
        invalid_keys_df = rules.find_key_violations(
            existing.of(target).select(key), submitted.of(target).select(key), col(key)
        )
        violation_dfs.append(
            _with_target(
                target, invalid_keys_df.withColumnRenamed("value", "key_value")
            )
        )
    return union_all(violation_dfs)


def find_duplicate_emails(existing_df: DataFrame, submitted_df: DataFrame) -> DataFrame:
    """Return emails that are duplicated after lower-casing.

    ``customer_count`` distinguishes a resubmitted customer from an address shared by several customers.
    """
    email_dfs = [
        df.filter(isnotnull("email")).select("email", "customer_id")
        for df in (existing_df, submitted_df)
    ]
    duplicates_df = rules.find_key_violations(
        *email_dfs,
        lower("email"),
        count_distinct("customer_id").alias("customer_count"),
    )
    return duplicates_df.withColumnRenamed("value", "email")


def find_foreign_key_violations(existing: Shop, submitted: Shop) -> DataFrame:
    """Return submitted foreign keys with no parent row in either the existing or the submitted data."""
    keys_by_table = {
        target.table: existing.of(target)
        .select(target.table.key)
        .union(submitted.of(target).select(target.table.key))
        for target in TARGETS
    }
    violation_dfs = []
    for target in TARGETS:
        for field in target.table.foreign_keys:
            child_df = submitted.of(target).select(
                "entry_id", "statement_id", field.name
            )
            orphans_df = rules.find_orphan_rows(
                child_df, field, keys_by_table[field.parent].distinct()
            )
            labelled_df = orphans_df.withColumnRenamed(
                field.name, "missing_id"
            ).withColumn("column_name", lit(field.name))
            violation_dfs.append(_with_target(target, labelled_df))
    return _reorder_violation_columns(union_all(violation_dfs))


def get_defaulted_values(submitted: Shop, today: date | None = None) -> DataFrame:
    """Return each submitted row's values for columns with a default or auto-filled date, after filling them in."""
    defaulted_dfs = []
    for target in TARGETS:
        columns = [
            field.name for field in target.table.fields if field.default is not None
        ]
        if target.dated:
            columns.append(target.dated)
        defaulted_dfs.append(
            _with_target(
                target,
                fill_submission_defaults(submitted.of(target), target, today).select(
                    "entry_id", *columns
                ),
            )
        )
    return union_all(defaulted_dfs)


def _with_target(target: InsertTarget, df: DataFrame) -> DataFrame:
    return df.select(lit(target.name).alias("target"), "*")


def _reorder_violation_columns(violations_df: DataFrame) -> DataFrame:
    leading_columns = ["target", "entry_id", "column_name", "statement_id"]
    return violations_df.select(
        *leading_columns,
        *(name for name in violations_df.columns if name not in leading_columns),
    )
