"""Validate INSERT statements in bulk, as if run sequentially against a table that enforces its constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    isnull,
    lit,
    lower,
)

from tallyroom.operators.conflicts import (
    CLAIM_COLUMN,
    STATEMENT_ID_COLUMN,
    find_rejected_claims,
)
from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.operators.rules import (
    build_cell_rules,
    first_violation_message,
    find_orphan_rows,
)
from tallyroom.session import run_concurrently
from tallyroom.sources.scratch import materialize
from tallyroom.sources.tables import conform_to_schema
from tallyroom.spec import Table


def validate_statements(
    rows: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per ``statement_id`` with its ``row_count``, ``accepted`` flag and any rejection ``reason``.

    ``rows`` are the submitted rows with defaults applied. A statement is accepted atomically if all its rows satisfy
    the table's constraints and its unique values appear in neither ``stored`` nor an earlier accepted statement.

    Most violations are order-independent and are found with joins and aggregations on the key columns. Order matters
    only for otherwise valid statements that share a unique value, so only those are passed to ``find_rejected_claims``.
    """
    claims = rows.select(STATEMENT_ID_COLUMN, _unique_values_expr(table)).dropna(
        subset=CLAIM_COLUMN
    )
    (duplicates_df, duplicate_count), validated_df = run_concurrently(
        rows.sparkSession,
        [
            partial(_find_shared_unique_values, claims),
            partial(
                _validate_independently, rows, claims, table, stored, parents or {}
            ),
        ],
    )
    self_conflicts_df = duplicates_df.filter(col("count") > 1).select(
        STATEMENT_ID_COLUMN, _unique_violation_reason(table, "occurs twice")
    )
    invalid_ids_df = (
        validated_df.dropna(subset="reason")
        .select(STATEMENT_ID_COLUMN)
        .union(self_conflicts_df.select(STATEMENT_ID_COLUMN))
        .distinct()
    )
    conflicts_df = lookup_join(
        duplicates_df.drop("count"), invalid_ids_df, STATEMENT_ID_COLUMN, "anti"
    )
    conflict_reason = _unique_violation_reason(table, "belongs to an earlier statement")
    rejected_df = find_rejected_claims(conflicts_df, duplicate_count).select(
        STATEMENT_ID_COLUMN, conflict_reason
    )

    results_df = _aggregate_by_statement([validated_df, self_conflicts_df, rejected_df])
    return results_df.select(
        STATEMENT_ID_COLUMN, "row_count", isnull("reason").alias("accepted"), "reason"
    )


def get_accepted_rows(
    rows: DataFrame, results_df: DataFrame, table: Table
) -> DataFrame:
    """Return the rows of accepted statements, cast to the table's schema, with ``statement_id`` appended."""
    rejected_ids_df = results_df.filter(~col("accepted")).select(STATEMENT_ID_COLUMN)
    return conform_to_schema(
        lookup_join(rows, rejected_ids_df, STATEMENT_ID_COLUMN, "anti"),
        table,
        STATEMENT_ID_COLUMN,
    )


def _validate_independently(
    rows: DataFrame,
    claims: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return each statement's row count and one violation, if any, that is independent of other submitted rows."""
    cell_results_df = rows.select(
        STATEMENT_ID_COLUMN,
        lit(1).alias("row_count"),
        first_violation_message(build_cell_rules(table)).alias("reason"),
    )
    stored_claims_df = stored.select(_unique_values_expr(table))
    if _other_unique_columns(table):
        stored_claims_df = stored_claims_df.distinct()
    stored_conflicts_df = lookup_join(
        claims, stored_claims_df, CLAIM_COLUMN, "semi"
    ).select(STATEMENT_ID_COLUMN, _unique_violation_reason(table, "is already stored"))
    orphan_dfs = [
        find_orphan_rows(
            rows.select(STATEMENT_ID_COLUMN, field.name), field, parents[field.parent]
        ).select(
            STATEMENT_ID_COLUMN,
            format_string(
                f"{field.name} %s is not in {field.parent.name}", field.name
            ).alias("reason"),
        )
        for field in table.foreign_keys
    ]
    return materialize(
        _aggregate_by_statement([cell_results_df, stored_conflicts_df, *orphan_dfs])
    )


def _find_shared_unique_values(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return per-statement counts of each value submitted more than once, and the row count of that result."""
    duplicate_values_df = (
        claims.groupBy(CLAIM_COLUMN)
        .count()
        .filter(col("count") > 1)
        .select(CLAIM_COLUMN)
    )
    duplicates_df = materialize(
        lookup_join(claims, duplicate_values_df, CLAIM_COLUMN, "semi")
        .groupBy(STATEMENT_ID_COLUMN, CLAIM_COLUMN)
        .count()
    )
    return duplicates_df, duplicates_df.count()


def _aggregate_by_statement(result_dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = [F.sum("row_count").alias("row_count"), F.min("reason").alias("reason")]
    return union_all(result_dfs).groupBy(STATEMENT_ID_COLUMN).agg(*agg_exprs)


def _other_unique_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.unique_ignoring_case]


def _unique_values_expr(table: Table) -> Column:
    """Return a row's values that must be unique: the primary key alone, or a name-prefixed string per unique column."""
    unique_cols = _other_unique_columns(table)
    if not unique_cols:
        return col(table.key).alias(CLAIM_COLUMN)
    values = {
        table.key: col(table.key).cast("string"),
        **{name: lower(name) for name in unique_cols},
    }
    return explode(
        array(*(concat(lit(f"{name} "), value) for name, value in values.items()))
    ).alias(CLAIM_COLUMN)


def _unique_violation_reason(table: Table, message: str) -> Column:
    prefix = "" if _other_unique_columns(table) else f"{table.key} "
    return format_string(f"{prefix}%s {message}", CLAIM_COLUMN).alias("reason")
