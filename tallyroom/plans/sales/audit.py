"""Data quality checks on the full sales table: nulls, out-of-range values, duplicate row ids and conflicts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    inline,
    isnotnull,
    struct,
    when,
)

from tallyroom.operators.joins import lookup_join
from tallyroom.schemas import ORDER_LINES
from tallyroom.session import run_concurrently
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize

# Range constraints by column, checked only when all operands are non-null.
RANGE_RULES = {
    "sales": "sales >= 0",
    "quantity": "quantity >= 1",
    "discount": "discount BETWEEN 0 AND 1",
    "ship_date": "ship_date >= order_date",
}

# Maps each dependent column to the id that should determine its value.
FUNCTIONAL_DEPENDENCIES = {
    "order_date": "order_id",
    "customer_id": "order_id",
    "customer_name": "customer_id",
    "product_name": "product_id",
}


class _QualityCheck(NamedTuple):
    """A rule for one column, with SQL predicates for whether it ``applies`` to a line and whether the line ``fails``."""

    rule: str
    column: str
    applies: str
    fails: str

    @property
    def label(self) -> str:
        return f"'{self.rule}' AS rule, '{self.column}' AS column_name"


_QUALITY_CHECKS = [
    *(
        _QualityCheck("missing", name, "true", f"{name} IS NULL")
        for name in ORDER_LINES.columns
    ),
    *(
        _QualityCheck("range", name, f"({predicate}) IS NOT NULL", f"NOT ({predicate})")
        for name, predicate in RANGE_RULES.items()
    ),
    _QualityCheck("repeated", "row_id", "row_id IS NOT NULL", "_repeated"),
    *(
        _QualityCheck(
            "conflict",
            name,
            f"{name} IS NOT NULL AND {key} IS NOT NULL",
            f"{name} != _usual_{name}",
        )
        for name, key in FUNCTIONAL_DEPENDENCIES.items()
    ),
]


def audit_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the ``failing_lines`` with their ``faults``, then write and return the ``counts`` per rule and column.

    A line fails ``conflict`` if its value differs from the mode for its id, with ties broken by the smallest value.
    Every line with a duplicate row id fails ``repeated``, and duplicates are all counted. No data is corrected.
    """
    with Journal(lines.sparkSession, output).new_entry() as run:
        failing_lines = run.write("failing_lines", _find_failing_lines(lines))
        count_exprs = (
            f"struct({check.label}, count_if({check.applies}) AS checked_rows)"
            for check in _QUALITY_CHECKS
        )
        checked_counts = lines.agg(
            expr(f"array({', '.join(count_exprs)})").alias("tallies")
        ).select(inline("tallies"))
        violations = failing_lines.select(inline("faults"))
        failed_counts = violations.groupBy("rule", "column_name").agg(
            count("*").alias("failed_rows")
        )
        return run.write(
            "counts",
            checked_counts.join(failed_counts, ["rule", "column_name"], "left").fillna(
                0, ["failed_rows"]
            ),
        )


def _find_failing_lines(lines: DataFrame) -> DataFrame:
    """Return failing lines, joining only duplicate or conflicting ids to avoid a full shuffle of a mostly valid table."""
    duplicate_ids = (
        lines.groupBy("row_id")
        .agg((count("*") > 1).alias("_repeated"))
        .filter("_repeated")
    )
    lookups = {"row_id": duplicate_ids} | {
        key: _find_conflicting_keys(lines, key)
        for key in FUNCTIONAL_DEPENDENCIES.values()
    }
    materialized = run_concurrently(
        lines.sparkSession,
        [partial(materialize, lookup_df) for lookup_df in lookups.values()],
    )
    joined = lines
    for key, lookup_df in zip(lookups, materialized):
        joined = lookup_join(joined, lookup_df, key, "left", keys_from=lines)
    violations_sql = ", ".join(
        f"if({check.fails}, struct({check.label}), NULL)" for check in _QUALITY_CHECKS
    )
    failing_lines = joined.filter(" OR ".join(check.fails for check in _QUALITY_CHECKS))
    return failing_lines.select(
        *lines.columns, expr(f"array_compact(array({violations_sql}))").alias("faults")
    )


def _find_conflicting_keys(lines: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that violate a functional dependency, with the mode of each dependent column."""
    dependent_cols = [
        name
        for name, determinant in FUNCTIONAL_DEPENDENCIES.items()
        if determinant == key
    ]
    value_counts = (
        lines.filter(isnotnull(key))
        .groupingSets([[key, name] for name in dependent_cols], key, *dependent_cols)
        .count()
    )

    def get_mode(name: str) -> Column:
        return F.min(when(isnotnull(name), struct(-col("count"), name)))[name].alias(
            f"_usual_{name}"
        )

    max_distinct_count = array_max(array(*map(count, dependent_cols))).alias("values")
    return (
        value_counts.groupBy(key)
        .agg(max_distinct_count, *map(get_mode, dependent_cols))
        .filter(col("values") > 1)
        .drop("values")
    )
