"""Validate DataFrames of submitted rows against a table's declared constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyroom.operators.joins import lookup_join
from tallyroom.spec import Field, Table


@dataclass(frozen=True, eq=False)
class CellRule:
    """A validation rule for a single cell. ``details`` are reported with each violation."""

    column: str
    message: str
    broken: Column
    details: tuple[Column, ...] = ()


def required_rules(table: Table) -> list[CellRule]:
    """Build NOT NULL rules for required columns. Empty strings are valid."""
    return [
        CellRule(f.name, f"{f.name} is required", isnull(f.name))
        for f in table.fields
        if f.required
    ]


def size_rules(table: Table) -> list[CellRule]:
    """Build rules that limit string length in code points and the number of integer digits in decimals."""
    return [
        _build_size_rule(field)
        for field in table.fields
        if field.max_length or field.max_whole_digits
    ]


def _build_size_rule(field: Field) -> CellRule:
    if field.max_length:
        limit = field.max_length
        size = length(field.name)
        exceeds_limit = size > limit
    else:
        limit = field.max_whole_digits
        size = length(floor(F.abs(field.name)).cast("string"))
        exceeds_limit = F.abs(field.name) >= 10**limit
    details = (size.alias("size"), lit(limit).alias("allowed_size"))
    return CellRule(
        field.name,
        f"{field.name} does not fit {field.declared_type}",
        exceeds_limit,
        details,
    )


def range_rules(table: Table) -> list[CellRule]:
    """Build rules for CHECK constraints on numeric columns. Violations report the ``value``."""
    return [
        CellRule(
            field.name,
            f"{field.check} does not hold",
            ~expr(field.check),
            (col(field.name).cast("decimal(18,2)").alias("value"),),
        )
        for field in table.fields
        if field.check
    ]


def build_allowed_value_rules(table: Table) -> list[CellRule]:
    """Build rules that require an exact match with one of a column's allowed values."""
    return [
        CellRule(
            f.name,
            f"{f.name} is not one of {', '.join(f.allowed)}",
            ~col(f.name).isin(*f.allowed),
        )
        for f in table.fields
        if f.allowed
    ]


def build_cell_rules(table: Table) -> list[CellRule]:
    """Build all of a table's rules that can be evaluated on a single row."""
    return [
        *required_rules(table),
        *size_rules(table),
        *range_rules(table),
        *build_allowed_value_rules(table),
    ]


def violates_any_rule(rules: Sequence[CellRule]) -> Column:
    """Return a predicate that is true if a row violates any rule, and false or null otherwise."""
    return reduce(or_, (rule.broken for rule in rules))


def first_violation_message(rules: Sequence[CellRule]) -> Column:
    """Return the message of the first rule a row violates, or null if the row is valid."""
    return coalesce(*(when(rule.broken, rule.message) for rule in rules))


def find_violations(
    df: DataFrame, rules: Sequence[CellRule], *passthrough_cols: str
) -> DataFrame:
    """Return one row per rule violation. All rules must report the same detail columns."""
    violations = [
        when(r.broken, struct(lit(r.column).alias("column_name"), *r.details))
        for r in rules
    ]
    return (
        df.filter(violates_any_rule(rules))
        .select(*passthrough_cols, inline(array(*violations)))
        .dropna(subset="column_name")
    )


def find_orphan_rows(df: DataFrame, field: Field, parent_df: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key has no match in ``parent_df``. Parent keys must be unique."""
    parent_keys_df = parent_df.select(col(field.parent.key).alias(field.name))
    return lookup_join(
        df.filter(isnotnull(field.name)), parent_keys_df, field.name, "anti"
    )


def find_key_violations(
    stored_df: DataFrame, submitted_df: DataFrame, key_expr: Column, *agg_exprs: Column
) -> DataFrame:
    """Return the duplicate or null values that would violate a key constraint after inserting the submitted rows.

    Each value includes its ``stored_rows`` and ``submitted_rows`` counts and any additional ``agg_exprs``.
    """
    combined_df = stored_df.withColumn("_stored", lit(True)).unionByName(
        submitted_df.withColumn("_stored", lit(False))
    )
    counts_df = combined_df.groupBy(key_expr.alias("value")).agg(
        count_if("_stored").alias("stored_rows"),
        count_if(~col("_stored")).alias("submitted_rows"),
        *agg_exprs,
    )
    return counts_df.filter(
        isnull("value") | (col("stored_rows") + col("submitted_rows") > 1)
    )


def apply_defaults(
    df: DataFrame, table: Table, is_omitted: Column | None = None
) -> DataFrame:
    """Apply declared defaults to columns missing from ``df`` and to rows where ``is_omitted`` is true.

    Explicit nulls are preserved.
    """
    default_exprs = {}
    for field in table.fields:
        if field.default is None:
            continue
        default = lit(field.default).cast(field.type)
        if field.name not in df.columns:
            default_exprs[field.name] = default
        elif is_omitted is not None:
            default_exprs[field.name] = when(is_omitted, default).otherwise(
                col(field.name)
            )
    return df.withColumns(default_exprs)
