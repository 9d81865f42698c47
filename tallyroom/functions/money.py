"""Monetary arithmetic that is deterministic regardless of partitioning.

Floating-point sums depend on the order of addition, so amounts are summed as decimals and rounded last.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expr, lit

# Amounts at or above this threshold could overflow a decimal. A mistyped exponent should show up in a report, not fail
# the job. Such doubles are integer multiples of _UNIT, so they are summed separately and exactly as base-_BASE digits.
LARGE_AMOUNT_THRESHOLD = 1e21
_UNIT, _BASE, _DIGITS = 2.0**17, 2.0**36, 28

# Schema of an unrounded total. ``vast`` holds the large-amount digit sums, most significant first and without carries.
TOTAL_SCHEMA = "struct<exact: decimal(38,4), vast: array<bigint>>"

_large_amount_cache: WeakKeyDictionary[DataFrame, dict[str, bool]] = WeakKeyDictionary()


def exact_sum(amount_col: str, source_df: DataFrame | None = None) -> Column:
    """Sum a column of doubles, each rounded to four decimal places, into a ``TOTAL_SCHEMA`` struct.

    Spark casts a double to a decimal via a string, which dominates the cost of a report. Only values of large
    magnitude or near a rounding tie need that cast; the rest are scaled to integers instead.

    Supporting amounts at or above ``LARGE_AMOUNT_THRESHOLD`` makes the sum about 1.7x slower. Pass ``source_df`` to
    skip that overhead when it has none, which is checked from Parquet statistics. The result is the same either way.
    """
    value = f"`{amount_col}`"
    scaled = f"`{amount_col}` * 1e4"
    decimal_expr = f"""CASE
        WHEN abs({value}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.49 THEN CAST(rint({scaled}) AS bigint) * 0.0001
        WHEN abs({value}) >= {LARGE_AMOUNT_THRESHOLD} THEN 0
        ELSE CAST({value} AS decimal(28,4)) END"""
    if source_df is not None and not _has_large_amounts(source_df, amount_col):
        return _aggregate_total(decimal_expr, [])
    place_values = (_UNIT * _BASE**power for power in reversed(range(_DIGITS)))
    return _aggregate_total(
        decimal_expr,
        [
            f"if(abs({value}) >= {LARGE_AMOUNT_THRESHOLD}, bigint({value} / {place}D % {_BASE}D), 0)"
            for place in place_values
        ],
    )


def sum_totals(total_col: str) -> Column:
    """Sum a column of ``TOTAL_SCHEMA`` structs into a single struct with the same schema."""
    return _aggregate_total(
        f"`{total_col}`.exact",
        [f"get(`{total_col}`.vast, {i})" for i in range(_DIGITS)],
    )


def _aggregate_total(decimal_expr: str, digit_exprs: list[str]) -> Column:
    digit_sums = ", ".join(
        f"coalesce(sum({digit_expr}), 0)" for digit_expr in digit_exprs
    )
    return expr(
        f"struct(sum({decimal_expr}) AS exact, CAST(array({digit_sums}) AS array<bigint>) AS vast)"
    )


def _has_large_amounts(df: DataFrame, amount_col: str) -> bool:
    cache = _large_amount_cache.setdefault(df, {})
    if amount_col not in cache:
        cache[amount_col] = not df.filter(
            (col(amount_col) >= LARGE_AMOUNT_THRESHOLD)
            | (col(amount_col) <= -LARGE_AMOUNT_THRESHOLD)
        ).isEmpty()
    return cache[amount_col]


def _large_part_to_double(total: Column) -> Column:
    return (
        aggregate(total["vast"], lit(0.0), lambda acc, digit: acc * _BASE + digit)
        * _UNIT
    )


def total_to_double(total: Column) -> Column:
    """Convert a total to a double; null if all its inputs were null."""
    return total["exact"].cast("double") + _large_part_to_double(total)


def round_total_to_cents(total: Column) -> Column:
    """Round a total to cents (half away from zero) and return a double; null if all its inputs were null."""
    return F.round(total["exact"], 2).cast("double") + _large_part_to_double(total)


def money_sum(amount_col: str, source_df: DataFrame | None = None) -> Column:
    """Return the ``exact_sum`` of a column, rounded to cents."""
    return round_total_to_cents(exact_sum(amount_col, source_df))


def round_decimal_to_cents(amount: Column) -> Column:
    """Round a decimal amount to cents (half away from zero) and return a decimal."""
    return F.round(amount, 2).cast("decimal(28,2)")


def apply_percent_discount(amount: Column, percent: Column) -> Column:
    """Apply a percentage discount to a decimal amount using exact arithmetic. A null percentage means no discount."""
    return amount * (1 - coalesce(percent * expr("0.01"), expr("0.0")))
