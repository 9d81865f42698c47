"""Skew-aware joins for data where one customer, order or product accounts for a large fraction of the rows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from tallyroom.functions.literals import literal_array
from tallyroom.functions.names import quoted, make_unique_column_name
from tallyroom.operators.sizing import (
    input_bytes,
    is_small_input,
    is_small_by_measured_size,
)
from tallyroom.operators.sketches import estimate_frequent_values
from tallyroom.session import get_shuffle_parallelism

# Maximum number of keys to salt, which covers every key with more than 0.5% of the rows.
# Less frequent keys are left to Spark's adaptive skew handling.
MAX_HOT_KEYS = 200

# Salt buckets are this many times smaller than a task's share of the rows, so that they distribute evenly.
SALT_BUCKETS_PER_TASK = 32

# Measuring a table re-executes its plan, which is worthwhile if the other side's input is this many times larger.
SIZE_CHECK_FACTOR = 10

# Broadcasting a dimension avoids shuffling the fact table, so allow this multiple of the broadcast threshold.
DIMENSION_SIZE_FACTOR = 10


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most a few rows per key. ``how`` is inner, left, semi or anti.

    The join strategy depends on the sizes of the two sides:

    - A small lookup table is left to the planner, which broadcasts it.
    - If ``df`` is small, a semi join on its keys filters the lookup table first, so it is scanned but not shuffled.
    - A lookup table with a much smaller input than ``df`` is measured, and broadcast if small enough. The planner
      would only discover its size after shuffling ``df``.
    - Otherwise both sides are shuffled, with hot keys salted. If ``df`` is itself a join, pass the source of its
      join keys as ``keys_from``, so that hot key detection does not have to execute that join.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(key)
    keys = (df if keys_from is None else keys_from).select(key)

    if is_small_input(lookup_df):
        return df.join(lookup_df, key, how)
    if is_small_input(keys):
        return df.join(lookup_df.join(keys, key, "semi"), key, how)
    if SIZE_CHECK_FACTOR * input_bytes(lookup_df) < input_bytes(
        df
    ) and is_small_by_measured_size(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return _salted_join(df, lookup_df, key, how, _estimate_salt_buckets(_Keys.of(keys)))


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join a fact table to its dimension tables, given as a mapping from join key to dimension.

    Dimensions that are too large to broadcast are joined first, in the given order, so that columns from the
    broadcast dimensions are never shuffled. Pass the widest dimension last.
    """

    def can_broadcast(dimension: DataFrame) -> bool:
        is_much_smaller = SIZE_CHECK_FACTOR * input_bytes(dimension) < input_bytes(
            facts
        )
        return is_small_input(dimension) or (
            is_much_smaller
            and is_small_by_measured_size(dimension, DIMENSION_SIZE_FACTOR)
        )

    joined = facts
    broadcast_keys = [
        key for key, dimension in dimensions.items() if can_broadcast(dimension)
    ]
    for key, dimension in dimensions.items():
        if key not in broadcast_keys:
            joined = lookup_join(joined, dimension, key, keys_from=facts)
    for key in broadcast_keys:
        joined = joined.join(broadcast(dimensions[key]), key)
    return joined


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    salt_buckets: dict[int, int],
) -> DataFrame:
    """Join with hot keys salted, replicating only the lookup rows that match those keys."""
    if not salt_buckets:
        return df.join(lookup_df, key, how)
    buckets_by_hash = map_from_arrays(
        literal_array(list(salt_buckets), "bigint"),
        literal_array(list(salt_buckets.values()), "int"),
    )
    key_hash = xxhash64(col(key).try_cast(df.schema.toNullable()[key].dataType))
    num_buckets = coalesce(try_element_at(buckets_by_hash, key_hash), lit(1))
    # The source partition id spreads exact duplicates and, unlike a random salt, is stable across task retries.
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), num_buckets)
    salt_col = make_unique_column_name("_salt", *df.columns, *lookup_df.columns)
    salted = df.withColumn(salt_col, when(num_buckets > 1, salt).otherwise(0))
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


@dataclass(frozen=True)
class _Keys:
    """Cache key for a join key column, compared by plan hash, input size and shuffle parallelism."""

    rows: DataFrame = field(compare=False)
    plan: int
    size: float
    width: int

    @classmethod
    def of(cls, keys: DataFrame) -> "_Keys":
        plan_hash = keys._jdf.queryExecution().optimizedPlan().semanticHash()
        return cls(
            keys,
            plan_hash,
            input_bytes(keys),
            get_shuffle_parallelism(keys.sparkSession),
        )


@lru_cache(maxsize=64)
def _estimate_salt_buckets(keys: _Keys) -> dict[int, int]:
    """Estimate the salt bucket count per hot key, including null, with a single-pass sketch that shuffles no rows.

    The result is cached for joins on the same keys. A stale entry can cause skew but never affects correctness.
    """
    frequencies = estimate_frequent_values(
        keys.rows, xxhash64(*keys.rows.columns), MAX_HOT_KEYS
    )
    salt_buckets = {
        key_hash: int(fraction * keys.width * SALT_BUCKETS_PER_TASK)
        for key_hash, fraction in frequencies.items()
    }
    return {key_hash: count for key_hash, count in salt_buckets.items() if count > 1}


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return ``parents LEFT JOIN children``. The join key must be unique in ``parents``.

    Spark cannot split a hot key on the nullable side of an outer join. Unless ``children`` is small, matched
    rows therefore come from a lookup join, and unmatched parents from an anti join on the distinct child keys.
    """
    columns = [*parents.columns, *(name for name in children.columns if name != key)]
    if is_small_input(children):
        return parents.join(children, key, "left").select(*columns)
    unmatched = parents.join(children.select(key).distinct(), key, "anti")
    return (
        lookup_join(children, parents, key)
        .unionByName(unmatched, allowMissingColumns=True)
        .select(*columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
