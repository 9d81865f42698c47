"""Merge changed rows into a target table. Each output row has an ``action``: kept, updated or inserted.

The target is joined only to the keys of the changes, so it is not shuffled when the change set is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tallyroom.operators.joins import lookup_join


def get_latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Older rows are also pruned before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, order_cols))
    )
    return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


def replace_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace all target rows that match a change's key, even if the values are unchanged, and insert new keys."""
    matched_keys = lookup_join(target.select(key), changes, key, "semi").distinct()
    tagged_changes = changes.join(
        matched_keys.withColumn("action", lit("updated")), key, "left"
    ).fillna({"action": "inserted"})
    return _get_unmatched_stored_rows(target, changes, key).unionByName(tagged_changes)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert changes into a table with a unique key. A change identical to the target row is marked as kept."""
    row_struct = struct(*target.columns)
    existing = lookup_join(target, changes, key, "semi").select(
        key, row_struct.alias("_before")
    )
    action = (
        when(isnull("_before"), "inserted")
        .when(col("_before") == row_struct, "kept")
        .otherwise("updated")
    )
    tagged_changes = (
        changes.join(existing, key, "left").withColumn("action", action).drop("_before")
    )
    return _get_unmatched_stored_rows(target, changes, key).unionByName(tagged_changes)


def _get_unmatched_stored_rows(
    target: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    return lookup_join(target, changes, key, "anti").select(
        *target.columns, lit("kept").alias("action")
    )
