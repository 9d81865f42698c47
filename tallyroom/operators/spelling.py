"""Collations for string comparison in reports."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyroom.functions.text import collate_ignore_case_and_accents


class Collation(StrEnum):
    """``EXACT`` compares code points. ``ANY`` ignores case and accents, as many databases do, but not whitespace."""

    EXACT = "exact"
    ANY = "any"

    def of(self, name: str) -> Column:
        """Return a string column with this collation applied, for use in filters or distinct counts."""
        return (
            collate_ignore_case_and_accents(name)
            if self is Collation.ANY
            else col(name)
        )

    def grouped(self, df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
        """Aggregate by a string key using this collation, labelling each group with its minimum original value."""
        if self is Collation.EXACT:
            return df.groupBy(key).agg(*agg_exprs)
        return (
            df.groupBy(self.of(key).alias("_group"))
            .agg(F.min(key).alias(key), *agg_exprs)
            .drop("_group")
        )
