"""Array literals for query plans."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, split


def literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build a non-empty numeric array literal, sent to the JVM in one call (``lit`` makes one call per element)."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def literal_structs(schema: str, records: Iterable[Mapping]) -> Column:
    """Build a literal array of structs from JSON-serializable records."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
