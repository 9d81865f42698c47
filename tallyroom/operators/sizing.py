"""DataFrame size estimates for choosing a query plan. "Small" means within the session's broadcast join threshold."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyroom.session import get_shuffle_parallelism

# Spark reads inputs up to FEW_SPLITS_BYTES in only a few tasks. For expensive work, HEAVY_TASK_BYTES justifies a task.
FEW_SPLITS_BYTES = 32 << 20
HEAVY_TASK_BYTES = 128 << 10


def input_bytes(df: DataFrame) -> float:
    """Estimate total input size from plan statistics without running a job. Return infinity if any size is unknown."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return (
        size_bytes if size_bytes < _get_sql_conf(df).defaultSizeInBytes() else math.inf
    )


def is_small_input(df: DataFrame) -> bool:
    """Check whether the total input size is within the broadcast threshold."""
    return input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_small_by_measured_size(df: DataFrame, threshold_multiplier: int = 1) -> bool:
    """Run a job to measure whether the data itself is small. Always false for schemas with nested columns.

    The size limit is ``threshold_multiplier`` times the session's broadcast threshold.
    """
    max_bytes = threshold_multiplier * _get_sql_conf(df).autoBroadcastJoinThreshold()
    fields = df.schema.fields
    if max_bytes < 0 or not all(
        isinstance(field.dataType, AtomicType) for field in fields
    ):
        return False
    variable_width_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_count, *column_bytes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in variable_width_cols)
    ).first()
    return 8 * len(fields) * row_count + sum(filter(None, column_bytes)) <= max_bytes


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input by a unique key before expensive per-row work. Large inputs are returned unchanged."""
    size_bytes = input_bytes(df)
    if size_bytes > FEW_SPLITS_BYTES:
        return df
    num_partitions = min(
        size_bytes // HEAVY_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *key_cols) if num_partitions > 1 else df


def estimate_split_count(df: DataFrame) -> int:
    """Estimate the number of input splits, falling back to the shuffle parallelism if the input size is unknown."""
    size_bytes = input_bytes(df)
    if math.isinf(size_bytes):
        return get_shuffle_parallelism(df.sparkSession)
    return math.ceil(size_bytes / _get_sql_conf(df).filesMaxPartitionBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
