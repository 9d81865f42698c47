"""Global row numbers, running totals and forward fill.

An unpartitioned window would move the whole table into one task. Instead, rows are split at quantile boundaries into
consecutive ranges of roughly equal size, regardless of gaps in the keys. Each range is one window partition, and
values carried over from preceding ranges come from a summary with one row per range.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyroom.functions.literals import literal_array
from tallyroom.operators.sizing import input_bytes
from tallyroom.operators.sketches import build_quantile_sketches, sketch_quantiles
from tallyroom.session import get_shuffle_parallelism

BYTES_PER_RANGE = 128 << 20

# Limits the number of boundaries collected to the driver and the size of the broadcast summary.
MAX_RANGES = 50_000

# Sketch size grows with the range count. Above MAX_SKETCHED_RANGES, sort POSITIONS_PER_RANGE samples per range instead.
MAX_SKETCHED_RANGES = 1000
POSITIONS_PER_RANGE = 200

# Struct positions cannot be sketched, so this many per range are sampled and sorted in a single task.
STRUCTS_PER_RANGE = 20

_RANGE_COLUMN = "_range"


def estimate_range_count(df: DataFrame) -> int:
    """Estimate how many ranges are needed for full parallelism while keeping each range small."""
    size_bytes = input_bytes(df)
    count_by_size = size_bytes // BYTES_PER_RANGE if math.isfinite(size_bytes) else 0
    return min(
        max(4 * get_shuffle_parallelism(df.sparkSession), count_by_size), MAX_RANGES
    )


def compute_range_boundaries(
    df: DataFrame, position: Column, ranges: int
) -> list[float]:
    """Return sorted boundaries that split a numeric expression into at most ``ranges`` roughly equal-sized ranges."""
    if ranges < 2:
        return []
    positions_df = df.select(position.cast("double").alias("position"))
    if ranges > MAX_SKETCHED_RANGES:
        return _sample_range_boundaries(positions_df, ranges)
    sketch_df = build_quantile_sketches(
        positions_df, {"sketch": col("position")}, 10 * ranges
    )
    boundaries = sketch_df.select(
        sketch_quantiles("sketch", [i / ranges for i in range(1, ranges)])
    ).first()[0]
    return sorted(set(boundaries or []))


def _sample_range_boundaries(positions_df: DataFrame, ranges: int) -> list[float]:
    """Estimate boundaries from a sample sorted on the cluster, collecting only about ten positions per range."""
    row_count = max(positions_df.count(), 1)
    sample_size = min(POSITIONS_PER_RANGE * ranges, row_count)
    # A sort reads its input twice. Repartitioning first avoids a second scan of the source table.
    sorted_df = (
        positions_df.dropna()
        .sample(sample_size / row_count, seed=0)
        .repartition("position")
        .sort("position")
    )
    downsampled_df = sorted_df.filter(
        monotonically_increasing_id() % max(sample_size // (10 * ranges), 1) == 0
    )
    samples = downsampled_df.toArrow()["position"].to_pylist()
    return (
        sorted({samples[i * len(samples) // ranges] for i in range(1, ranges)})
        if samples
        else []
    )


def bucket_index(
    value: Column, boundaries: Sequence[float], data_type: str = "double"
) -> Column:
    """Count the ascending boundaries less than or equal to ``value`` using binary search. Null maps to 0."""
    return (
        _binary_search(
            value.cast(data_type), literal_array(boundaries, data_type), len(boundaries)
        )
        if boundaries
        else lit(0)
    )


def _binary_search(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    steps = literal_array(
        [1 << power for power in reversed(range(num_boundaries.bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def range_partition_id(df: DataFrame, position: Column, ranges: int) -> Column:
    """Return each row's range ID. Ranges are roughly equal-sized and ordered by a numeric or struct ``position``."""
    positions_df = df.select(position.alias("position"))
    if not isinstance(data_type := positions_df.schema[0].dataType, StructType):
        return bucket_index(position, compute_range_boundaries(df, position, ranges))
    sample_df = positions_df.sample(
        min(STRUCTS_PER_RANGE * ranges / max(df.count(), 1), 1.0), seed=0
    )
    sorted_df = sample_df.agg(sort_array(collect_list("position")).alias("all"))
    quantiles_sql = f"transform(sequence(1L, {ranges}), part -> get(`all`, int(part * size(`all`) div {ranges})))"
    boundaries_json = sorted_df.select(
        to_json(array_compact(expr(quantiles_sql)))
    ).first()[0]
    return _binary_search(
        position,
        from_json(lit(boundaries_json), f"array<{data_type.simpleString()}>"),
        ranges,
    )


def order_by_ranges(
    df: DataFrame,
    *keys: Column | str,
    position: Column | None = None,
    ranges: int | None = None,
) -> "OrderedRows":
    """Define a global ascending order on ``keys``, at the cost of one pass over ``position``.

    ``position`` is a numeric or struct expression that is non-decreasing in that order, and defaults to the first key.
    Rows with the same position share a range, so it should have high cardinality to avoid skew.
    """
    sort_keys = [col(key) if isinstance(key, str) else key for key in keys]
    if position is None:
        position = sort_keys[0]
    range_id = range_partition_id(
        df,
        position,
        estimate_range_count(df) if ranges is None else min(ranges, MAX_RANGES),
    )
    key_columns = {f"_key_{i}": key for i, key in enumerate(sort_keys)}
    return OrderedRows(
        df.withColumns({_RANGE_COLUMN: range_id, **key_columns}), tuple(key_columns)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered by ``order_by_ranges``. Chained operations share one shuffle; ``rows`` returns the result."""

    ranged: DataFrame
    keys: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame without the internal range and sort key columns."""
        return self.ranged.drop(_RANGE_COLUMN, *self.keys)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedRows":
        """Apply a function that filters rows or adds or updates columns, preserving the ordering."""
        return replace(self, ranged=func(self.ranged))

    def select(self, *columns: str) -> "OrderedRows":
        """Select columns, preserving the ordering even if the sort keys are not selected."""
        return replace(
            self, ranged=self.ranged.select(*columns, _RANGE_COLUMN, *self.keys)
        )

    def numbered(self, output_col: str) -> "OrderedRows":
        """Add consecutive zero-based row numbers. The sort keys must be unique."""
        return self.with_total_before(output_col, lit(1))

    def with_total_before(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the running total of ``value``, excluding the current row. The first row gets 0."""
        totals_df = self.ranged.groupBy(_RANGE_COLUMN).agg(
            F.sum(value).alias(output_col)
        )
        offsets_df = totals_df.select(
            _RANGE_COLUMN,
            F.sum(output_col).over(_preceding_ranges_window()).alias("_earlier"),
        )
        partial_df = self.ranged.withColumn(
            output_col, F.sum(value).over(self._range_up_to(-1))
        )
        return self._completed(
            partial_df,
            broadcast(offsets_df),
            {output_col: zeroifnull("_earlier") + zeroifnull(output_col)},
        )

    def filled_forward(self, *columns: str) -> "OrderedRows":
        """Forward-fill nulls in the given columns. Leading nulls remain null."""
        return self._with_last(columns, up_to=0)

    def with_last_before(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the last non-null ``value`` before the current row."""
        return self.transform(lambda df: df.withColumn(output_col, value))._with_last(
            [output_col], up_to=-1
        )

    def _with_last(self, columns: Sequence[str], up_to: int) -> "OrderedRows":
        sort_key = struct(*self.keys)
        last_values_df = self.ranged.groupBy(_RANGE_COLUMN).agg(
            *(
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in columns
            )
        )
        carryover_exprs = [
            last(name, ignorenulls=True).over(_preceding_ranges_window()).alias(name)
            for name in columns
        ]
        # No broadcast hint, as these values can be arbitrarily large. The rows are already partitioned by range ID.
        carryover_df = last_values_df.select(
            _RANGE_COLUMN, struct(*carryover_exprs).alias("_earlier")
        )
        window = self._range_up_to(up_to)
        partial_df = self.ranged.withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in columns}
        )
        return self._completed(
            partial_df,
            carryover_df,
            {name: coalesce(name, f"_earlier.{name}") for name in columns},
        )

    def _completed(
        self, partial_df: DataFrame, carryover_df: DataFrame, columns: dict[str, Column]
    ) -> "OrderedRows":
        """Join each range's partial results to its carryover row, keeping carryover out of the window shuffle."""
        joined_df = partial_df.join(carryover_df, _RANGE_COLUMN, "left")
        return replace(self, ranged=joined_df.withColumns(columns).drop("_earlier"))

    def _range_up_to(self, offset: int) -> WindowSpec:
        return (
            Window.partitionBy(_RANGE_COLUMN)
            .orderBy(*self.keys)
            .rowsBetween(Window.unboundedPreceding, offset)
        )


def _preceding_ranges_window() -> WindowSpec:
    return Window.orderBy(_RANGE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
