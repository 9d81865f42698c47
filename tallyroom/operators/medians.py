"""Column medians for tables of any size.

Spark's exact ``median`` collects every distinct value in one task. The exact method here uses two-pivot
selection (Floyd and Rivest, 1975): a quantile sketch estimates pivots just below and above the target rank,
and an exact count either confirms one of them or narrows the search to a few thousandths of the values. No
rows are shuffled, and a column with many ties, such as a rating, is resolved by the first count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, struct, when

from tallyroom.operators.cleaning import fill_constants, nan_to_null
from tallyroom.operators.sketches import (
    build_quantile_sketches,
    sketch_quantiles,
    value_count,
)

# The sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 1000


def fill_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Cast the columns to double and fill missing values with the median. An all-null column stays null."""
    numbers = df.withColumns({name: col(name).cast("double") for name in columns})
    compute_medians = exact_medians if exact else approximate_medians
    return fill_constants(numbers, compute_medians(numbers.select(*columns)))


def approximate_medians(
    numbers: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> dict[str, float | None]:
    """Return a value from each double column whose relative rank is within ``1 / accuracy`` of the median."""
    medians = (sketch_quantiles(name, [0.5])[0].alias(name) for name in numbers.columns)
    return _build_column_sketches(numbers, accuracy).select(*medians).first().asDict()


def exact_medians(
    numbers: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> dict[str, float | None]:
    """Return the exact median of each double column, averaging the two middle values for an even count."""
    numbers = nan_to_null(numbers)
    initial_stats = (
        _build_column_sketches(numbers, accuracy)
        .select(
            *(
                struct(value_count(name), _select_pivots(name, 0.5, accuracy))
                for name in numbers.columns
            )
        )
        .first()
    )
    searches = [
        _RankSearch(name, rank, pivots, candidates=count)
        for name, (count, pivots) in zip(numbers.columns, initial_stats)
        if count
        for rank in sorted({(count + 1) // 2, count // 2 + 1})
    ]

    pending = searches
    while pending:
        for search, counts in zip(
            pending, numbers.agg(*(s.count_pivots() for s in pending)).first()
        ):
            search.narrow(counts)
        pending = [search for search in pending if search.value is None]
        if pending:
            by_name = {f"search_{i}": search for i, search in enumerate(pending)}
            sketches = build_quantile_sketches(
                numbers, {name: s.remaining() for name, s in by_name.items()}, accuracy
            )
            next_pivots = sketches.select(
                *(
                    _select_pivots(name, s.share(), accuracy)
                    for name, s in by_name.items()
                )
            ).first()
            for search, pivots in zip(pending, next_pivots):
                search.pivots = pivots

    middle_values = {
        name: [s.value for s in searches if s.column == name]
        for name in numbers.columns
    }
    return {
        name: sum(v / len(values) for v in values) if values else None
        for name, values in middle_values.items()
    }


def _build_column_sketches(numbers: DataFrame, accuracy: int) -> DataFrame:
    return build_quantile_sketches(
        numbers, {name: col(name) for name in numbers.columns}, accuracy
    )


def _select_pivots(sketch_col: str, quantile: float, accuracy: int) -> Column:
    """Select two values from the sketch that are estimated to lie just below and just above ``quantile``."""
    margin = 2 / accuracy
    return sketch_quantiles(
        sketch_col, [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    )


@dataclass
class _RankSearch:
    """Search state for a column's ``rank``-th smallest value, with exclusive bounds ``low`` and ``high``."""

    column: str
    rank: int
    pivots: list[float]
    candidates: int
    passed: int = 0
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def count_pivots(self) -> Column:
        """For each pivot, count the values less than it and the values less than or equal to it."""
        value = col(self.column)
        return array(
            *(
                array(count_if(value < pivot), count_if(value <= pivot))
                for pivot in self.pivots
            )
        )

    def narrow(self, counts: list[list[int]]) -> None:
        """Set ``value`` if a pivot has the target rank; otherwise tighten the bounds to the pivots."""
        upper_rank = self.passed + self.candidates
        for pivot, (count_lt, count_le) in zip(self.pivots, counts):
            if self.rank > count_le:
                self.low, self.passed = pivot, count_le
            elif self.rank > count_lt:
                self.value = pivot
                return
            else:
                self.high, upper_rank = pivot, count_lt
                break
        self.candidates = upper_rank - self.passed

    def remaining(self) -> Column:
        """Return the column's value if it is within the current bounds, otherwise null."""
        value = col(self.column)
        above_low = lit(True) if self.low is None else value > self.low
        below_high = lit(True) if self.high is None else value < self.high
        return when(above_low & below_high, value)

    def share(self) -> float:
        """Return the target rank as a quantile of the remaining candidates, from 0 to 1."""
        return (self.rank - self.passed - 0.5) / self.candidates
