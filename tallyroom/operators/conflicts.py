"""Resolve conflicts between statements that claim the same unique values, in statement order.

Statements are atomic: each acquires all of its values or none, and a rejected statement does not block later
ones. The first statement may cause the second to be rejected, which lets the third be accepted, and so on along
a dependency chain of any length.

Statements are partitioned into consecutive ranges that each fit in one task. A pass processes the ranges in
parallel, each in statement order, and resolves every statement that does not depend on an unresolved one in an
earlier range. A chain therefore costs one pass per range it crosses, not one per dependency. When a pass makes
little progress, only long chains remain. The earlier half is then fully resolved before the later half, so that
a claim is rewritten once per split rather than once per preceding range.
"""

import math
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit, pmod, when

from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.operators.ordering import (
    MAX_RANGES,
    compute_range_boundaries,
    bucket_index,
)
from tallyroom.sources.scratch import materialize

STATEMENT_ID_COLUMN = "statement_id"
CLAIM_COLUMN = "claim"

CLAIMS_PER_TASK = 200_000

# Minimum fraction of the claims that a pass must resolve to justify another pass.
MIN_PROGRESS_FRACTION = 0.2


def find_rejected_claims(
    claims: DataFrame, at_most: int, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return each rejected statement with one conflicting value held by an earlier accepted statement.

    ``claims`` has one row for each distinct pair of ``statement_id`` and non-null ``claim``, and no more
    than ``at_most`` rows. The result has the same two columns.
    """
    if at_most <= claims_per_task:
        return _resolve_single_range(claims)
    return _resolve_conflicts(materialize(claims), claims_per_task)


def _resolve_conflicts(claims: DataFrame, claims_per_task: int) -> DataFrame:
    rejections, previous_count = [], math.inf
    while (pending_count := claims.count()) > claims_per_task:
        ranges = math.ceil(2 * pending_count / claims_per_task)
        if (
            ranges > MAX_RANGES
            or pending_count > (1 - MIN_PROGRESS_FRACTION) * previous_count
        ) and (halves := _split_at_median(claims)):
            return union_all(
                [*rejections, _resolve_sequentially(*halves, claims_per_task)]
            )
        winners = materialize(_winners_of_pass(claims, ranges))
        rejections.append(
            _find_conflicts_with_winners(
                claims, lookup_join(claims, winners, STATEMENT_ID_COLUMN, "semi")
            )
        )
        claims = materialize(
            lookup_join(
                claims,
                winners.union(rejections[-1].select(STATEMENT_ID_COLUMN)),
                STATEMENT_ID_COLUMN,
                "anti",
            )
        )
        previous_count = pending_count
    return union_all([*rejections, _resolve_single_range(claims)])


def _split_at_median(claims: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Split the claims at the median statement id, or return ``None`` if the later half would be empty."""
    is_earlier = (
        col(STATEMENT_ID_COLUMN).cast("double")
        <= compute_range_boundaries(claims, col(STATEMENT_ID_COLUMN), 2)[0]
    )
    return (
        None
        if claims.filter(~is_earlier).isEmpty()
        else (claims.filter(is_earlier), claims.filter(~is_earlier))
    )


def _resolve_sequentially(
    earlier: DataFrame, later: DataFrame, claims_per_task: int
) -> DataFrame:
    earlier = materialize(earlier)
    earlier_rejected = materialize(_resolve_conflicts(earlier, claims_per_task))
    later_rejected = _find_conflicts_with_winners(
        later, lookup_join(earlier, earlier_rejected, STATEMENT_ID_COLUMN, "anti")
    )
    return union_all(
        [
            earlier_rejected,
            later_rejected,
            _resolve_conflicts(
                materialize(
                    lookup_join(later, later_rejected, STATEMENT_ID_COLUMN, "anti")
                ),
                claims_per_task,
            ),
        ]
    )


def _find_conflicts_with_winners(
    claims: DataFrame, accepted_claims: DataFrame
) -> DataFrame:
    """Return each statement that conflicts with an earlier one in ``accepted_claims``, with one conflicting value."""
    holders = accepted_claims.select(
        CLAIM_COLUMN, col(STATEMENT_ID_COLUMN).alias("holder")
    )
    conflicts = lookup_join(claims, holders, CLAIM_COLUMN).filter(
        col("holder") < col(STATEMENT_ID_COLUMN)
    )
    return materialize(
        conflicts.groupBy(STATEMENT_ID_COLUMN).agg(
            F.min(CLAIM_COLUMN).alias(CLAIM_COLUMN)
        )
    )


def _resolve_single_range(claims: DataFrame) -> DataFrame:
    single_partition = claims.withColumns({"part": lit("whole"), "waits": lit(False)})
    return _resolve_within_partitions(single_partition).filter(isnotnull(CLAIM_COLUMN))


def _winners_of_pass(claims: DataFrame, ranges: int) -> DataFrame:
    """Return the statements that can be accepted regardless of how the others are resolved.

    A statement too large for one range is always a split point, so each split point gets its own range and
    is hashed across multiple partitions. It is accepted only if it is accepted in all of them.
    """
    statement_id = col(STATEMENT_ID_COLUMN)
    ranges = min(ranges, MAX_RANGES)
    split_points = [
        int(point)
        for point in compute_range_boundaries(claims, statement_id, ranges)
        if point < 2**63 - 1
    ]
    boundaries = [boundary for point in split_points for boundary in (point, point + 1)]

    bucketed = claims.withColumn(
        "range", bucket_index(statement_id, boundaries, "bigint")
    )
    first_ranges = bucketed.groupBy(CLAIM_COLUMN).agg(
        F.min("range").alias("first_range")
    )
    is_split_point = col("range").bitwiseAND(1) == 1
    salt = when(is_split_point, pmod(F.hash(CLAIM_COLUMN), lit(ranges)))
    partitioned = lookup_join(bucketed, first_ranges, CLAIM_COLUMN).withColumns(
        {
            "part": concat_ws("/", "range", salt),
            "waits": col("first_range") < col("range"),
        }
    )
    outcomes = (
        _resolve_within_partitions(partitioned)
        .groupBy(STATEMENT_ID_COLUMN)
        .agg(count(CLAIM_COLUMN).alias("obstacles"))
    )
    return outcomes.filter(col("obstacles") == 0).select(STATEMENT_ID_COLUMN)


def _resolve_within_partitions(claims: DataFrame) -> DataFrame:
    """Return one conflicting or unresolved claim per statement and partition, or null if all were acquired."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def resolve_partition(partition: pa.Table) -> pa.Table:
        ordered = partition.sort_by(
            [(STATEMENT_ID_COLUMN, "ascending"), (CLAIM_COLUMN, "ascending")]
        )
        rows = zip(
            *(
                ordered[name].to_pylist()
                for name in (STATEMENT_ID_COLUMN, CLAIM_COLUMN, "waits")
            )
        )
        acquired, pending, blockers = set(), set(), {}
        for statement_id, statement_rows in groupby(rows, itemgetter(0)):
            requested = {claim: waits for _, claim, waits in statement_rows}
            blocker = next((claim for claim in requested if claim in acquired), None)
            if blocker is None:
                blocker = next(
                    (
                        claim
                        for claim, waits in requested.items()
                        if waits or claim in pending
                    ),
                    None,
                )
                (acquired if blocker is None else pending).update(requested)
            blockers[statement_id] = blocker
        return pa.table(
            [list(blockers), list(blockers.values())],
            schema=partition.select([STATEMENT_ID_COLUMN, CLAIM_COLUMN]).schema,
        )

    schema = f"{STATEMENT_ID_COLUMN} bigint, {CLAIM_COLUMN} {dict(claims.dtypes)[CLAIM_COLUMN]}"
    return (
        claims.select("part", STATEMENT_ID_COLUMN, CLAIM_COLUMN, "waits")
        .groupBy("part")
        .applyInArrow(resolve_partition, schema)
    )
