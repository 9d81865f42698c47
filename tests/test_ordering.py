import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyroom.operators.ordering import (
    compute_range_boundaries,
    order_by_ranges,
    bucket_index,
)
from tallyroom.operators.ranking import (
    rank_in_single_partition,
    rank_distributed,
    rank_with_ties,
    top_k,
)
from tallyroom.sources.csv_files import order_by_file_and_line
from tests.support import assert_same_rows, make_dataframe, collect_tuples


@pytest.mark.parametrize("ranges", [1, 2, 7, 500])
def test_chained_range_operations_match_sequential_scan(spark, ranges):
    rng = random.Random(ranges)
    keys = sorted(
        {
            rng.choice([rng.randrange(200), rng.randrange(-(2**63), 2**63), 2**60 + n])
            for n in range(300)
        }
    )
    rows = [
        (
            key,
            rng.choice([None, None, "", f"v{key}"]) if 5 < n < 60 or n > 250 else None,
            n % 3,
        )
        for n, key in enumerate(keys)
    ]
    filled = itertools.accumulate(
        (value for _, value, _ in rows),
        lambda last, value: last if value is None else value,
    )
    running_totals = itertools.accumulate((weight for _, _, weight in rows), initial=0)
    expected = list(zip(keys, filled, range(len(keys)), running_totals))

    df = make_dataframe(
        spark, "key bigint, value string, weight int", rng.sample(rows, len(rows))
    ).repartition(5)
    ordered = (
        order_by_ranges(df, "key", ranges=ranges)
        .filled_forward("value")
        .numbered("number")
    )
    assert_same_rows(
        ordered.with_total_before("total", col("weight")).rows.drop("weight"), expected
    )


@pytest.mark.parametrize("ranges", [20, 1200])
def test_ranges_are_balanced_with_skewed_keys(spark, ranges):
    key = when(col("id") < 400_000, col("id")).otherwise(col("id") * 10**13)
    df = spark.range(600_000).select(key.alias("key"))
    sizes = df.groupBy(
        bucket_index(col("key"), compute_range_boundaries(df, col("key"), ranges))
    ).count()
    assert sizes.agg(F.max("count")).first()[0] <= 1.5 * 600_000 / ranges


def test_ranking_breaks_ties_by_ascending_label_and_sorts_null_measures_last(spark):
    totals = {"b": 1.0, "z": None, "a": 1.0, None: 1.0, "B": 2.0, "c": -1.0}
    df = make_dataframe(spark, "label string, total double", totals.items())
    expected = [
        ("B", 2.0, 1),
        (None, 1.0, 2),
        ("a", 1.0, 3),
        ("b", 1.0, 4),
        ("c", -1.0, 5),
        ("z", None, 6),
    ]
    assert collect_tuples(rank_in_single_partition(df, "total", "label")) == expected
    assert collect_tuples(top_k(df, "total", "label", 3)) == expected[:3]
    assert_same_rows(rank_distributed(df, "total", "label"), expected)


def test_rank_with_ties_assigns_same_rank_when_most_rows_tie(spark, as_if_large):
    rows = [(key, max(0, key // 2 - 200)) for key in range(500)]
    expected = [
        (key, total, 1 + sum(other > total for _, other in rows)) for key, total in rows
    ]
    assert_same_rows(
        rank_with_ties(make_dataframe(spark, "key int, total int", rows), "total"),
        expected,
    )


def test_single_file_with_large_id_is_distributed_across_ranges(spark):
    records = spark.range(5000).selectExpr(f"{2**62} AS file_id", "id AS line_no")
    ordered = order_by_file_and_line(records).numbered("seq")
    assert (
        max(row["count"] for row in ordered.ranged.groupBy("_range").count().collect())
        < 500
    )
    assert ordered.rows.filter("seq != line_no").isEmpty()
