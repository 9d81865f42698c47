from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tallyroom.operators.medians import exact_medians
from tallyroom.operators.sketches import (
    group_by_partial,
    estimate_frequent_values,
    build_quantile_sketches,
    sketch_quantiles,
    value_count,
)
from tests.support import configured, get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture(params=[1, 4], ids=["one_part", "four_parts"])
def parts(request, spark) -> Iterator[int]:
    """Yield the number of partial aggregation groups. A 120-byte split size makes a small table count as 4,000 splits."""
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "120"} if request.param > 1 else {}
    ):
        yield request.param


@pytest.fixture
def numbers(spark, parts, as_if_large) -> DataFrame:
    return spark.range(ROW_COUNT, numPartitions=20)


def test_group_by_partial_preserves_scan_parallelism_and_balances_groups(
    numbers, parts
):
    sizes = group_by_partial(numbers).count()
    assert "Coalesce" not in get_physical_plan(sizes)
    assert [row["count"] for row in sizes.collect()] == [ROW_COUNT // parts] * parts


def test_sketch_quantiles_are_within_error_bound_and_counts_are_exact(numbers):
    columns = {"all": col("id"), "none": when(col("id") < 5, float("nan"))}
    sketches = build_quantile_sketches(numbers, columns, accuracy=1000)
    actual = sketches.select(
        *map(value_count, columns),
        *(sketch_quantiles(name, [0.1, 0.9]) for name in columns),
    ).first()
    assert tuple(actual) == (
        ROW_COUNT,
        0,
        pytest.approx([0.1 * ROW_COUNT, 0.9 * ROW_COUNT], abs=ROW_COUNT / 1000),
        None,
    )


def test_median_is_exact(numbers):
    assert exact_medians(numbers.select(col("id").cast("double"))) == {
        "id": (ROW_COUNT - 1) / 2
    }


def test_detects_frequent_value_concentrated_in_few_partitions(numbers):
    frequencies = estimate_frequent_values(
        numbers, greatest("id", lit(ROW_COUNT // 3)), limit=200
    )
    assert frequencies.pop(ROW_COUNT // 3) == pytest.approx(1 / 3, abs=0.005)
    assert all(frequency < 0.005 for frequency in frequencies.values())


def test_empty_input_has_no_quantiles_or_frequent_values(numbers):
    empty_df = numbers.filter("id < 0")
    assert estimate_frequent_values(empty_df, col("id"), limit=200) == {}
    assert exact_medians(empty_df.select(col("id").cast("double"))) == {"id": None}
