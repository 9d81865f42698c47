import random
import re
import statistics

import pytest

from tallyroom.operators.cleaning import (
    deduplicate_keep_first,
    drop_columns,
    fill_constants,
    deduplicate_and_sort,
)
from tallyroom.operators.medians import exact_medians, fill_medians
from tallyroom.operators.profiling import (
    column_types,
    count_duplicate_keys,
    head,
    count_missing_values,
    profile_columns,
    tail,
)
from tallyroom.operators.spelling import Collation
from tallyroom.plans.listings.cleaning import clean
from tallyroom.plans.sales import reports
from tallyroom.schemas import LISTINGS, ORDER_LINES
from tests.awkward import NAN
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_tuples,
)


def test_null_and_nan_are_both_treated_as_missing(spark):
    df = make_dataframe(
        spark, "n int, value double", [(0, NAN), (1, 0.0), (2, None), (3, -0.0)]
    )
    assert_same_rows(deduplicate_keep_first(df, "n"), [(0, None, 2), (1, 0.0, 2)])
    assert_same_rows(count_missing_values(df), [("n", 0), ("value", 2)])
    assert_same_rows(
        fill_constants(df, {"value": 7}).select("value"),
        [(7.0,), (7.0,), (0.0,), (0.0,)],
    )


def test_fractional_median_is_not_truncated_in_integer_column(spark):
    df = make_dataframe(
        spark, "count int, empty double", [(1, None), (2, NAN), (None, None)]
    )
    assert_same_rows(
        fill_medians(df, ["count", "empty"]), [(1.0, None), (2.0, None), (1.5, None)]
    )


@pytest.mark.parametrize(
    ("size", "accuracy"),
    [(1, 10_000), (2, 10_000), (3001, 10_000), (3000, 30), (501, 8)],
)
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, size, accuracy):
    rng = random.Random(size)
    columns = {
        "spread": [rng.lognormvariate(0, 9) for _ in range(size)],
        "tied": [float(rng.randrange(3)) for _ in range(size)],
        "halves": [float(n % 2) for n in range(size)],
    }
    df = make_dataframe(
        spark,
        "spread double, tied double, halves double",
        [*zip(*columns.values()), (NAN, None, NAN)],
    )
    expected = {name: statistics.median(values) for name, values in columns.items()}
    assert exact_medians(df.repartition(4), accuracy) == expected


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(KeyError, match="di"):
        drop_columns(spark.range(1), "di")


def test_head_and_tail_return_rows_in_ascending_order(spark):
    df = spark.range(100).repartition(7)
    assert collect_tuples(head(df, "id", 3)) == [(0,), (1,), (2,)]
    assert collect_tuples(tail(df, "id", 3)) == [(97,), (98,), (99,)]
    assert collect_tuples(column_types(df)) == [(1, "id", "bigint")]


def test_reports_can_ignore_case_and_accents(spark):
    lines = [
        ("Café", "first class", 1.0),
        ("CAFE", "First Class", 2.0),
        ("cafe ", "First Class ", 2.5),
    ]
    df = make_dataframe(
        spark,
        ORDER_LINES.schema,
        [dict(zip(["product_name", "ship_mode", "sales"], line)) for line in lines],
    )
    assert [
        row.revenue
        for row in reports.top_products(df, spelling=Collation.ANY).collect()
    ] == [3.0, 2.5]
    assert reports.filter_by_ship_mode(df, spelling=Collation.ANY).count() == 2


def test_null_keys_count_as_duplicates(spark):
    assert collect_tuples(
        count_duplicate_keys(
            make_dataframe(spark, "key int", [(1,), (1,), (2,), (None,)]), "key"
        )
    ) == [(4, 2, 2)]


def test_fills_missing_values_before_deduplicating(spark):
    rows = [
        {"row_no": 1, "title": "merged", "discount": None, "variations": "S"},
        {"row_no": 2, "title": "merged", "discount": 0.0},
        {"row_no": 3, "title": "separated"},
        {"row_no": 4, "title": "other", "discount": 60.0, "variations": "L"},
        {"row_no": 5, "title": "separated"},
    ]
    cleaned = clean(make_dataframe(spark, LISTINGS.schema, rows))
    expected = [
        (1, "S", "No Sale"),
        (3, "S", "No Sale"),
        (4, "L", "Mega Sale"),
        (5, "L", "No Sale"),
    ]
    assert_same_rows(cleaned.select("row_no", "variations", "sale"), expected)
    assert_same_rows(clean(cleaned.drop("sale")), cleaned)


def test_profile_distinguishes_bigints_beyond_double_precision(spark):
    df = make_dataframe(
        spark, "n bigint, x double", [(2**53, 0.0), (2**53 + 1, -0.0), (None, None)]
    )
    stats = profile_columns(df, ["n", "x"]).select(
        "column_name", "distinct_count", "missing_count", "max_length"
    )
    assert sorted(stats.collect()) == [("n", 2, 1, None), ("x", 1, 1, None)]


def test_deduplicate_and_sort_shuffles_once(spark, as_if_large):
    values = [
        ("a", 0.0),
        ("a", -0.0),
        (None, float("nan")),
        (None, None),
        ("", None),
        ("a", 0.0),
    ]
    df = make_dataframe(
        spark,
        "seq bigint, review string, x double",
        [(seq, *value) for seq, value in enumerate(values)],
    )
    deduplicated = deduplicate_and_sort(df, "seq").orderBy("seq")
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(deduplicated))) == 1
    assert deduplicated.collect() == [(0, "a", 0.0), (2, None, None), (4, "", None)]
