import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from tallyroom.functions.dates import month_name, parse_date
from tallyroom.functions.labels import (
    bin_label,
    price_tier,
    sale_label,
    sale_label_of_fraction,
)
from tallyroom.functions.money import (
    exact_sum,
    apply_percent_discount,
    money_sum,
    sum_totals,
    round_total_to_cents,
)
from tallyroom.functions.text import decode_windows_1252, name_key
from tests.support import make_dataframe


@pytest.fixture
def check(spark):
    def assert_outputs(function, data_type: str, expected: dict) -> None:
        df = make_dataframe(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert (
            dict(
                zip(
                    expected,
                    (row[0] for row in df.select(function(col("value"))).collect()),
                )
            )
            == expected
        )

    return assert_outputs


def test_sale_label_bins_are_right_inclusive(check):
    expected = {
        -1.0: None,
        -0.5: "No Sale",
        0.0: "No Sale",
        0.01: "Limited Offer",
        20.0: "Limited Offer",
        20.01: "Special Offer",
        50.0: "Special Offer",
        50.01: "Mega Sale",
        100.0: "Mega Sale",
        101.0: None,
        float("nan"): None,
        None: None,
    }
    check(sale_label, "double", expected)
    check(
        sale_label_of_fraction,
        "double",
        {-0.01: None, 0.2: "Limited Offer", 1.0: "Mega Sale", 20.0: None},
    )


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 1, 1)])
def test_bin_label_rejects_invalid_edges(edges):
    with pytest.raises(ValueError):
        bin_label(col("value"), edges, ["low", "high"])


def test_mid_range_price_tier_includes_both_bounds(check):
    tiers = {
        "999.99": "Budget",
        "1000": "Mid-Range",
        "3000": "Mid-Range",
        "3000.01": "Premium",
    }
    check(
        price_tier,
        "decimal(10,2)",
        {None: "Premium", **{Decimal(price): tier for price, tier in tiers.items()}},
    )


def test_parse_date_allows_optional_padding_and_returns_null_if_invalid(check):
    invalid_dates = [
        "2/30/2001",
        "2/29/1900",
        "0/1/2001",
        "2001-03-07",
        "3/7/01",
        "003/7/2001",
        "3/7/2001\n",
        "",
        None,
    ]
    valid_dates = {
        "3/7/2001": date(2001, 3, 7),
        "03/07/2001": date(2001, 3, 7),
        "10/10/1582": date(1582, 10, 10),
    }
    check(parse_date, "string", {**dict.fromkeys(invalid_dates), **valid_dates})


def test_month_name_returns_full_name(check):
    check(month_name, "int", {1: "January", 9: "September", None: None})


def test_every_windows_1252_byte_decodes(check):
    assigned = bytes(byte for byte in range(256) if byte not in b"\x81\x8d\x8f\x90\x9d")
    check(
        decode_windows_1252,
        "binary",
        {assigned: assigned.decode("cp1252"), b"\x81\xe9": "\x81é", b"\xc3\xa9": "Ã©"},
    )


def test_name_keys_ignore_case_accents_and_spacing(check):
    check(
        name_key,
        "string",
        {
            " Zoë  O'NÉIL ": "zoeoneil",
            "Zoë ONeil": "zoeoneil",
            "李 明": "李明",
            " - ": None,
        },
    )


def test_money_sums_do_not_depend_on_partitioning(spark):
    amounts = make_dataframe(
        spark, "amount double", [(1e15,), (0.1,), (-1e15,), (0.905,), (None,)] * 3
    )
    for num_partitions in (1, 7):
        totals = amounts.repartition(num_partitions).agg(
            exact_sum("amount")["exact"], money_sum("amount")
        )
        assert tuple(totals.first()) == (Decimal("3.015"), 3.02)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([4e98, 1.0], 4e98),
        ([4e98, 1.005, -4e98], 1.01),
        ([-1e308], -1e308),
        ([None], None),
    ],
)
def test_money_sum_includes_amounts_that_overflow_decimal(spark, amounts, total):
    assert (
        make_dataframe(spark, "amount double", zip(amounts))
        .agg(money_sum("amount"))
        .first()[0]
        == total
    )


@pytest.mark.parametrize("largest", [1e40, 1.7e308])
def test_large_amounts_cancel_exactly_regardless_of_row_order(spark, largest):
    orderings = enumerate(permutations([largest, 1e21, -largest, 3e22]))
    amounts = make_dataframe(
        spark,
        "turn int, amount double",
        [(i, amount) for i, ordering in orderings for amount in ordering],
    )
    totals = amounts.groupBy("turn").agg(exact_sum("amount", amounts).alias("total"))
    assert {
        row[0] for row in totals.select(round_total_to_cents(totals.total)).collect()
    } == {1e21 + 3e22}
    assert totals.filter("turn < 2").agg(
        round_total_to_cents(sum_totals("total"))
    ).first()[0] == 2 * (1e21 + 3e22)


def test_exact_sum_matches_python_decimal_rounding(spark):
    rng = random.Random(5)
    amounts = {
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(13), rng.randrange(2, 8))
        for _ in range(20_000)
    }
    grouped = make_dataframe(
        spark, "amount double", [(amount,) for amount in amounts]
    ).groupBy("amount")
    for amount, total in grouped.agg(exact_sum("amount")["exact"]).collect():
        assert total == Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_apply_percent_discount_is_exact(check):
    expected = {
        Decimal("33.33"): Decimal("0.006667"),
        Decimal(100): 0,
        None: Decimal("0.01"),
    }
    check(
        lambda percent: apply_percent_discount(lit(Decimal("0.01")), percent),
        "decimal(5,2)",
        expected,
    )
