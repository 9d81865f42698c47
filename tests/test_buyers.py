"""Tests for buyer entity resolution. All names are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyroom.functions.money import exact_sum
from tallyroom.plans.sales.customers import resolve_buyers, top_buyers
from tallyroom.plans.sales.queries import resolve_customer_identities
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.tables import read_table
from tests.support import make_dataframe, collect_tuples


def run_buyer_resolution(spark, lines: list[tuple]):
    schema = "order_id string, customer_id string, customer_name string, segment string, postal_code int"
    return resolve_buyers(
        make_dataframe(spark, schema, lines).withColumn("profit", lit(1.0))
    )


def collect_profile_matches(spark, accounts: list[tuple]) -> set[tuple]:
    resolved = run_buyer_resolution(spark, [(None, *account) for account in accounts])
    return set(
        collect_tuples(
            resolved.filter("matched_by = 'profile'").select("buyer_id", "customer_id")
        )
    )


@pytest.fixture(scope="module")
def resolved(spark):
    background_lines = [
        (f"C{n}", f"Z{n}", f"Person {n}", "Home", 1) for n in range(300)
    ]
    lines = [
        ("O1", "K1", "Zoë Lark", "Trade", 77),
        ("O2", "K1", "Zoë Lark", "Trade", 77),
        ("O3", "K1", "Zoe Larke", "Trade", 5),
        ("O4", "K2", "ZOE  LARK ", "Trade", 77),
        ("O5", "K3", "Zoë Lark", "Trade", 78),
        ("O6", "K4", "Sam Reed", "Home", 1),
        ("O7", "K5", "Sam Reed", "Home", 1),
        ("O7", None, "sam reed", None, None),
        ("O8", None, "SAM REED", None, None),
        ("O9", None, "person 7", None, None),
        (None, "K6", None, None, None),
        (None, None, None, None, None),
    ]
    return run_buyer_resolution(spark, background_lines + lines)


@pytest.fixture(scope="module")
def buyer_of(resolved) -> dict:
    return {
        (row.customer_id, row.customer_name): (row.buyer_id, row.matched_by)
        for row in resolved.collect()
    }


def test_name_variants_with_same_id_resolve_to_one_buyer(buyer_of):
    assert buyer_of["K1", "Zoë Lark"] == buyer_of["K1", "Zoe Larke"] == ("K1", "id")
    assert buyer_of["K6", None] == ("K6", "id")


def test_merges_duplicate_account_at_rare_address(buyer_of):
    assert buyer_of["K2", "ZOE  LARK "] == ("K1", "profile")


@pytest.mark.parametrize("unrelated", [10, 100, 10_000])
def test_unrelated_accounts_do_not_affect_merge(spark, unrelated):
    unrelated_accounts = [
        (f"Z{n}", f"Person {n}", "Home", n % 7) for n in range(unrelated)
    ]
    assert collect_profile_matches(
        spark,
        [
            *unrelated_accounts,
            ("K1", "Zoë Lark", "Home", 77),
            ("K2", "Zoë Lark", "Home", 77),
        ],
    ) == {("K1", "K2")}


def test_duplicate_account_precision_and_recall_with_shared_names(spark):
    rng = random.Random(6)
    accounts = [
        (f"A{n}", f"Name {rng.randrange(1500)}", "Home", int(3000 * rng.random() ** 2))
        for n in range(5000)
    ]
    duplicates = [
        (f"B{original_id}", name.upper(), *profile)
        for original_id, name, *profile in accounts[:300]
    ]
    actual = collect_profile_matches(spark, accounts + duplicates)
    expected = {(duplicate_id[1:], duplicate_id) for duplicate_id, *_ in duplicates}
    assert len(actual & expected) >= 0.95 * len(actual)
    assert len(actual & expected) >= 0.85 * len(expected)


def test_same_name_in_different_or_common_postal_code_is_not_merged(buyer_of):
    assert buyer_of["K3", "Zoë Lark"] == ("K3", "id")
    assert buyer_of["K5", "Sam Reed"] == ("K5", "id")


def test_null_customer_id_resolves_by_order_or_unambiguous_name(buyer_of):
    assert buyer_of[None, "sam reed"] == ("K5", "order")
    assert buyer_of[None, "person 7"] == ("Z7", "name")
    assert buyer_of[None, "SAM REED"] == buyer_of[None, None] == (None, "unresolved")


def test_top_buyers_counts_each_buyer_once(resolved):
    assert collect_tuples(top_buyers(resolved, 2)) == [
        ("K1", "Zoë Lark", 2, 3, 4.0, 1),
        ("K5", "Sam Reed", 1, 2, 2.0, 2),
    ]


def test_resolution_preserves_totals_and_maps_each_id_to_one_buyer(spark, data_dir):
    rows = resolve_customer_identities(spark, data_dir).collect()
    count, profit = (
        read_table(spark, data_dir, ORDER_LINES)
        .agg(F.count("*"), exact_sum("profit")["exact"])
        .first()
    )
    assert sum(row.line_count for row in rows) == count
    assert sum(Decimal(repr(row.profit or 0)) for row in rows) == (profit or 0)
    assignments = {
        (row.customer_id, row.buyer_id) for row in rows if row.customer_id is not None
    }
    assert len(assignments) == len(dict(assignments))
