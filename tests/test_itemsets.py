import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tallyroom.operators.itemsets import find_frequent_itemsets
from tests.support import make_dataframe


def mine_itemsets(
    spark, baskets: list[list[int]], min_count: int, min_support: Fraction
) -> dict[tuple, int]:
    df = make_dataframe(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    itemsets = find_frequent_itemsets(
        df, "basket", "item", min_count, min_support, 4
    ).collect()
    assert len(itemsets) == len({tuple(items) for items, _ in itemsets})
    return {tuple(items): count for items, count in itemsets}


def count_itemsets_brute_force(baskets: list[list[int]]) -> Counter:
    deduplicated = [sorted(set(basket)) for basket in baskets]
    return Counter(
        items
        for basket in deduplicated
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )


def test_itemset_counts_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [
        rng.choices(range(12), range(1, 13), k=rng.randint(1, 8)) for _ in range(301)
    ]
    expected = {
        items: count
        for items, count in count_itemsets_brute_force(baskets).items()
        if count >= 7
    }
    assert {len(items) for items in expected} == {2, 3, 4}
    assert mine_itemsets(spark, baskets, 5, Fraction(2, 100)) == expected


def test_large_baskets_are_counted_without_enumerating_subsets(spark):
    """Enumerating the 4-itemsets of a single 3,000-item basket would take about 3 trillion steps."""
    small_baskets = (
        [[item] for item in range(3000)] * 4 + [[1, 2, 3, 4]] * 4 + [[5, 6]] * 3
    )
    expected = {
        items: count + 2
        for items, count in count_itemsets_brute_force(small_baskets).items()
        if count == 4
    }
    assert (
        mine_itemsets(spark, [*small_baskets, *[list(range(3000))] * 2], 6, Fraction(0))
        == expected
    )


def test_infrequent_itemsets_are_pruned_despite_unrelated_large_baskets(spark):
    """The three identical baskets contain 175 million 4-itemsets, all below the minimum support."""
    baskets = (
        [list(range(256))] * 3
        + [[item] for item in range(256)] * 2
        + [list(range(1000, 1600))] * 2
    )
    assert mine_itemsets(spark, baskets, 5, Fraction(0)) == {}


def test_itemset_counts_match_brute_force_with_many_large_baskets(spark, as_if_large):
    rng = random.Random(5)
    baskets = [rng.sample(range(12), rng.randint(2, 8)) for _ in range(250)]
    baskets += [rng.sample(range(45), 34) for _ in range(10)]
    expected = {
        items: count
        for items, count in count_itemsets_brute_force(baskets).items()
        if count >= 20
    }
    assert {len(items) for items in expected} == {2, 3, 4}
    assert mine_itemsets(spark, baskets, 20, Fraction(0)) == expected
