"""Exact frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit the itemset size, so a few large, similar baskets make it enumerate every subset
of their common items. Here itemsets are extended one item at a time, least frequent item first, and only with
items that were frequent together with the current prefix.

The widest baskets are excluded from candidate generation. If ``n`` baskets are excluded, a frequent itemset
still occurs in at least ``support - n`` of the others, so those generate every candidate and the wide baskets
are only joined in to count support. This is done at every size, so only frequent itemsets are extended.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
)

from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.sources.scratch import materialize

# Baskets with more distinct items than this are excluded from candidate generation, as far as the support allows.
NARROW_BASKET_WIDTH = 32


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    min_fraction: Fraction,
    max_size: int,
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` in at least ``min_count`` baskets and ``min_fraction`` of all baskets.

    Returns ``items`` as an ascending array and the ``count`` of baskets that contain the itemset.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    widths = basket_items.groupBy("basket").agg(
        F.pow(2, ceil(log2(F.count("*")))).cast("bigint").alias("width")
    )
    baskets_by_width = dict(widths.groupBy("width").count().collect())
    support = max(
        min_count, math.ceil(min_fraction * sum(baskets_by_width.values())), 1
    )
    width_limit, num_wide_baskets = _choose_basket_width_limit(
        baskets_by_width, support
    )

    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("popularity"))
        .filter(col("popularity") >= support)
    )
    frequent_basket_items = lookup_join(basket_items, frequent_items, "item")
    if not num_wide_baskets:
        return _grow_itemsets(
            frequent_basket_items,
            max_size,
            lambda counts, _: counts.filter(col("count") >= support),
        )
    wide_baskets = materialize(
        widths.filter(col("width") > width_limit).select("basket")
    )
    narrow_items, wide_items = (
        lookup_join(
            frequent_basket_items, wide_baskets, "basket", how, keys_from=basket_items
        )
        for how in ("anti", "semi")
    )
    return _grow_itemsets(
        narrow_items,
        max_size,
        partial(
            _filter_frequent_with_wide_baskets,
            materialize(wide_items),
            num_wide_baskets,
            support,
        ),
    )


def _choose_basket_width_limit(
    baskets_by_width: dict[int, int], support: int
) -> tuple[int, int]:
    """Return the smallest width limit that at most ``support // 2`` baskets exceed, and the number that do.

    Widths are rounded up to powers of two, so the histogram has at most 64 entries.
    """
    limit = NARROW_BASKET_WIDTH
    while (
        num_wide_baskets := sum(
            count for width, count in baskets_by_width.items() if width > limit
        )
    ) > support // 2:
        limit *= 2
    return limit, num_wide_baskets


def _grow_itemsets(
    basket_items: DataFrame,
    max_size: int,
    filter_frequent: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Extend frequent itemsets one item at a time, up to ``max_size``.

    Each row of ``prefixes`` holds an itemset (``stem``), least frequent item first, and its possible extensions.
    ``filter_frequent`` receives the ``count`` of each ``stem`` and extension ``item``, and the size of those itemsets.
    """
    items_by_frequency = sort_array(collect_list(struct("popularity", "item")))["item"]
    baskets = basket_items.groupBy("basket").agg(items_by_frequency.alias("rest"))
    prefixes = baskets.select(
        F.slice("rest", 1, 0).alias("stem"), "rest", lit(1).alias("count")
    )

    itemsets = []
    for size in range(2, max_size + 1):
        prefix_counts = (
            prefixes.filter(F.size("rest") > 1)
            .groupBy("stem", "rest")
            .agg(F.sum("count").alias("count"))
        )
        exploded = materialize(prefix_counts).select(
            "*", posexplode("rest").alias("place", "item")
        )
        extended = exploded.select(
            array_append("stem", col("item")).alias("stem"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
            "count",
        )
        candidates = extended.select(
            "stem", explode("rest").alias("item"), "count"
        ).groupBy("stem", "item")
        frequent = materialize(
            filter_frequent(candidates.agg(F.sum("count").alias("count")), size)
        )
        itemsets.append(
            frequent.select(
                sort_array(array_append("stem", col("item"))).alias("items"), "count"
            )
        )

        extensions = frequent.groupBy("stem").agg(
            collect_list("item").alias("followers")
        )
        prefixes = lookup_join(extended, extensions, "stem").withColumn(
            "rest", array_intersect("rest", "followers")
        )
    return union_all(itemsets)


def _filter_frequent_with_wide_baskets(
    wide: DataFrame, set_aside: int, support: int, counts: DataFrame, size: int
) -> DataFrame:
    """Add ``wide`` basket matches to each candidate's count, joining rarest item first, and filter by ``support``."""
    candidates = materialize(counts.filter(col("count") >= support - set_aside))
    basket_items = wide.select("basket", col("item").alias("member"))
    matches = lookup_join(
        candidates.withColumn("member", col("stem")[0]), basket_items, "member"
    )
    for item in [*(col("stem")[i] for i in range(1, size - 1)), col("item")]:
        matches = matches.withColumn("member", item).join(
            basket_items, ["basket", "member"], "semi"
        )
    combined = candidates.unionByName(
        matches.select("stem", "item", lit(1).alias("count"))
    )
    return (
        combined.groupBy("stem", "item")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= support)
    )
