"""Labels for discounts and prices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Discount bin edges, in percent, and the sale label for each bin.
SALE_EDGES = (-1, 0, 20, 50, 100)
SALE_LABELS = ("No Sale", "Limited Offer", "Special Offer", "Mega Sale")

# Price tiers and the inclusive bounds of the middle tier.
PRICE_TIERS = ("Budget", "Mid-Range", "Premium")
MID_RANGE = (1000, 3000)


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin ``(edges[i], edges[i + 1]]`` that contains the value, or null if none does."""
    if len(edges) != len(labels) + 1 or sorted(set(edges)) != list(edges):
        raise ValueError("edges must ascend and be one more than the labels")
    label_expr = when(value <= edges[0], lit(None))
    for upper_bound, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value <= upper_bound, label)
    return label_expr


def sale_label(percent: Column) -> Column:
    """Return the sale label for a discount given as a percentage."""
    return bin_label(percent, SALE_EDGES, SALE_LABELS)


def sale_label_of_fraction(fraction: Column) -> Column:
    """Return the sale label for a discount given as a fraction.

    The bin edges are scaled instead of the value, because floating-point error could push the value across an edge.
    """
    return bin_label(fraction, [edge / 100 for edge in SALE_EDGES], SALE_LABELS)


def price_tier(price: Column) -> Column:
    """Label a price Budget below ``MID_RANGE``, Mid-Range within it, and Premium otherwise, including when null."""
    (lower_bound, upper_bound), (budget, mid_range, premium) = MID_RANGE, PRICE_TIERS
    return (
        when(price < lower_bound, budget)
        .when(price <= upper_bound, mid_range)
        .otherwise(premium)
    )
