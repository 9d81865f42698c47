"""Statistical tests that distinguish randomly generated tokens, such as keys, from structured ones, such as names.

The tests are built-in Spark expressions. The null hypothesis is that the token's symbols are independent
and uniform over its encoding, which is taken to be the smallest known alphabet that contains them all.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    cbrt,
    coalesce,
    col,
    element_at,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log10,
    position,
    regexp_count,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallyroom.functions.literals import literal_array
from tallyroom.llm.columns import let, total

# Smallest first: decimal, hexadecimal, base 32, base 36, base 62, base 64 and its URL-safe form.
ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    "234567" + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_uppercase + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase + "+/",
    digits + ascii_uppercase + ascii_lowercase + "-_",
)

# Non-randomness scores are Phred-scaled p-values: floor(-10 * log10(p)).
MAX_NONRANDOMNESS_SCORE = 120

# Token lengths are bucketed by their highest set bit.
_NUM_LENGTH_BUCKETS = 32

# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def detect_encoding(token: Column) -> Column:
    """Return the index of the token's encoding in ``ALPHABETS``, or null if none matches."""
    matches = (btrim(token, lit(alphabet)) == "" for alphabet in ALPHABETS)
    return coalesce(*(when(is_match, index) for index, is_match in enumerate(matches)))


def detect_alphabet(token: Column) -> Column:
    return get(lit(list(ALPHABETS)), detect_encoding(token))


def compute_p_values(token: Column) -> Column:
    """Return a struct of p-values for a token of at least two symbols.

    ``uniformity`` is Pearson's test over single symbols and ``pooled_uniformity`` over digits, uppercase letters and
    the rest, which retains power when a token is shorter than its alphabet. ``runs`` counts the runs in either half
    of the alphabet, and ``serial_correlation`` compares each symbol with the next.
    """

    def apply_tests(alphabet: Column) -> Column:
        base = length(alphabet)
        class_edges = array(
            lit(0),
            *(
                regexp_count(alphabet, lit(pattern))
                for pattern in ("[0-9]", "[0-9A-Z]")
            ),
            base
        )
        return let(
            transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1),
            lambda values: struct(
                let(sequence(lit(0), base), partial(_uniformity_test, values)).alias(
                    "uniformity"
                ),
                let(
                    array_distinct(class_edges), partial(_uniformity_test, values)
                ).alias("pooled_uniformity"),
                _runs_test(values, base).alias("runs"),
                _serial_correlation_test(values, base).alias("serial_correlation"),
            ),
        )

    return let(detect_alphabet(token), apply_tests)


def nonrandomness_score(token: Column) -> Column:
    """Combine the p-values into a non-negative score; higher means stronger evidence against randomness.

    Uses the Bonferroni correction, which is valid even though the tests are dependent.
    """
    min_p_value = let(
        compute_p_values(token),
        lambda p: least(
            p.uniformity, p.pooled_uniformity, p.runs, p.serial_correlation
        ),
    )
    adjusted_p_value = greatest(
        least(4 * min_p_value, lit(1.0)), lit(10 ** (-MAX_NONRANDOMNESS_SCORE / 10))
    )
    return floor(-10 * log10(adjusted_p_value))


def stratum_id(token: Column) -> Column:
    """Return an id for the token's encoding and length bucket. The tests have about equal power within a stratum."""
    return detect_encoding(token) * _NUM_LENGTH_BUCKETS + length(F.bin(length(token)))


def compute_score_thresholds(tokens: DataFrame, fdr: float) -> dict[int, int]:
    """Return the minimum score that classifies a token as non-random, for each stratum of the ``token`` column.

    Only a histogram is collected to the driver, with at most one row per stratum and score.
    """
    token = col("token")
    return benjamini_hochberg(
        tokens.distinct()
        .groupBy(stratum_id(token), nonrandomness_score(token))
        .count()
        .collect(),
        fdr,
    )


def benjamini_hochberg(
    histogram: Iterable[tuple[int, int, int]], fdr: float
) -> dict[int, int]:
    """Compute step-up thresholds from counts by stratum and score. Strata without discoveries are omitted.

    ``fdr`` bounds each stratum's false discovery rate: the expected fraction of tokens classified as non-random
    that are actually random.
    """
    strata, thresholds = defaultdict(dict), {}
    for stratum, score, count in histogram:
        strata[stratum][score] = count
    for stratum, counts in strata.items():
        num_tests = sum(counts.values())
        num_discoveries = 0
        for score in sorted(counts, reverse=True):
            num_discoveries += counts[score]
            if 10 ** (-score / 10) <= fdr * num_discoveries / num_tests:
                thresholds[stratum] = score
    return thresholds


def is_likely_random(token: Column, thresholds: dict[int, int]) -> Column:
    stratum_thresholds = [
        thresholds.get(stratum, MAX_NONRANDOMNESS_SCORE + 1)
        for stratum in range(len(ALPHABETS) * _NUM_LENGTH_BUCKETS)
    ]
    return nonrandomness_score(token) < get(
        literal_array(stratum_thresholds, "int"), stratum_id(token)
    )


def _uniformity_test(values: Column, edges: Column) -> Column:
    """Return the p-value of Pearson's test on binned counts. Bin ``edges`` ascend from 0 to the alphabet size."""
    n = size(values).cast("double")
    num_bins = size(edges) - 1
    base = element_at(edges, -1)

    def chi_squared_term(bin_index: Column) -> Column:
        low, high = edges[bin_index], edges[bin_index + 1]
        observed = size(F.filter(values, lambda v: (v >= low) & (v < high)))
        expected = n * (high - low) / base
        return (observed - expected) ** 2 / expected

    statistic = total(
        transform(sequence(lit(0), num_bins - 1), chi_squared_term), "double"
    )
    # Short tokens give a statistic with a heavier tail than chi-squared, so its first three exact moments are matched.
    variance = 2 * (num_bins - 1) * (n - 1) / n
    third_moment = 2 * variance * (num_bins + 2 * n - 6) / n

    def tail_probability(degrees_of_freedom: Column) -> Column:
        ratio = 1 + (statistic - num_bins + 1) * sqrt(
            2 / (degrees_of_freedom * variance)
        )
        cube_root_variance = 2 / (9 * degrees_of_freedom)
        return _normal_tail(
            (cbrt(ratio) - 1 + cube_root_variance) / sqrt(cube_root_variance)
        )

    return when(
        num_bins > 1, let(8 * variance**3 / third_moment**2, tail_probability)
    ).otherwise(1.0)


def _runs_test(values: Column, base: Column) -> Column:
    return _lag_one_independence_test(
        transform(values, lambda value: when(2 * value < base, -1.0).otherwise(1.0))
    )


def _serial_correlation_test(values: Column, base: Column) -> Column:
    return _lag_one_independence_test(
        transform(
            values, lambda value: (value - (base - 1) / 2) / sqrt((base**2 - 1) / 12)
        )
    )


def _lag_one_independence_test(scores: Column) -> Column:
    """Return the two-sided p-value for lag-1 independence of standardised scores. On signs this is the runs test."""

    def abs_z_score(values: Column) -> Column:
        products = transform(
            F.slice(values, 2, size(values)), lambda score, i: score * values[i]
        )
        return F.abs(total(products, "double")) / sqrt(size(values) - 1)

    return 2 * _normal_tail(let(scores, abs_z_score))


def _normal_tail(z_score: Column) -> Column:
    def tail_probability(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = lit(0.0)
        for coefficient in reversed(_TAIL_COEFFICIENTS):
            polynomial = (polynomial + coefficient) * t
        tail_area = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
        return when(z >= 0, tail_area).otherwise(1 - tail_area)

    return let(z_score, tail_probability)
