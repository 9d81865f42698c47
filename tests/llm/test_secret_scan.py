"""Tests for secret scanning. All keys and passwords are synthetic, most from a seeded random generator."""

import random

import pytest
from pyspark.sql.functions import col

from tallyroom.llm.randomness import (
    ALPHABETS,
    benjamini_hochberg,
    detect_encoding,
    compute_p_values,
)
from tests.llm.corpus import numbered
from tests.support import make_dataframe


def test_detect_encoding_selects_smallest_matching_alphabet(spark):
    tokens = make_dataframe(spark, "token string", zip([*ALPHABETS, "a+_"]))
    assert [
        row[0] for row in tokens.select(detect_encoding(col("token"))).collect()
    ] == [*range(len(ALPHABETS)), None]


@pytest.mark.parametrize("length", [20, 64])
def test_random_token_rejection_rate_matches_significance_level(spark, length):
    rng = random.Random(length)
    tokens = make_dataframe(
        spark,
        "token string",
        [("".join(rng.choices(ALPHABETS[7], k=length)),) for _ in range(1500)],
    )
    for p_values in zip(
        *(row[0] for row in tokens.select(compute_p_values(col("token"))).collect())
    ):
        assert 0.02 < sum(p < 0.05 for p in p_values) / len(p_values) < 0.085


def test_each_randomness_check_detects_its_target_pattern(spark):
    tokens = make_dataframe(
        spark,
        "token string",
        zip(["0123456789abcdef" * 4, "08192a3b4c5d6e7f" * 4, "00ff0f0ff0" * 4]),
    )
    sequential, alternating, skewed = (
        row[0] for row in tokens.select(compute_p_values(col("token"))).collect()
    )
    assert sequential.uniformity > 0.9 and sequential.serial_correlation < 1e-6
    assert alternating.uniformity > 0.9 and alternating.runs < 1e-6
    assert skewed.uniformity < 1e-6 and skewed.runs > 0.05


def test_benjamini_hochberg_computes_step_up_thresholds_per_stratum():
    large_stratum = [(1, 0, 999), (1, 25, 1)]
    small_stratum = [(2, 0, 1), (2, 25, 1), (2, 90, 8)]
    assert benjamini_hochberg(large_stratum + small_stratum, 0.01) == {2: 25}
