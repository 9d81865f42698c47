import random

import pytest

from tallyroom.operators import conflicts
from tallyroom.operators.conflicts import find_rejected_claims
from tests.support import make_dataframe


def assert_conflicts_resolved_in_order(
    spark, claims_by_statement: dict[int, set[int]], **options
) -> None:
    accepted_claims, conflicting_claims = set(), {}
    for statement in sorted(claims_by_statement):
        if accepted_claims & claims_by_statement[statement]:
            conflicting_claims[statement] = (
                accepted_claims & claims_by_statement[statement]
            )
        else:
            accepted_claims |= claims_by_statement[statement]

    pairs = [
        (statement, claim)
        for statement, claims in claims_by_statement.items()
        for claim in claims
    ]
    rejected = find_rejected_claims(
        make_dataframe(spark, "statement_id bigint, claim bigint", pairs),
        len(pairs),
        **options,
    ).collect()
    assert sorted(statement for statement, _ in rejected) == sorted(conflicting_claims)
    assert all(claim in conflicting_claims[statement] for statement, claim in rejected)


def test_rejected_statement_does_not_block_later_statements(spark):
    assert_conflicts_resolved_in_order(
        spark, {1: {2**62}, 2: {2**62, 2**62 + 1}, 3: {2**62 + 1}}
    )


def test_long_chain_passes_scale_with_ranges_not_chain_length(spark):
    assert_conflicts_resolved_in_order(
        spark, {n: {n, n + 1} for n in range(20_000)}, claims_per_task=15_000
    )


def test_chain_tail_is_not_rescanned_in_every_pass(spark, monkeypatch):
    claim_counts = []
    original_pass = conflicts._winners_of_pass

    def spy_on_pass(claims, ranges):
        claim_counts.append(claims.count())
        return original_pass(claims, ranges)

    monkeypatch.setattr(conflicts, "_winners_of_pass", spy_on_pass)
    assert_conflicts_resolved_in_order(
        spark, {n: {n, n + 1} for n in range(1000)}, claims_per_task=260
    )
    assert sum(count > 1000 for count in claim_counts) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_resolves_overlapping_claims_across_many_ranges(spark, seed):
    rng = random.Random(seed)
    claims_by_statement = {
        rng.randrange(-(2**63), 2**63): set(
            rng.choices(range(300), k=rng.randint(1, 4))
        )
        for _ in range(400)
    }
    assert_conflicts_resolved_in_order(spark, claims_by_statement, claims_per_task=60)


def test_handles_hot_key_and_statements_exceeding_task_size(spark, as_if_large):
    large_statements = {
        5: {0, *range(1000, 1600)},
        6: set(range(1000, 1600)),
        7: {1599, 2000},
        900: set(range(1500, 2100)),
    }
    assert_conflicts_resolved_in_order(
        spark,
        {1: {0}, **large_statements, **{n: {2000, n} for n in range(10, 600)}},
        claims_per_task=100,
    )
