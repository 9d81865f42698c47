import random

import pytest

from tallyroom.operators.components import connected_components
from tests.support import make_dataframe


@pytest.mark.parametrize("links_per_task", [0, 300, 100_000])
def test_chains_stars_and_cycles_each_form_one_component(spark, links_per_task):
    rng = random.Random(3)
    size = 2000 if links_per_task else 6
    chain = rng.sample([f"chain {n}" for n in range(size)], size)
    star = [f"star {n}" for n in range(size)]
    degenerate_edges = [("a", "b"), ("b", "a"), ("alone", "alone"), ("c", None)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        *degenerate_edges,
    ]

    nodes_by_component = {}
    assignments = connected_components(
        make_dataframe(spark, "x string, y string", edges), links_per_task
    ).collect()
    for node, component in assignments:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["a", "b"],
        sorted(chain),
        sorted(["hub", *star]),
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
