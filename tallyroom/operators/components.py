"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each pass merges every node into the neighbour with the smallest hash. This shrinks both path and star graphs
by a constant fraction, so the number of passes is logarithmic in the graph's size rather than proportional to
its diameter. Once the remaining edges fit in a single task, they are resolved with union-find.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyroom.operators.joins import lookup_join
from tallyroom.sources.scratch import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``, ignoring self-loops."""
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > edges_per_task:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint, other in (("a", "b"), ("b", "a")):
            renamed = representatives.withColumnRenamed("node", endpoint)
            edges = lookup_join(edges, renamed, endpoint).select(
                other, col("leader").alias(endpoint)
            )
        edges = _deduplicate_edges(edges)

    components = materialize(_run_union_find(edges))
    for representatives in reversed(contractions):
        joined = lookup_join(
            representatives,
            components.withColumnRenamed("node", "leader"),
            "leader",
            "left",
        )
        components = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("leader")
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need the package installed.
    def union_find(edge_table: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(edge_table["a"].to_pylist(), edge_table["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
        dtype = edge_table["a"].type
        return pa.table(
            {
                "node": pa.array(list(parent), dtype),
                "component": pa.array(map(find_root, parent), dtype),
            }
        )

    node_type = dict(edges.dtypes)["a"]
    return edges.groupBy().applyInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )
