"""Tests that compare pointer doubling with a naive edge-by-edge graph traversal."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallylake.operators.graph import connected_components, trace_ancestry
from tests.tables import create_df, values


def _walk_parent_chain(parents: dict[int, int | None], node: int) -> list[int]:
    visited = {}
    while node is not None and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited)


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a parent map with a long chain, a star, a cycle with a long tail, a self-loop and a random subgraph."""
    rng = random.Random(0)
    return {
        **{node: node - 1 if node else None for node in range(130)},
        **dict.fromkeys(range(200, 400), 64),
        **{node: node + 1 for node in range(1000, 1600)},
        1600: 1590,
        2000: 2000,
        **{node: rng.choice([None, *range(3000, 3040)]) for node in range(3000, 3100)},
    }


def test_roots_and_subtree_totals(spark, parents):
    ancestry = trace_ancestry(create_df(spark, "node int, parent int", parents.items()))
    paths = {node: _walk_parent_chain(parents, node) for node in parents}
    rooted_paths = {
        node: path for node, path in paths.items() if parents[path[-1]] is None
    }
    assert {row.node: (row.root, row.depth) for row in ancestry.roots.collect()} == {
        node: (path[-1], len(path) - 1) if node in rooted_paths else (None, None)
        for node, path in paths.items()
    }
    assert len(ancestry.jumps) <= 9

    sizes = ancestry.subtree_totals(
        create_df(spark, "node int, size bigint", [(node, 1) for node in rooted_paths])
    )
    assert dict(sizes.collect()) == Counter(
        node for path in rooted_paths.values() for node in path
    )


def test_cycle_traversal_visits_each_node_once(spark, parents):
    ancestry = trace_ancestry(
        create_df(spark, "node int, parent int", parents.items()), min_reach=601
    )
    start_nodes = [1000, 70, 2000]
    reachable = values(
        ancestry.reachable_from(create_df(spark, "node int", zip(start_nodes))), "node"
    )
    assert sorted(reachable) == sorted(
        node for start in start_nodes for node in _walk_parent_chain(parents, start)
    )


def test_connected_components(spark):
    rng = random.Random(1)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(500, 600)),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)),
    ]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    actual_df = connected_components(
        create_df(
            spark, "a int, b int", [*edges, *edges[:9], (7000, 7000), (7001, None)]
        )
    )
    assert sorted(
        map(tuple, actual_df.select("node", "component").collect())
    ) == sorted((node, min(component)) for node, component in components.items())
