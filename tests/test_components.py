"""Connected components of made-up graphs."""

import random

import pytest

from hazardlake.operators import components

SHUFFLED = random.Random(1).sample(range(3_000), 3_000)
GRAPHS = {
    "a chain in order": [(i, i + 1) for i in range(3_000)],
    "a chain in no order": list(zip(SHUFFLED, SHUFFLED[1:])),
    "stars, a ring and a loop": [(9, i) for i in range(8)] + [(20, i) for i in range(21, 30)] + [(40, 41), (41, 42), (42, 40), (50, 50)],
    "no edges": [],
}


def smallest_reachable(edges):
    parent = {node: node for edge in edges for node in edge}

    def root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in parent}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_take_few_steps_whatever_the_shape(spark, monkeypatch, name):
    steps, store = [], components.store_round
    monkeypatch.setattr(components, "store_round", lambda df: steps.append(df) or store(df))
    found = components.connected_components(spark.createDataFrame(GRAPHS[name], "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(GRAPHS[name])
    assert len(found) == len(smallest_reachable(GRAPHS[name])) and len(steps) < 40
