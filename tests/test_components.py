"""Tests for connected components, including tasks small enough to force multiple passes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderloom.operators.components import connected_components
from tests.comparing import collect_as_dict

_RANDOM = random.Random(3)
GRAPHS = {
    "chain in id order": [
        (f"{n + offset:04d}", f"link{n}") for n in range(400) for offset in (0, 1)
    ],
    "one hot link": [(str(n), "hot" if n % 3 else f"own{n}") for n in range(300)]
    + [("", "hot")],
    "random": [
        (str(_RANDOM.randrange(400)), str(_RANDOM.randrange(400))) for _ in range(480)
    ],
    "no ties": [("a", "x"), ("a", "x"), ("b", None), ("c", None)],
}


def brute_force_components(links: list[tuple[str, str | None]]) -> set[frozenset[str]]:
    groups: list[set[str]] = []
    for link in {link for _, link in links} - {None}:
        members = {node for node, node_link in links if node_link == link}
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


@pytest.mark.parametrize("edges_per_merge", [60, 100_000])
@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_brute_force(spark, name, edges_per_merge):
    links_df = spark.createDataFrame(GRAPHS[name], "node string, link string")
    labels = collect_as_dict(
        connected_components(links_df, edges_per_merge), "node", "component"
    )
    groups = defaultdict(set)
    for node, component in labels.items():
        groups[component].add(node)
    assert set(map(frozenset, groups.values())) == brute_force_components(GRAPHS[name])
    assert all(component in members for component, members in groups.items())
