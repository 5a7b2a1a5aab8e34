import random
from collections import defaultdict

import pytest

from linemill.operators import graph
from tests.helpers import to_multiset, frame


def build(spark, names, edges):
    nodes_df = frame(spark, [(name,) for name in names], "name string")
    return graph.build_graph(
        nodes_df, frame(spark, sorted(edges), "user string, used string")
    )


def compute_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def reverse_edges(edges):
    return {(target, source) for source, target in edges}


@pytest.fixture(scope="module")
def tangle(spark):
    rng = random.Random(4)
    names = [f"n{number}" for number in range(60)]
    edges = {tuple(rng.sample(names[:55], 2)) for _ in range(75)} | {
        ("n55", "n56"),
        ("n56", "n55"),
    }
    ignored_edges = {("n1", "n1"), ("n2", "unknown"), ("unknown", "n3")}
    return names, edges, build(spark, names + names[:3], edges | ignored_edges)


def test_page_rank_matches_reference_power_iteration(tangle):
    names, edges, random_graph = tangle
    successors = {
        name: [target for source, target in edges if source == name] for name in names
    }
    ranks = dict.fromkeys(names, 1 / len(names))
    for _ in range(3):
        next_ranks = dict.fromkeys(names, 0.15 / len(names))
        for name in names:
            for target in successors[name] or names:
                next_ranks[target] += (
                    0.85 * ranks[name] / len(successors[name] or names)
                )
        ranks = next_ranks
    assert dict(graph.page_rank(random_graph, iterations=3).collect()) == pytest.approx(
        ranks
    )


def test_connected_components_match_undirected_reachability(tangle):
    names, edges, random_graph = tangle
    components = {
        name: compute_distances(name, edges | reverse_edges(edges)) for name in names
    }
    expected = [
        (name, min(members), len(members)) for name, members in components.items()
    ]
    assert to_multiset(graph.connected_components(random_graph)) == to_multiset(
        expected
    )


def test_cycle_groups_match_strongly_connected_components(tangle):
    names, edges, random_graph = tangle
    components = {
        n: compute_distances(n, edges).keys()
        & compute_distances(n, reverse_edges(edges)).keys()
        for n in names
    }
    expected = [
        (name, min(members), len(members))
        for name, members in components.items()
        if len(members) > 1
    ]
    assert len({row[1] for row in expected}) > 1
    assert to_multiset(graph.cycle_groups(random_graph)) == to_multiset(expected)


def test_large_ring_graph_is_one_component_and_one_cycle(spark):
    names = [f"n{number:03d}" for number in range(400)]
    ring_graph = build(spark, names, zip(names, names[1:] + names[:1]))
    expected = to_multiset((name, "n000", 400) for name in names)
    assert to_multiset(graph.connected_components(ring_graph)) == expected
    assert to_multiset(graph.cycle_groups(ring_graph)) == expected


def test_distances_to_finds_shortest_paths_without_depth_limit(spark):
    names = [f"n{number}" for number in range(1500)]
    edges = {
        *zip(names[1:], names),
        ("n5", "n1"),
        ("n0", "n9"),
        ("n900", "n300"),
        ("n40", "n700"),
    }
    targets_df = frame(spark, [("n0",), ("n20",)], "name string")
    expected = [
        (target, name, distance)
        for target in ("n0", "n20")
        for name, distance in compute_distances(target, reverse_edges(edges)).items()
        if name != target
    ]
    assert to_multiset(
        graph.distances_to(build(spark, names, edges), targets_df)
    ) == to_multiset(expected)


def test_algorithms_handle_graph_without_edges(spark):
    edgeless_graph = build(spark, ["a", "b"], [])
    assert to_multiset(graph.connected_components(edgeless_graph)) == to_multiset(
        [("a", "a", 1), ("b", "b", 1)]
    )
    assert graph.cycle_groups(edgeless_graph).collect() == []
    assert dict(graph.page_rank(edgeless_graph, iterations=1).collect()) == {
        "a": 0.5,
        "b": 0.5,
    }
