"""Tests for graph operators against pure-Python BFS, with single-task and multi-task execution."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from termwise.abuse.jobs import abuse_link_distance
from termwise.operators import markov
from termwise.operators.graph import (
    BYTES_PER_TASK,
    connected_components,
    find_nearest_sources,
)
from termwise.operators.markov import (
    compute_expected_visits,
    compute_state_probabilities,
)
from termwise.sources.scratch import materialize
from tests.builders import at, make_df, rows, signup, write_feeds

parametrize_task_size = pytest.mark.parametrize(
    "bytes_per_task", [BYTES_PER_TASK, 2_500], ids=["one task", "many tasks"]
)


@pytest.fixture
def edges(eight_tasks):
    """Return an edge list with a long chain, a hub, small clusters, a duplicate edge and a self-loop."""
    rng = Random(11)
    chain = [(f"chain{index:03}", f"chain{index + 1:03}") for index in range(120)]
    hub = [(f"spoke{index}", "hub") for index in range(80)]
    clusters = [(f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(50)]
    return [*chain, *hub, *clusters, chain[0], ("alone", "alone")]


def bfs_distances(start, edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@parametrize_task_size
def test_connected_components_match_bfs(spark, edges, bytes_per_task):
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(
            make_df(spark, "a string, b string", edges), bytes_per_task
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        frozenset(bfs_distances(a, edges)) for a, b in edges if a != b
    }


def brute_force_nearest_sources(edges, sources):
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in bfs_distances(source, edges).items():
            candidates_by_node[node].append((distance, source))
    return sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def assert_nearest_sources(spark, edges, sources):
    edges_df = make_df(spark, "a string, b string", edges)
    sources_df = make_df(spark, "node string", zip(sources))
    assert rows(
        find_nearest_sources(edges_df, sources_df)
    ) == brute_force_nearest_sources(edges, sources)


def test_nearest_sources_break_ties_by_smallest_source_id(spark, edges):
    assert_nearest_sources(
        spark, edges, ["chain000", "chain060", "spoke7", "spoke3", "n1", "unlinked"]
    )


def test_nearest_sources_on_random_graph_without_broadcast_joins(spark, as_if_large):
    rng = Random(4)
    random_edges = [
        (f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(70)
    ]
    assert_nearest_sources(spark, random_edges, ["n1", "n2", "n3"])


def test_abuse_link_distance_on_customer_chain_ending_in_hub(
    spark, tmp_path, as_if_large, eight_tasks
):
    chain_signups = [
        signup(n, f"c{n}", at(1), device=f"d{n // 2}", card=f"p{(n + 1) // 2}")
        for n in range(10)
    ]
    hub_signups = [signup(100 + n, f"h{n}", at(1), card="p5") for n in range(90)]
    data_dir = write_feeds(
        tmp_path,
        raw_trial_signups=chain_signups + hub_signups,
        trial_abuse_reviews=[(0, at(2), True)],
    )
    expected_edges = [
        *((f"c{n}", f"c{n + 1}") for n in range(9)),
        *(("c9", f"h{n}") for n in range(90)),
    ]
    assert rows(abuse_link_distance(spark, data_dir)) == brute_force_nearest_sources(
        expected_edges, ["c0"]
    )


@pytest.mark.parametrize("states_per_tile", [100, 5])
def test_expected_visits_match_fundamental_matrix(spark, states_per_tile):
    rng = np.random.default_rng(2)
    weights = rng.random((12, 12)) * (rng.random((12, 12)) < 0.3)
    transition_matrix = weights / (weights.sum(axis=1, keepdims=True) + 0.2)
    transitions = [
        (str(a), str(b), transition_matrix[a, b])
        for a, b in np.argwhere(transition_matrix)
    ]

    visits = np.zeros_like(transition_matrix)
    transitions_df = make_df(
        spark, "a string, b string, probability double", transitions
    )
    for a, b, count in rows(compute_expected_visits(transitions_df, states_per_tile)):
        visits[int(a), int(b)] = count
    np.testing.assert_allclose(
        visits, np.linalg.inv(np.eye(12) - transition_matrix), atol=1e-12
    )


def test_state_probabilities_avoid_materializing_all_pairs_for_large_sparse_chain(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    num_states = 5_000
    num_hubs = 12
    start = num_states
    target = num_states + 1
    dead_end = num_states + 2
    transition_matrix = np.zeros((num_states + 3, num_states + 3))
    transition_matrix[start, :num_states] = 1 / num_states
    for state in range(num_hubs, num_states):
        transition_matrix[rng.integers(num_hubs), state] = 1 / num_states
        transition_matrix[
            state,
            [
                rng.integers(num_hubs),
                rng.integers(num_hubs, num_states),
                target,
                dead_end,
            ],
        ] = (
            rng.random(4) / 4
        )
    transition_matrix[dead_end, dead_end] = 0.5

    row_counts = []

    def materialize_and_count(df, label):
        df = materialize(df, label)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(markov, "materialize", materialize_and_count)
    transitions = [
        (str(a), str(b), transition_matrix[a, b])
        for a, b in np.argwhere(transition_matrix)
    ]
    result_df = compute_state_probabilities(
        make_df(spark, "a string, b string, probability double", transitions),
        str(start),
        str(target),
    )
    _, reach_probs, success_probs = zip(
        *rows(result_df, "int(state)", "reached", "succeeds"), strict=True
    )

    visits = np.linalg.inv(np.eye(len(transition_matrix)) - transition_matrix)
    np.testing.assert_allclose(
        reach_probs, visits[start] / visits.diagonal(), atol=1e-12
    )
    np.testing.assert_allclose(success_probs, visits[:, target], atol=1e-12)
    assert success_probs[dead_end] == 0
    assert max(row_counts) < 5 * len(transitions)
