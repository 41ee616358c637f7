"""Test graph jobs against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from curbflow.operators.communities import find_communities
from curbflow.operators.graphs import connected_components, shortest_paths
from curbflow.operators.pagerank import pagerank
from curbflow.plans import zone_graph
from tests.helpers import assert_rows, run_sql

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def load_zones_and_rides(data_dir):
    """Return a zone-to-borough map and the trips between known zones as (pickup ID, drop-off ID, whole seconds)."""
    boroughs = dict(run_sql("SELECT location_id, borough FROM taxi_zone", data_dir)[1])
    columns = (
        "pu_location_id, do_location_id, lpep_dropoff_datetime - lpep_pickup_datetime"
    )
    trips = run_sql(f"SELECT {columns} FROM trip", data_dir)[1]
    valid_trips = [
        trip for trip in trips if trip[0] in boroughs and trip[1] in boroughs
    ]
    return boroughs, [
        (src, dst, int(duration.total_seconds()) if duration else 0)
        for src, dst, duration in valid_trips
    ]


def exact_pagerank(nodes, weights):
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def compute_modularity_and_max_gains(weights, community_by_node):
    """Return the modularity and the maximum gain from moving one node or merging two communities."""
    nodes = list(community_by_node)
    labels = list(set(community_by_node.values()))
    adjacency = np.array(
        [[weights[a, b] + weights[b, a] for b in nodes] for a in nodes], dtype=float
    )
    degree_fractions = adjacency.sum(axis=1) / adjacency.sum()
    modularity_matrix = adjacency / adjacency.sum() - np.outer(
        degree_fractions, degree_fractions
    )
    membership = np.array(
        [[community_by_node[node] == label for label in labels] for node in nodes],
        dtype=float,
    )

    community_matrix = membership.T @ modularity_matrix @ membership
    node_to_community = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ membership
    max_move_gain = (
        2
        * (
            node_to_community
            - (node_to_community * membership).sum(axis=1, keepdims=True)
        ).max()
    )
    max_merge_gain = 2 * (community_matrix - np.diag(np.diag(community_matrix))).max()
    return np.trace(community_matrix), max(max_move_gain, max_merge_gain)


def test_zone_pagerank_matches_exact_solution(spark, data_dir):
    boroughs, rides = load_zones_and_rides(data_dir)
    expected = exact_pagerank(list(boroughs), Counter(ride[:2] for ride in rides))
    assert dict(zone_graph.zone_pagerank(spark, data_dir).collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_pagerank_converges_on_slow_mixing_directed_cycle(spark):
    weights = {(node, (node + 1) % 30): 1 for node in range(30)} | {
        (30, 0): 1,
        (31, 31): 1,
    }
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )
    scores = pagerank(spark.range(33).toDF("node"), edges)
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank(range(33), weights), abs=1e-9
    )


def test_pagerank_is_uniform_without_edges(spark):
    scores = pagerank(
        spark.range(4).toDF("node"), spark.createDataFrame([], EDGE_SCHEMA)
    )
    assert dict(scores.collect()) == pytest.approx(dict.fromkeys(range(4), 0.25))


def test_fastest_paths_match_dijkstra(spark, data_dir):
    boroughs, rides = load_zones_and_rides(data_dir)
    edge_durations = defaultdict(lambda: defaultdict(list))
    for src, dst, seconds in rides:
        if src != dst and seconds >= 1:
            edge_durations[src][dst].append(seconds)

    sources = run_sql(
        "SELECT 0, 0, location_id FROM taxi_zone WHERE zone = 'Astoria'", data_dir
    )[1]
    shortest, queue = {}, sorted(sources)
    while queue:
        seconds, hops, zone = heapq.heappop(queue)
        if zone not in shortest:
            shortest[zone] = seconds, hops
            for neighbor, durations in edge_durations[zone].items():
                heapq.heappush(
                    queue, (seconds + median_low(durations), hops + 1, neighbor)
                )

    expected = [(zone, *shortest.get(zone, (None, None))) for zone in boroughs]
    assert_rows(zone_graph.fastest_zone_paths(spark, data_dir), expected)


def test_shortest_paths_traverse_long_chains_and_break_ties_by_fewest_hops(spark):
    chain = [(n, n + 1, 1) for n in range(20)] + [(0, 20, 21), (0, 2, 2), (30, 0, 1)]
    edges = spark.createDataFrame(chain, "src bigint, dst bigint, length bigint")
    expected = [(n, n, n if n < 2 else n - 1) for n in range(21)]
    assert_rows(shortest_paths(spark.range(1).toDF("node"), edges), expected)


def test_components_span_long_chains_and_large_hubs(spark):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2500, n) for n in range(2000, 2500)),
    ]
    edges += [(5000, None), (None, 5001), (5002, 5002), (None, None)]
    expected = [(n, 0, 1000) for n in range(1000)] + [
        (n, 2000, 501) for n in range(2000, 2501)
    ]
    expected += [(n, n, 1) for n in (5000, 5001, 5002)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "src int, dst int")), expected
    )


def test_zone_communities_are_locally_optimal_and_no_worse_than_borough_baseline(
    spark, data_dir
):
    boroughs, rides = load_zones_and_rides(data_dir)
    weights = Counter((src, dst) for src, dst, _ in rides if src != dst)
    rows = zone_graph.zone_communities(spark, data_dir).collect()
    community_by_zone = {row.location_id: row.community_id for row in rows}

    trip_ends = Counter(zone for route in weights.elements() for zone in route)
    assert sorted((row.location_id, row.trip_ends) for row in rows) == sorted(
        trip_ends.items()
    )
    assert all(
        community_by_zone[label] == label <= zone
        for zone, label in community_by_zone.items()
    )
    modularity, max_gain = compute_modularity_and_max_gains(weights, community_by_zone)
    assert max_gain <= 0.001
    assert (
        modularity
        >= compute_modularity_and_max_gains(
            weights, {zone: boroughs[zone] for zone in community_by_zone}
        )[0]
        - 0.01
    )


def test_finds_communities_in_ring_of_cliques_with_equal_weights(spark):
    cliques = [(a, b, 1) for a in range(20) for b in range(a) if a // 5 == b // 5]
    ring = [(first + 4, (first + 5) % 20, 1) for first in range(0, 20, 5)]
    communities = find_communities(spark.createDataFrame(cliques + ring, EDGE_SCHEMA))
    assert_rows(
        communities.select("node", "community"),
        [(node, node // 5 * 5) for node in range(20)],
    )
