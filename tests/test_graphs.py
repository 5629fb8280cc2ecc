"""Tests that compare the graph algorithms with single-machine reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from skyledger.operators import graphs
from skyledger.queries import definitions, movement
from tests.builders import make_dataframe, values
from tests.comparing import run_duckdb


def reference_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def reference_shortest_distances(edges: list[tuple], origin: object) -> dict:
    distances, previous_distances = {origin: 0}, None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for source, target, weight in edges:
            if source in distances:
                distances[target] = min(
                    distances.get(target, np.inf), distances[source] + weight
                )
    return distances


def load_route_edges(dataset_dir: str, weight_column: str) -> list[tuple]:
    return [
        (
            (route["from_lat"], route["from_lon"]),
            (route["to_lat"], route["to_lon"]),
            route[weight_column],
        )
        for route in run_duckdb(
            definitions.render_sql("route_counts"), dataset_dir
        ).to_pylist()
    ]


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(5).sample(range(200), 200)
    other_edges = [(900, 901), (901, 900), (902, 901), (950, 950)]
    components_df = graphs.connected_components(
        make_dataframe(spark, "src long, dst long", [*pairwise(chain), *other_edges])
    )
    assert dict(values(components_df)) == {
        **dict.fromkeys(chain, 0),
        900: 900,
        901: 900,
        902: 900,
    }


def test_page_rank_converges_with_cycles_rank_sinks_and_dangling_nodes(spark):
    cycle = [(node, (node + 1) % 11, 1) for node in range(11)]
    edges = [
        *cycle,
        (20, 0, 3),
        (20, 21, 1),
        (22, 23, 1),
        (23, 22, 1),
        *((leaf, 22, 1) for leaf in range(30, 60)),
    ]
    scores_df = graphs.page_rank(
        make_dataframe(spark, "src long, dst long, weight long", edges)
    )
    assert dict(values(scores_df)) == pytest.approx(
        reference_page_rank(edges), rel=5e-5
    )


def test_shortest_paths_minimize_each_weight_and_respect_edge_direction(spark):
    edges = [
        *((node, node + 1, 1, 2) for node in range(14)),
        (0, 14, 1, 100),
        (99, 0, 1, 1),
    ]
    origin_df = spark.range(1).toDF("node")
    distances_df = graphs.shortest_paths(
        make_dataframe(spark, "src long, dst long, hops int, km long", edges), origin_df
    )
    assert values(distances_df) == [
        *((node, node, 2 * node) for node in range(14)),
        (14, 1, 28),
        (99, None, None),
    ]


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir"])
def test_hub_rank_matches_reference_page_rank(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    edges = load_route_edges(dataset_dir, "trips")
    hubs = {
        (hub.lat_cell, hub.lon_cell): hub
        for hub in movement.hub_rank(spark, dataset_dir).collect()
    }
    assert {cell: hub.score for cell, hub in hubs.items()} == pytest.approx(
        reference_page_rank(edges), rel=5e-5
    )
    for cell, hub in hubs.items():
        assert [hub.departures, hub.arrivals] == [
            sum(edge[2] for edge in edges if edge[endpoint] == cell)
            for endpoint in (0, 1)
        ]


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir"])
def test_route_reach_matches_reference_shortest_distances(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    edges = load_route_edges(dataset_dir, "trips")
    cells = sorted({cell for edge in edges for cell in edge[:2]})
    origin = max(
        cells,
        key=lambda cell: sum(trips for source, _, trips in edges if source == cell),
    )
    hops = reference_shortest_distances(
        [(source, target, 1) for source, target, _ in edges], origin
    )
    seconds = reference_shortest_distances(
        load_route_edges(dataset_dir, "min_seconds"), origin
    )
    assert values(movement.route_reach(spark, dataset_dir)) == [
        (*cell, hops.get(cell), seconds.get(cell)) for cell in cells
    ]
