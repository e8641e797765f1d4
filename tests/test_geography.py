"""Test nearest-neighbour search and proximity grouping against brute-force implementations."""

import itertools
import math
import random

import numpy as np
import pytest

from skyledger.operators import crowds, neighbours
from skyledger.operators.components import with_components
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.proximity import with_proximity_groups
from tests.builders import make_df, values

PLACES_SCHEMA = "name string, lat double, lon double, zone string"


def haversine_metres(a: tuple, b: tuple) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))))


def generate_clustered_places(seed: int, clusters: list[tuple]) -> list[tuple]:
    """Generate places per (lat, lon, spread in degrees, count) cluster, plus 15 near the North Pole."""
    rng = random.Random(seed)
    points = [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for lat, lon, spread, count in clusters
        for _ in range(count)
    ]
    points += [
        (90 - rng.choice([0, 0.01, 0.03]), rng.uniform(-180, 180)) for _ in range(15)
    ]
    rng.shuffle(points)
    return [
        (f"place {index:04}", lat, (lon + 180) % 360 - 180, rng.choice("xy"))
        for index, (lat, lon) in enumerate(points)
    ]


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def collect_components(labelled_rows: list[tuple]) -> set[frozenset]:
    """Group sorted (scope, component, member) rows into one (scope, member) set per component."""
    groups = itertools.groupby(labelled_rows, key=lambda row: row[:2])
    return {
        frozenset((scope, member) for scope, _, member in rows) for _, rows in groups
    }


@pytest.mark.parametrize(
    ("within", "crowded_pairs"), [((), 10**9), ((), 200), (("zone",), 200)]
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, within, crowded_pairs
):
    monkeypatch.setattr(neighbours, "CROWDED_PAIRS", crowded_pairs)
    monkeypatch.setattr(crowds, "TILE_ROWS", 100)
    dense_clusters = [
        (48, 11, 0.002, 120),
        (48, 11, 0, 15),
        (48.0001, 11, 0.000006, 400),
    ]
    sparse_clusters = [
        (48, 11, 1.5, 120),
        (-17, 180, 0.4, 40),
        (0, 0, 0.3, 20),
        (10, 90, 40, 30),
    ]
    places = generate_clustered_places(1, dense_clusters + sparse_clusters)
    expected = []
    for place in places:
        candidates = [
            p for p in places if p != place and (not within or p[3] == place[3])
        ]
        ranked = sorted(
            (haversine_metres(place, other), other[0]) for other in candidates
        )[:5]
        nearest = [name for metres, name in ranked if metres <= 50_000]
        expected += [
            (place[0], rank, name) for rank, name in enumerate(nearest, start=1)
        ]

    neighbours_df = find_nearest_neighbours(
        make_df(spark, PLACES_SCHEMA, places), 5, 50, within
    )
    assert values(neighbours_df, "name", "near_rank", "near_name") == expected


@pytest.mark.parametrize("is_sorted", [False, True])
def test_distance_computations_scale_near_linearly_with_cluster_size(
    monkeypatch, is_sorted
):
    original_whole_metres = crowds._whole_metres
    distance_counts = []

    def spy_whole_metres(offsets):
        distance_counts[-1] += offsets.size // 3
        return original_whole_metres(offsets)

    monkeypatch.setattr(crowds, "_whole_metres", spy_whole_metres)
    for size in (1_500, 6_000):
        points = np.random.default_rng(1).random((size, 3)) * [1, 0.2, 0]
        points = points[np.argsort(points[:, 0])] if is_sorted else points
        distance_counts.append(0)
        crowds._find_k_nearest(points, points, 6)
    assert distance_counts[1] < 5 * distance_counts[0]


def test_proximity_groups_are_transitive(spark):
    rng = random.Random(2)
    clusters = [
        (rng.uniform(5, 5.2), rng.uniform(5, 5.2), 0.004, 12) for _ in range(40)
    ]
    places = generate_clustered_places(
        2, [*clusters, (-17, 180, 0.06, 60), (48, 11, 0, 10)]
    )
    pairs = itertools.combinations(places, 2)
    edges = [
        (a, b) for a, b in pairs if a[3] == b[3] and haversine_metres(a, b) <= 2000
    ]
    expected = {
        frozenset((p[3], p[0]) for p in group)
        for group in reference_connected_components(places, edges)
    }

    grouped_df = with_proximity_groups(
        make_df(spark, PLACES_SCHEMA, places), 2, ["zone"]
    )
    assert (
        collect_components(values(grouped_df, "zone", "component", "name")) == expected
    )


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(-1000, 0), 1000)
    edges = [("a", *edge) for edge in itertools.pairwise(path)]
    edges += [("a", 0, leaf) for leaf in range(1, 500)] + [("a", 7, 7), ("a", 1, 0)]
    edges += [("b", rng.randrange(1000), rng.randrange(1000)) for _ in range(500)]
    nodes = list(itertools.product("ab", range(-1000, 1000)))

    components_df = with_components(
        make_df(spark, "scope string, node bigint", nodes),
        make_df(spark, "scope string, source bigint, target bigint", edges),
        ["scope"],
        edges_per_task=1500,
    )
    expected = reference_connected_components(
        nodes, [((scope, a), (scope, b)) for scope, a, b in edges]
    )
    assert (
        collect_components(values(components_df, "scope", "component", "node"))
        == expected
    )
