"""Connected components and nearest neighbors match brute-force implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from snapshotlake.operators.components import connected_components
from snapshotlake.operators.neighbors import nearest_neighbors
from tests.support import make_df, collect_sorted


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_connected_components_handles_long_chains_across_partitions(
    spread_out, small_shards
):
    chain = random.Random(2).sample(range(-500, 500), 300)
    star = [(2**63 - 1, leaf) for leaf in range(1_000, 1_200)]
    edges = [*pairwise(chain), *star, (2_000, 2_000), (3_000, 3_001), (3_001, 3_000)]
    edges_df = make_df(spread_out, "a bigint, b bigint", edges)
    components_df = connected_components(
        edges_df, "a", "b", task_edges=len(edges) // 4 + 1
    )
    assert collect_sorted(components_df) == brute_force_components(edges)


def brute_force_neighbors(points, k):
    neighbors = []
    for query_id, vector in points:
        candidates = [
            (np.sqrt(np.square(np.subtract(vector, v)).sum()), i) for i, v in points
        ]
        nearest = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        neighbors += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        ]
    return sorted(neighbors)


def make_edge_case_points():
    """Return a dense cluster, duplicate vectors, a grid with tied distances and an outlier."""
    cluster = np.random.default_rng(3).normal(0, 0.1, (150, 3)).tolist()
    grid = [[float(x), float(y), 1.0] for x in range(6) for y in range(6)]
    vectors = cluster + [[0.5, 0.5, 0.5]] * 90 + grid + [[1e6, 0.0, 0.0]]
    return list(
        zip(random.Random(3).sample(range(10_000), len(vectors)), vectors, strict=True)
    )


@pytest.mark.parametrize(
    "points",
    [make_edge_case_points(), make_edge_case_points()[:3], make_edge_case_points()[:1]],
    ids=["many", "few", "one"],
)
def test_nearest_neighbors_matches_brute_force(spark, small_shards, points):
    df = make_df(spark, "id bigint, vector array<double>", points)
    neighbors_df = nearest_neighbors(df, dimensions=3, count=5, cell_size=30)
    assert collect_sorted(neighbors_df) == brute_force_neighbors(points, 5)


def test_approximate_neighbor_distances_are_within_tolerance(spark):
    df = make_df(spark, "id bigint, vector array<double>", make_edge_case_points())
    neighbors = collect_sorted(
        nearest_neighbors(df, dimensions=3, count=5, cell_size=100, tolerance=0.5)
    )
    for approx, exact in zip(
        neighbors, brute_force_neighbors(make_edge_case_points(), 5), strict=True
    ):
        assert approx[:2] == exact[:2] and exact[3] <= approx[3] <= 1.5 * exact[3]
