"""Compare distances with known values and neighbour searches with brute-force results."""

import math

import numpy as np
import pytest

from blotter.operators.bounded import create_local_df
from blotter.operators.geodesic import with_geodesic_distance
from blotter.operators.linking import with_connected_component
from blotter.operators.medians import geometric_medians
from blotter.operators.nearest import join_nearest_geodesic, join_nearest_euclidean
from blotter.operators.neighbours import (
    join_nearest_within_radius,
    sum_weights_within_radius,
)
from tests.support import (
    assert_rows,
    find_connected_components,
    group_by_label,
    get_executed_plan,
)


def compute_geodesic_distances(spark, pairs, unit="km"):
    pairs_df = create_local_df(spark, pairs, "a double, b double, c double, d double")
    return [
        row.distance
        for row in with_geodesic_distance(
            pairs_df, "distance", ("a", "b"), ("c", "d"), unit
        ).collect()
    ]


def generate_point_cloud(seed, size):
    """Return random 3D points, a third of them in one dense cluster."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.normal(1, 0.05, (size // 3, 3)), rng.uniform(-4, 4, (size - size // 3, 3))]
    )


def make_points_df(spark, points, id_col):
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    return create_local_df(spark, rows, f"{id_col} int, x double, y double, z double")


def pairwise_distances(left, right):
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def test_geodesic_distances_match_known_values(spark):
    expected_km = {
        (0.0, 0.0, 1.0, 0.0): 110.574388558,
        (0.0, 179.5, 0.0, -179.5): 111.319490793,
        (0.0, 10.0, 90.0, 0.0): 10001.965729313,
        (0.0, 0.0, 0.0, 180.0): 20003.931458625,
        # Nearly antipodal points (Karney, 2013).
        (-30.0, 0.0, 29.9, 179.8): 19989.832827610,
    }
    assert compute_geodesic_distances(spark, expected_km) == pytest.approx(
        list(expected_km.values()), rel=1e-8
    )


def test_distance_is_zero_for_identical_points_and_null_for_invalid_coordinates(spark):
    pairs = [
        (34.0, -118.3, 34.0, -118.3),
        *((lat, 34.0, 34.0, -118.3) for lat in (-118.3, None, math.nan)),
    ]
    assert compute_geodesic_distances(spark, pairs) == [0.0, None, None, None]


def test_geodesic_distance_in_miles(spark):
    assert compute_geodesic_distances(
        spark, [(0.0, 0.0, 1.0, 0.0)], "mi"
    ) == pytest.approx([110.574388558 / 1.609344])


@pytest.mark.parametrize("few_sites", [256, 3])
def test_geodesic_join_finds_two_nearest_sites_worldwide(spark, few_sites):
    rng = np.random.default_rng(1)
    query_points, sites = (
        rng.uniform([-90, -180], [90, 180], (size, 2)).tolist() for size in (60, 12)
    )
    sites.append(sites[0])
    distances = np.reshape(
        compute_geodesic_distances(
            spark, [point + site for point in query_points for site in sites]
        ),
        (len(query_points), -1),
    )
    result_df = join_nearest_geodesic(
        create_local_df(spark, query_points, "lat double, lon double"),
        create_local_df(
            spark,
            [(n, *site) for n, site in enumerate(sites)],
            "site int, north double, east double",
        ),
        ["lat", "lon"],
        ("north", "east"),
        top=2,
        few_sites=few_sites,
    )
    expected = [
        (lat, ranking, site)
        for (lat, _), ranked_sites in zip(
            query_points, distances.argsort(kind="stable")
        )
        for ranking, site in enumerate(ranked_sites[:2], 1)
    ]
    assert_rows(result_df.select("lat", "ranking", "site"), expected)


@pytest.mark.parametrize("few_sites", [256, 3])
def test_euclidean_join_finds_nearest_site(spark, few_sites):
    query_points = generate_point_cloud(2, 90)
    sites = generate_point_cloud(3, 9)
    result_df = join_nearest_euclidean(
        make_points_df(spark, query_points, "place"),
        make_points_df(spark, sites, "site"),
        ["place"],
        few_sites,
    )
    assert_rows(
        result_df.select("place", "site"),
        list(enumerate(pairwise_distances(query_points, sites).argmin(axis=1))),
    )


def test_sum_weights_within_radius_is_exact_for_dense_cells(spark, as_if_large):
    query_points = generate_point_cloud(4, 120)
    sites = generate_point_cloud(5, 600)
    weighted_sites_df = make_points_df(spark, sites, "weight")
    result_df = (
        sum_weights_within_radius(
            make_points_df(spark, query_points, "probe"), weighted_sites_df, 1.5
        )
        .groupBy("probe")
        .sum("weight")
    )
    within_radius = pairwise_distances(query_points, sites) <= 1.5
    assert_rows(
        result_df,
        [
            (point_id, np.flatnonzero(row).sum())
            for point_id, row in enumerate(within_radius)
            if row.any()
        ],
    )
    assert get_executed_plan(result_df).count("SortMergeJoin") <= 1


def test_join_nearest_within_radius_searches_dense_cells(spark, as_if_large):
    query_points = generate_point_cloud(6, 120)
    sites = generate_point_cloud(7, 600)
    result_df = join_nearest_within_radius(
        make_points_df(spark, query_points, "probe"),
        make_points_df(spark, sites, "site"),
        ["probe"],
        0.6,
    )
    expected = [
        (n, row.argmin(), row.min())
        for n, row in enumerate(pairwise_distances(query_points, sites))
        if row.min() <= 0.6
    ]
    assert_rows(result_df.select("probe", "site", "chord"), expected)


@pytest.mark.parametrize("spread", [0.03, 0.1])
def test_spatial_connected_components_match_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    points = np.repeat(rng.uniform(0, 7, (70, 3)), 20, axis=0) + rng.normal(
        0, spread, (1400, 3)
    )
    components_df = with_connected_component(
        make_points_df(spark, points, "point"), 1.0
    )
    edges = np.argwhere(pairwise_distances(points, points) <= 1.0).tolist()
    assert group_by_label(
        components_df.select("point", "group_id").collect()
    ) == find_connected_components(edges)


@pytest.mark.parametrize("gap, n_groups", [(0.999, 1), (1.001, 2)])
def test_dense_rings_connect_only_when_gap_is_within_radius(spark, gap, n_groups):
    """The closest pair lies on a diagonal, so bounding boxes and extreme points cannot determine connectivity."""
    offset_expr = f"0.28 + id % 2 * {(gap + 0.2) / math.sqrt(2)}"
    rings_df = spark.range(40_000).selectExpr(
        f"{offset_expr} + cos(id) / 10 AS x",
        f"{offset_expr} + sin(id) / 10 AS y",
        "0D AS z",
    )
    assert (
        with_connected_component(rings_df, 1.0).select("group_id").distinct().count()
        == n_groups
    )


def test_geometric_medians_handle_edge_cases(spark):
    cases = {
        "one point": ([(3, 4, 7)], 0),
        "two points": ([(0, 0, 1), (3, 4, 1)], 5),
        "line": ([(0, 0, 1), (1, 0, 1), (50, 0, 1)], 50),
        "heavy corner": ([(0, 0, 3), (9, 0, 1), (0, 9, 1)], 18),
        "mean on a point": ([(0, 0, 1), (-1, 0, 6), (6, 0, 1)], 8),
        "quadrangle": ([(0, 0, 1), (4, 0, 1), (6, 8, 1), (0, 3, 1)], 15),
    }
    rows = [(name, *point) for name, (points, _) in cases.items() for point in points]
    medians_df = geometric_medians(
        create_local_df(spark, rows, "shape string, x double, y double, weight bigint"),
        "shape",
    )
    distance_sums = dict(
        medians_df.selectExpr("shape", "weight * mean_distance").collect()
    )
    assert distance_sums == pytest.approx(
        {name: min_distance_sum for name, (_, min_distance_sum) in cases.items()}
    )
