"""Test approximation, sampling and search jobs against exact results on typical, edge-case and empty data."""

import math
from collections import defaultdict

import numpy as np
import pytest

from blotter.plans.places import duckdb_sql as places_sql
from blotter.plans.places.hotspots import (
    approx_distinct_locations,
    approx_frequent_addresses,
    find_frequent_addresses,
    find_emerging_hotspots,
)
from blotter.plans.quality import duckdb_sql as quality_sql
from blotter.plans.quality.audits import stratified_area_sample
from blotter.plans.stations import duckdb_sql as stations_sql
from blotter.plans.stations.boundaries import (
    rebalance_division_boundaries,
    rebalance_divisions,
)
from blotter.plans.stations.distances import approx_distance_quantiles
from blotter.plans.stations.siting import area_geometric_medians
from blotter.plans.trends import duckdb_sql as trends_sql
from blotter.plans.trends.methods import approx_similar_methods
from blotter.sources.data_folder import DataFolder
from tests.support import (
    assert_matches_sql,
    find_connected_components,
    make_crime,
    frame,
    fetch_sql_rows,
)

KM_PER_DEGREE = np.array([110.9, 92.3])


def test_distinct_locations_are_within_five_percent(spark, any_dir):
    estimated = {
        tuple(row[:3]): row.approx_locations
        for row in approx_distinct_locations(spark, any_dir).collect()
    }
    exact = {
        row[:3]: row[3]
        for row in fetch_sql_rows(any_dir, places_sql.EXACT_DISTINCT_LOCATIONS)
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    exact = dict(fetch_sql_rows(any_dir, stations_sql.SORTED_DISTANCES_PER_STATION))
    rows = approx_distance_quantiles(spark, any_dir).collect()
    assert {row.fid: row.incidents_total for row in rows} == {
        fid: len(distances) for fid, distances in exact.items()
    }
    for fid, total, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * total), 1)
            max_rank = min(math.ceil((quantile + 0.005) * total) + 1, total)
            assert (
                exact[fid][min_rank - 1] * (1 - 1e-8)
                <= estimate
                <= exact[fid][max_rank - 1] * (1 + 1e-8)
            )


def test_frequent_addresses_are_exact_within_sketch_capacity(spark, any_dir):
    assert_matches_sql(
        approx_frequent_addresses(spark, any_dir),
        any_dir,
        places_sql.FREQUENT_ADDRESSES,
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = """CASE WHEN id % 3 = 0 THEN 'busy  st' WHEN id % 999 = 1 THEN 'Just Enough'
        WHEN id % 2100 = 2 THEN 'TOO RARE' ELSE string(id) END AS address"""
    estimated = dict(
        find_frequent_addresses(spark.range(600_000).selectExpr(address_expr)).collect()
    )
    assert estimated == pytest.approx({"BUSY ST": 200_000, "JUST ENOUGH": 601}, abs=300)


def test_similar_methods_have_high_recall_and_no_false_positives(spark, any_dir):
    expected = set(fetch_sql_rows(any_dir, trends_sql.SIMILAR_METHOD_SETS))
    actual = [tuple(row) for row in approx_similar_methods(spark, any_dir).collect()]
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)


def test_stratified_sample_takes_five_percent_of_each_area(spark, any_dir):
    population = dict(fetch_sql_rows(any_dir, quality_sql.REPORT_NUMBERS_PER_AREA))
    sampled = defaultdict(list)
    for area, dr_no, stratum_size in stratified_area_sample(spark, any_dir).collect():
        assert dr_no in population[area] and dr_no not in sampled[area]
        assert stratum_size == len(population[area])
        sampled[area].append(dr_no)
    for area, report_ids in population.items():
        assert (
            max(1, len(report_ids) // 20)
            <= len(sampled[area])
            <= math.ceil(len(report_ids) / 20)
        )


def test_area_geometric_median_minimises_mean_distance(spark, any_dir):
    points_degrees = fetch_sql_rows(any_dir, stations_sql.FIREARM_POINTS_PER_AREA)
    points_km = {
        area: np.array(points) * KM_PER_DEGREE for area, points in points_degrees
    }
    perturbations = [
        km * np.array([math.cos(angle), math.sin(angle)])
        for km in (1e-4, 0.01, 1)
        for angle in range(25)
    ]
    medians = area_geometric_medians(spark, any_dir).collect()
    assert {row.area: row.incidents_total for row in medians} == {
        area: len(points) for area, points in points_km.items()
    }
    for row in medians:
        offsets = points_km[row.area] - np.array([row.lat, row.lon]) * KM_PER_DEGREE
        assert np.linalg.norm(offsets, axis=1).mean() == pytest.approx(
            row.average_km, abs=1e-9
        )
        assert (
            min(
                np.linalg.norm(offsets - delta, axis=1).mean()
                for delta in perturbations
            )
            > row.average_km - 1e-7
        )


def test_detects_injected_hotspots_with_few_false_positives(spark, sample_dir):
    crimes = DataFolder(spark, sample_dir).crimes()
    injected_cells = {(6800, -23_660), (6820, -23_660)}
    spike_rows = [
        make_crime(date_occ="06/01/2023", lat=(y + 0.5) / 200, lon=(x + 0.5) / 200)
        for y, x in injected_cells
    ] * 25
    false_positives = []
    for seed in range(3):
        randomised_df = crimes.selectExpr(
            f"concat('01/01/', 2010 + int(rand({seed}) * 15)) AS date_occ", "lat", "lon"
        )
        detected = {
            row[:2]
            for row in find_emerging_hotspots(
                randomised_df.union(
                    frame(spark, spike_rows).select(randomised_df.columns)
                ),
                2020,
            ).collect()
        }
        assert injected_cells <= detected
        false_positives += detected - injected_cells
    assert len(false_positives) <= 1


def test_each_district_has_one_station_and_divisions_are_contiguous(spark, any_dir):
    workloads = fetch_sql_rows(any_dir, stations_sql.DISTRICT_WORKLOADS)
    assignments = rebalance_division_boundaries(spark, any_dir).collect()
    assert sorted(
        (row.rpt_dist_no, row.workload) for row in assignments if row.workload
    ) == sorted(workloads)
    borders = [
        pair
        for pair in fetch_sql_rows(any_dir, "FROM district_borders")
        if None not in pair
    ]
    fid_by_district = {row.rpt_dist_no: row.fid for row in assignments if row.connected}
    assert all(
        (src in fid_by_district) == (dst in fid_by_district) for src, dst in borders
    )
    internal_edges = [
        (src, dst)
        for src, dst in borders
        if src in fid_by_district and fid_by_district[src] == fid_by_district[dst]
    ]
    assert len(
        find_connected_components(
            [*internal_edges, *zip(fid_by_district, fid_by_district)]
        )
    ) == len(set(fid_by_district.values()))
    assert sum(row.workload for row in assignments if row.connected) >= 0.7 * sum(
        row.workload for row in assignments
    )


def test_rebalancing_reports_convergence(spark, sample_dir, caplog):
    data = DataFolder(spark, sample_dir)
    tables = data.crimes(), data.stations(), data.read("district_borders")
    loose, strict = (
        rebalance_divisions(*tables, tolerance).first() for tolerance in (0.15, 0.0)
    )
    assert (
        loose.converged
        and not strict.converged
        and 0 < strict.spread < loose.spread <= 0.15
    )
    assert "evened out only to a spread" in caplog.text


def test_rebalancing_reduces_workload_imbalance(spark, sample_dir):
    assignments = rebalance_division_boundaries(spark, sample_dir).toPandas()
    # The district with the busiest location exceeds a station's target workload on its own and cannot be split.
    movable = assignments[assignments.workload < assignments.workload.max()]
    before = movable.groupby("current_fid").workload.sum()
    after = (
        movable[movable.station_workload < assignments.workload.max()]
        .groupby("fid")
        .workload.sum()
    )
    assert assignments.fid.nunique() == DataFolder(spark, sample_dir).stations().count()
    assert after.std() < 0.6 * before.std()
    assert after.max() < before.max()
