"""Check that the physical plans have the properties the jobs need on a large cluster."""

import re

import pytest

from blotter.plans.changes.merge import latest_changes
from blotter.plans.quality.duplicates import repeated_report_numbers
from blotter.plans.reports.divisions import (
    division_firearm_distance,
    division_firearm_distance_from_lines,
)
from blotter.plans.reports.months import (
    top_months_per_year,
    top_months_per_year_with_ties,
)
from blotter.plans.reports.street import street_crimes_by_day_part
from blotter.plans.stations.distances import incident_station_distances
from blotter.plans.stations.nearest import nearest_station_per_location
from blotter.plans.trends.timelines import monthly_trend_by_area
from blotter.sources.data_folder import DataFolder
from tests.support import get_executed_plan


def get_scanned_columns(plan):
    return {
        name
        for column_list in re.findall(r"FileScan \w+ \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", column_list)
    }


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    "job, columns, pushed",
    [
        (top_months_per_year, {"date_occ"}, ""),
        (top_months_per_year_with_ties, {"date_occ"}, ""),
        (monthly_trend_by_area, {"date_occ", "area"}, ""),
        (
            street_crimes_by_day_part,
            {"time_occ", "premis_desc"},
            "EqualTo(premis_desc,STREET)",
        ),
        (
            division_firearm_distance,
            {"area", "weapon_used_cd", "lat", "lon"},
            "StringStartsWith(weapon_used_cd,1)",
        ),
        (nearest_station_per_location, {"lat", "lon"}, "LessThanOrEqual(lat,90.0)"),
    ],
)
def test_reports_use_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, sample_dir, job, columns, pushed
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert get_scanned_columns(plan) == columns
    assert all(
        pushed in filters for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan)
    )
    assert "partial_count" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_station_distances_avoid_shuffle(spark, sample_dir):
    plan = get_executed_plan(incident_station_distances(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert get_shuffle_keys(plan) == []
    assert all(
        re.search(r"\*\(\d+\) Project", line)
        for line in plan.splitlines()
        if "Project" in line
    )


def test_non_broadcast_lookup_is_salted_and_keeps_pruning_and_pushdown(
    spark, as_if_large, sample_dir
):
    plan = get_executed_plan(division_firearm_distance(spark, sample_dir))
    assert ["area", "_salt"] in get_shuffle_keys(plan)
    assert get_scanned_columns(plan) == {"area", "weapon_used_cd", "lat", "lon"}
    assert "StringStartsWith(weapon_used_cd,1)" in plan


def test_nearest_station_shuffles_only_to_group_by_location(spark, sample_dir):
    assert get_shuffle_keys(
        get_executed_plan(nearest_station_per_location(spark, sample_dir))
    ) == [["lat", "lon"]]


def test_latest_changes_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(latest_changes(DataFolder(spark, sample_dir).updates()))
    assert re.search(
        r"(?s)Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan
    )


def test_duplicate_detection_shuffles_fingerprints_instead_of_full_rows(
    spark, sample_dir
):
    keys = get_shuffle_keys(
        get_executed_plan(repeated_report_numbers(spark, sample_dir))
    )
    assert keys == [
        ["dr_no"],
        ["dr_no", "status_cd", "fingerprint_high", "fingerprint_low"],
    ]


def test_line_is_parsed_once_for_weapon_and_once_for_other_fields(spark, sample_dir):
    plan = get_executed_plan(division_firearm_distance_from_lines(spark, sample_dir))
    assert re.findall(r"regexp_extract\w*", plan) == [
        "regexp_extract_all",
        "regexp_extract",
    ]
