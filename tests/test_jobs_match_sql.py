"""Test that every job with an exact result matches its brute-force DuckDB reference query."""

from pathlib import Path

import pytest
from blotter.plans.changes import corrections, history, merge
from blotter.plans.ingest import records, validation
from blotter.plans.places import clusters, income, repeats
from blotter.plans.quality import cleaning, duplicates
from blotter.plans.reports import divisions, months, shape, street
from blotter.plans.stations import coverage, distances, nearest
from blotter.plans.trends import methods
from blotter.streaming import clearance, lines, reports, windows

RESULT_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# Sort keys of the human-readable reports. Nulls sort first.
SORT_KEYS = {
    months.top_months_per_year: lambda row: (row.year, row.ranking),
    months.top_months_per_year_with_ties: lambda row: (row.year, row.ranking),
    months.top_months_from_csv: lambda row: (row.year, row.ranking),
    street.street_crimes_by_day_part: lambda row: (-row.crime_total,),
    street.street_crimes_by_day_part_literal: lambda row: (-row.crime_total,),
    nearest.nearest_station_report: lambda row: (-row.incidents_total,),
}

# Jobs that use a different code path when a lookup table is too large to broadcast or a key spans partitions.
SIZE_DEPENDENT_JOBS = [
    cleaning.repair_missing_coordinates,
    clearance.stream_time_to_clearance,
    clusters.firearm_density_clusters,
    corrections.audit_field_corrections,
    coverage.station_radius_coverage,
    distances.incident_station_distances,
    divisions.division_firearm_distance_from_lines,
    duplicates.refiled_incidents,
    history.case_status_history,
    income.incident_zip_income,
    income.nearest_geocode_zip,
    merge.apply_crime_updates,
    methods.frequent_method_sets,
    records.read_multiline_csv,
    repeats.near_repeat_chains,
    repeats.near_repeat_firearm_counts,
    repeats.repeat_location_series,
    reports.stream_division_distance,
    validation.validate_crime_lines,
]


@pytest.mark.parametrize("job", SORT_KEYS)
def test_report_rows_are_sorted(spark, as_if_large, sample_dir, job):
    keys = [
        [(value is not None, value) for value in SORT_KEYS[job](row)]
        for row in job(spark, sample_dir).collect()
    ]
    assert len(keys) > 3 and keys == sorted(keys)
