"""Registry of the jobs that run on a data folder, grouped by topic and indexed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans.changes import corrections, history, merge, monthly_counts
from blotter.plans.ingest import (
    conversion,
    reconciliation,
    records,
    stacking,
    validation,
)
from blotter.plans.models import areas, districts, forecast, outcomes, unusual
from blotter.plans.places import clusters, hotspots, income, repeats
from blotter.plans.quality import audits, cleaning, duplicates, star_schema
from blotter.plans.reports import (
    all_reports,
    divisions,
    months,
    sensitivity,
    shape,
    street,
)
from blotter.plans.stations import boundaries, coverage, distances, nearest, siting
from blotter.plans.trends import breakdowns, completeness, methods, timelines
from blotter.streaming import clearance, current_state, lines, reports, windows

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Standing reports": [
        months.top_months_per_year,
        months.top_months_per_year_with_ties,
        months.top_months_from_csv,
        months.top_months_with_ties_from_csv,
        street.street_crimes_by_day_part,
        street.street_crimes_by_day_part_literal,
        street.street_crimes_from_lines,
        divisions.division_firearm_distance,
        divisions.division_firearm_distance_from_lines,
        shape.dataset_shape_report,
        all_reports.run_all_reports,
        sensitivity.street_day_part_shifts,
        sensitivity.division_distance_by_filter,
    ],
    "Taking in deliveries": [
        conversion.convert_csv_to_parquet,
        reconciliation.monthly_counts_csv_vs_parquet,
        stacking.stack_converted_crime_files,
        records.union_crime_files,
        records.read_multiline_csv,
        validation.validate_crime_lines,
        validation.csv_schema_drift,
    ],
    "Data quality": [
        audits.null_island_audit,
        audits.station_key_audit,
        audits.column_profile,
        audits.stratified_area_sample,
        cleaning.clean_crimes_by_year,
        cleaning.repair_missing_coordinates,
        star_schema.build_crime_star_schema,
        duplicates.repeated_report_numbers,
        duplicates.refiled_incidents,
    ],
    "The change feed": [
        merge.apply_crime_updates,
        monthly_counts.refresh_monthly_counts,
        history.case_status_history,
        corrections.audit_field_corrections,
    ],
    "Trends": [
        timelines.monthly_trend_by_area,
        timelines.daily_area_spikes,
        timelines.street_weekday_hour_profile,
        timelines.report_delay_percentiles,
        completeness.expected_monthly_totals,
        breakdowns.premise_day_part_pivot,
        breakdowns.top_crime_types_per_area_year,
        breakdowns.firearm_share_rollup,
        breakdowns.clearance_ranking_by_year,
        methods.frequent_method_sets,
        methods.approx_similar_methods,
    ],
    "Stations": [
        distances.firearm_incident_extract,
        distances.incident_station_distances,
        distances.farthest_firearm_incidents,
        distances.approx_distance_quantiles,
        nearest.nearest_station_per_location,
        nearest.nearest_station_report,
        nearest.nearest_own_station_report,
        nearest.firearm_distance_by_year,
        nearest.assigned_vs_nearest_station,
        nearest.station_closure_impact,
        coverage.station_radius_coverage,
        coverage.new_station_sites,
        siting.relocate_stations_kmeans,
        siting.area_geometric_medians,
        boundaries.rebalance_division_boundaries,
    ],
    "Places": [
        hotspots.grid_hotspots_per_year,
        hotspots.emerging_hotspots,
        hotspots.crime_density_surface,
        hotspots.approx_distinct_locations,
        hotspots.approx_frequent_addresses,
        clusters.firearm_density_clusters,
        repeats.repeat_location_series,
        repeats.near_repeat_firearm_counts,
        repeats.near_repeat_chains,
        income.incident_zip_income,
        income.nearest_geocode_zip,
        income.victim_descent_by_income_extremes,
        income.crimes_by_income_band,
    ],
    "Models": [
        outcomes.predict_firearm_use,
        outcomes.predict_case_clearance,
        areas.predict_area_from_location,
        forecast.forecast_monthly_counts,
        districts.cluster_district_profiles,
        unusual.unusual_incident_scores,
    ],
    "Streaming": [
        lines.stream_csv_to_parquet,
        reports.stream_top_months,
        reports.stream_street_day_parts,
        reports.stream_division_distance,
        current_state.stream_dedup_updates,
        current_state.stream_current_reports,
        windows.stream_sliding_area_counts,
        windows.stream_firearm_bursts,
        clearance.stream_time_to_clearance,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
