"""Evaluate the models on held-out data against independently computed baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from blotter.operators.bounded import create_local_df
from blotter.plans.models import duckdb_sql as models_sql
from blotter.plans.models.areas import predict_area_from_location
from blotter.plans.models.districts import cluster_district_profiles, cluster_districts
from blotter.plans.models.forecast import forecast_counts, forecast_monthly_counts
from blotter.plans.models.outcomes import (
    CLEARANCE,
    FIREARM_USE,
    load_model,
    predict_case_clearance,
    predict_firearm_use,
    score,
)
from blotter.plans.models.quality import read_quality
from blotter.plans.models.unusual import score_anomalies, unusual_incident_scores
from blotter.plans.trends.completeness import (
    expected_monthly_totals,
    estimate_monthly_totals,
)
from blotter.sources.data_folder import DataFolder
from tests.support import assert_rows, make_crime, frame, group_by_label, fetch_sql_rows


def area_under_roc(scored_reports):
    _, labels, scores = map(np.array, zip(*scored_reports))
    positive_scores = scores[labels, None]
    negative_scores = scores[None, ~labels]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


@pytest.mark.parametrize(
    "job, outcome, by_type, giveaway",
    [
        (
            predict_firearm_use,
            FIREARM_USE,
            models_sql.FIREARM_USE_BY_CRIME_TYPE,
            "weapon_used_cd",
        ),
        (
            predict_case_clearance,
            CLEARANCE,
            models_sql.CLEARANCE_BY_CRIME_TYPE,
            "status_cd",
        ),
    ],
    ids=["firearm", "clearance"],
)
def test_outcome_model_beats_crime_type_baseline(
    spark, sample_dir, tmp_path, job, outcome, by_type, giveaway
):
    scored = job(spark, sample_dir, str(tmp_path))
    model_auc = area_under_roc(scored.collect())
    baseline_auc = area_under_roc(fetch_sql_rows(sample_dir, by_type))
    assert model_auc > baseline_auc
    assert read_quality(spark, str(tmp_path)).first()[1:] == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )

    null_columns = dict.fromkeys(
        [giveaway, "status_cd", "vict_age", "vict_sex", "vict_descent"],
        lit(None).cast("string"),
    )
    masked_df = (
        DataFolder(spark, sample_dir).read("crimes_recent").withColumns(null_columns)
    )
    rescored = score(outcome, masked_df, load_model(spark, str(tmp_path)))
    assert_rows(rescored.drop(outcome.name), scored.drop(outcome.name).collect())


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_report_gets_a_probability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = predict_case_clearance(spark, data_dir).collect()
    expected = fetch_sql_rows(data_dir, models_sql.CLEARANCE_BY_CRIME_TYPE)
    assert_rows([row[:2] for row in scored], [row[:2] for row in expected])
    assert all(0 <= row.probability <= 1 for row in scored)


def test_area_accuracy_is_within_tolerance_of_nearest_centroid_baseline(
    spark, any_dir, tmp_path
):
    crimes = pd.DataFrame(
        fetch_sql_rows(any_dir, models_sql.FILED_AREAS),
        columns=["source", "lat", "lon", "area"],
    )
    centroids = (
        crimes[crimes.source == "crimes_past"].groupby("area")[["lat", "lon"]].mean()
    )
    labels_by_point = {
        point: rows.area
        for point, rows in crimes[crimes.source == "crimes_recent"].groupby(
            ["lat", "lon"]
        )
    }
    predictions = predict_area_from_location(spark, any_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in predictions) == sorted(labels_by_point)
    margin = 0
    for lat, lon, n_labelled, area, n_agree in predictions:
        assert area in centroids.index
        assert (n_labelled, n_agree) == (
            labels_by_point[lat, lon].count(),
            (labels_by_point[lat, lon] == area).sum(),
        )
        baseline_area = np.hypot(centroids.lat - lat, centroids.lon - lon).idxmin()
        margin += (
            n_agree
            - (labels_by_point[lat, lon] == baseline_area).sum()
            + 0.05 * n_labelled
        )
    assert margin >= 0
    assert read_quality(spark, str(tmp_path)).first().measure == "accuracy"


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, any_dir, tmp_path
):
    counts = {
        row[:3]: row[3]
        for row in fetch_sql_rows(any_dir, models_sql.MONTHLY_AREA_COUNTS)
    }
    months = {
        (area, month)
        for area, year, _ in counts
        if year < 2024
        for month in range(1, 13)
    }
    rows = forecast_monthly_counts(spark, any_dir, str(tmp_path)).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, counts.get((key[0], 2024, key[1]), 0)) for key in months],
    )
    assert all(0 <= row.forecast < np.inf for row in rows)
    model_error = sum(abs(row.forecast - row.actual_total) for row in rows)
    baseline_error = sum(
        abs(counts.get((row.area, 2023, row.month), 0) - row.actual_total)
        for row in rows
    )
    assert model_error <= 1.25 * baseline_error
    assert read_quality(spark, str(tmp_path)).fillna(0).first()[1:] == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_has_no_leakage_from_target_year(spark, awkward_dir, tmp_path):
    crimes = DataFolder(spark, awkward_dir).crimes()
    with_target_year, without_target_year = (
        forecast_counts(df, str(tmp_path)).drop("actual_total").collect()
        for df in (crimes, crimes.where("substr(date_occ, 7, 4) < '2024'"))
    )
    assert_rows(with_target_year, without_target_year)


@pytest.mark.parametrize(
    "rate",
    [
        lambda area, year: 40 * (year < 2023),
        lambda area, year: 40 * (year != 2023),
        lambda area, year: 100 if (area == 1) == (year < 2022) else 5,
        lambda area, year: 100 if (area == 1) == (year < 2023) else 5,
    ],
    ids=["ends in 2022", "empty 2023", "swap in 2022", "swap in 2023"],
)
@pytest.mark.parametrize("noisy", [False, True])
def test_forecast_error_stays_bounded_under_level_shifts(spark, tmp_path, rate, noisy):
    sample_count = np.random.default_rng(1).poisson if noisy else int
    months = [
        (area, year, month)
        for area in (1, 2, 3)
        for year in range(2016, 2025)
        for month in range(1, 13)
    ]
    counts = [
        (str(area), f"{month:02d}/01/{year}", sample_count(rate(area, year)))
        for area, year, month in months
    ]
    crimes = create_local_df(spark, counts, "area string, date_occ string, n int")
    crimes = crimes.selectExpr("*", "explode(array_repeat(0, n))")
    forecast_counts(crimes, str(tmp_path))
    metrics = read_quality(spark, str(tmp_path)).first()
    assert metrics.model <= 1.25 * metrics.baseline


def test_forecast_uses_earliest_years_of_history(spark, sample_dir, tmp_path):
    crimes = DataFolder(spark, sample_dir).crimes()
    truncated_df = crimes.where("substr(date_occ, 7, 4) >= '2012'")
    with_early_years, without_early_years = (
        set(forecast_counts(df, str(tmp_path)).collect())
        for df in (crimes, truncated_df)
    )
    assert with_early_years != without_early_years


def test_multi_year_reporting_delays_increase_expected_total(spark):
    on_time = [
        make_crime(date_occ=f"01/01/{year}", date_rptd=f"01/02/{year}")
        for year in (2010, 2015)
    ] * 30
    late, mistyped = (
        make_crime(date_occ="01/01/2010", date_rptd=f"01/01/{year}")
        for year in (2014, 2999)
    )
    months = estimate_monthly_totals(
        frame(spark, [*on_time, *[late] * 10, mistyped]), recent_months=2
    )
    assert_rows(months, [(2014, 12, 0, 0.0, None), (2015, 1, 30, 40.0, 0.75)])


def test_expected_totals_predict_final_count_better_than_reported_totals(
    spark, sample_dir
):
    half_year = expected_monthly_totals(
        spark, sample_dir, as_of=date(2021, 6, 1)
    ).where("year = 2021")
    reported, expected = half_year.selectExpr(
        "sum(reported_total)", "sum(expected_total)"
    ).first()
    later_snapshot = expected_monthly_totals(
        spark, sample_dir, as_of=date(2022, 12, 1)
    ).where("year = 2021 AND month <= 6")
    (final,) = later_snapshot.selectExpr("sum(reported_total)").first()
    assert abs(expected - final) < abs(reported - final)


def test_each_district_is_assigned_to_nearest_centroid(spark, any_dir):
    crimes = pd.DataFrame(
        fetch_sql_rows(any_dir, models_sql.DISTRICTS_AND_CRIME_TYPES),
        columns=["district", "crime_type"],
    )
    counts = pd.crosstab(crimes.district, crimes.crime_type)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    rows = cluster_district_profiles(spark, any_dir).collect()
    assert {row.rpt_dist_no: row.crime_total for row in rows} == counts.sum(
        axis=1
    ).to_dict()
    centroids = profiles.groupby(
        {row.rpt_dist_no: row.cluster_id for row in rows}
    ).mean()
    assert list(centroids.index) == list(range(min(5, len(profiles))))
    for row in rows:
        distances = np.linalg.norm(centroids - profiles.loc[row.rpt_dist_no], axis=1)
        assert row.distance == pytest.approx(distances[row.cluster_id])
        assert row.distance <= distances.min() + 0.01


def test_clustering_handles_high_cardinality_crime_types(spark):
    crimes = spark.range(10_001).selectExpr(
        "string(id) AS crm_cd", "explode(array(id % 5, id % 5 + 5)) AS rpt_dist_no"
    )
    clusters = cluster_districts(crimes).collect()
    assert group_by_label((row.rpt_dist_no, row.cluster_id) for row in clusters) == {
        frozenset({n, n + 5}) for n in range(5)
    }
    assert all(row.distance == 0 for row in clusters)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    district_codes = [("1", "110"), ("2", "110"), ("2", "110"), ("3", "220")]
    crimes = frame(
        spark,
        [
            make_crime(rpt_dist_no=district, crm_cd=code)
            for district, code in district_codes
        ],
    )
    cluster_by_district = dict(
        cluster_districts(crimes).select("rpt_dist_no", "cluster_id").collect()
    )
    assert (
        cluster_by_district["1"] == cluster_by_district["2"] != cluster_by_district["3"]
    )


def test_every_report_gets_an_anomaly_score(spark, any_dir):
    scored = unusual_incident_scores(spark, any_dir).collect()
    assert_rows(
        [row[:1] for row in scored],
        DataFolder(spark, any_dir).crimes().select("dr_no").collect(),
    )
    assert all(0 <= row.score < np.inf for row in scored)


def test_injected_data_entry_errors_score_highest_with_correct_reason(spark):
    theft = dict(crm_cd="440", premis_desc="SHOP", time_occ="1400", area="01", lat=34.0)
    robbery = dict(
        crm_cd="210",
        premis_desc="STREET",
        time_occ="2300",
        area="02",
        lat=34.2,
        weapon_used_cd="102",
    )
    # Each synthetic error is a theft with one field set to a value that is common only among robberies.
    field_by_reason = {
        "weapon": "weapon_used_cd",
        "premises": "premis_desc",
        "time": "time_occ",
        "area": "area",
    }
    errors = [
        make_crime(dr_no=n, **theft | {field: robbery[field]})
        for n, field in enumerate(field_by_reason.values(), 100)
    ]
    scored = score_anomalies(
        frame(spark, [make_crime(**theft), make_crime(**robbery)] * 300 + errors)
    )
    top_anomalies = (
        scored.orderBy(desc("score")).limit(len(errors)).select("dr_no", "main_reason")
    )
    assert_rows(top_anomalies, list(enumerate(field_by_reason, 100)))
