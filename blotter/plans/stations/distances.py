"""Distances from crimes to the station assigned to their area."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, percentile_approx, when

from blotter.functions.crime_fields import is_firearm, is_located, off_null_island
from blotter.operators.geodesic import KM_PER_MILE
from blotter.operators.unions import union_with_source
from blotter.plans.precincts import (
    with_area_stations,
    with_own_station,
    with_station_distance,
)
from blotter.sources.data_folder import DataFolder

DISTANCE_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def extract_firearm_incidents(crime_files: Mapping[str, DataFrame]) -> DataFrame:
    """Return firearm crimes that have both coordinates, keeping only the columns needed for distance analysis."""
    firearm_crimes = union_with_source(crime_files).filter(
        is_firearm() & off_null_island("either")
    )
    return firearm_crimes.select(
        "source", "dr_no", "date_occ", "area", "weapon_used_cd", "lat", "lon"
    )


def compute_station_distances(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each crime's distance to every station in its area, keeping crimes with no station or location."""
    pairs = with_area_stations(
        crimes.select("dr_no", "area", "lat", "lon"), stations, keep_unmatched=True
    )
    return (
        with_station_distance(pairs, "km")
        .select(
            "dr_no",
            "lat",
            "lon",
            "fid",
            "division",
            when(is_located(), col("km")).alias("distance_km"),
        )
        .withColumn("distance_miles", col("distance_km") / KM_PER_MILE)
    )


def find_farthest_incidents(
    crimes: DataFrame, stations: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the firearm crimes farthest from their assigned station, to help detect bad coordinates and areas."""
    firearm_crimes = crimes.filter(is_firearm() & is_located()).select(
        "dr_no", "area", "lat", "lon"
    )
    key_cols = ["dr_no", "lat", "lon", "fid"]
    return (
        with_station_distance(
            with_own_station(firearm_crimes, stations)
            .drop("area", "division")
            .distinct()
        )
        .select(*key_cols, "distance_km")
        .orderBy(desc("distance_km"), *key_cols)
        .limit(top_n)
    )


def compute_distance_quantiles(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate median and tail crime distances per station, which are robust to coordinate outliers.

    Each task keeps a small quantile sketch per station, and only the sketches are shuffled.
    """
    pairs = with_own_station(
        crimes.filter(is_located()).select("area", "lat", "lon"), stations
    )
    quantiles = percentile_approx(
        "distance_km",
        [percent / 100 for percent in DISTANCE_PERCENTILES],
        _RANK_ACCURACY,
    )
    return (
        with_station_distance(pairs)
        .groupBy("fid")
        .agg(
            count("*").alias("incidents_total"),
            *(
                quantiles[index].alias(f"p{percent}_km")
                for index, percent in enumerate(DISTANCE_PERCENTILES)
            ),
        )
    )


def firearm_incident_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract firearm crimes with coordinates from both crime files."""
    return extract_firearm_incidents(DataFolder(spark, data_dir).crime_files())


def incident_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crime's distance to the stations in its area, in kilometres and miles."""
    data = DataFolder(spark, data_dir)
    return compute_station_distances(data.crimes(), data.stations())


def farthest_firearm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 firearm crimes farthest from their assigned station."""
    data = DataFolder(spark, data_dir)
    return find_farthest_incidents(data.crimes(), data.stations())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the distance from crimes to their assigned station."""
    data = DataFolder(spark, data_dir)
    return compute_distance_quantiles(data.crimes(), data.stations())
