"""What-if analysis of assigning crimes to the nearest station, regardless of area."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, min_by, struct

from blotter.functions.crime_fields import area_number, is_firearm
from blotter.operators.ranking import first_per_group
from blotter.plans.incidents import (
    count_incidents_by_location,
    filter_valid_dates,
    incident_weighted_mean,
)
from blotter.plans.precincts import (
    with_area_stations,
    with_nearest_stations,
    with_own_station,
    with_station_distance,
)
from blotter.sources.data_folder import DataFolder


def find_nearest_stations(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest station to each crime location, regardless of area."""
    return with_nearest_stations(count_incidents_by_location(crimes), stations).drop(
        "ranking"
    )


def build_nearest_station_report(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the division report with each firearm crime assigned to its nearest station."""
    return _aggregate_by_division(
        find_nearest_stations(crimes.filter(is_firearm()), stations)
    )


def build_nearest_in_area_report(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the division report, counting each firearm crime once under the nearest station in its area."""
    locations = count_incidents_by_location(crimes.filter(is_firearm()), area_number())
    pairs = with_station_distance(with_area_stations(locations, stations))
    return _aggregate_by_division(
        first_per_group(pairs, ["lat", "lon", "area"], ["distance_km", "fid"])
    )


def compute_yearly_firearm_distances(
    crimes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute yearly firearm crime counts and mean distances to the assigned and nearest stations."""
    return _compare_mean_distances(
        _join_assigned_and_nearest(
            filter_valid_dates(crimes.filter(is_firearm())), stations, "year"
        ),
        "year",
    )


def compare_assigned_and_nearest(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the crime count and mean distance to both stations for each (assigned, nearest) station pair."""
    return _compare_mean_distances(
        _join_assigned_and_nearest(crimes, stations), "own_fid", "nearest_fid"
    )


def compute_closure_impact(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean distances before and after closing each station, for the crimes nearest to it.

    `main_fallback_fid` is the station that would take over the largest number of those crimes.
    """

    def get_value_at_rank(rank: int, col_name: str) -> Column:
        return expr(f"max(if(ranking = {rank}, {col_name}, NULL))")

    nearest_two = (
        with_nearest_stations(count_incidents_by_location(crimes), stations, top=2)
        .groupBy("lat", "lon", "n_incidents")
        .agg(
            get_value_at_rank(1, "fid").alias("fid"),
            get_value_at_rank(1, "distance_km").alias("average_km"),
            get_value_at_rank(2, "fid").alias("fallback_fid"),
            get_value_at_rank(2, "distance_km").alias("average_fallback_km"),
        )
    )
    means = [
        incident_weighted_mean(name).alias(name)
        for name in ("average_km", "average_fallback_km")
    ]
    impact = (
        nearest_two.groupBy("fid", "fallback_fid")
        .agg(*means, F.sum("n_incidents").alias("n_incidents"))
        .groupBy("fid")
        .agg(
            _incidents_total(),
            *means,
            min_by("fallback_fid", struct(-col("n_incidents"), "fallback_fid")).alias(
                "main_fallback_fid"
            ),
        )
    )
    return (
        stations.select("fid")
        .join(impact, "fid", "left")
        .fillna({"incidents_total": 0})
    )


def nearest_station_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crime location with its nearest police station."""
    data = DataFolder(spark, data_dir)
    return find_nearest_stations(data.crimes(), data.stations())


def nearest_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firearm crime counts and mean distances, grouped by the nearest station's division."""
    data = DataFolder(spark, data_dir)
    return build_nearest_station_report(data.crimes(), data.stations())


def nearest_own_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the division report without double-counting crimes in areas with multiple stations."""
    data = DataFolder(spark, data_dir)
    return build_nearest_in_area_report(data.crimes(), data.stations())


def firearm_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare firearm crime distances to the assigned and nearest stations by year."""
    data = DataFolder(spark, data_dir)
    return compute_yearly_firearm_distances(data.crimes(), data.stations())


def assigned_vs_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes by assigned and nearest station to show how many are closer to a different station."""
    data = DataFolder(spark, data_dir)
    return compare_assigned_and_nearest(data.crimes(), data.stations())


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of closing each station individually."""
    data = DataFolder(spark, data_dir)
    return compute_closure_impact(data.crimes(), data.stations())


def _aggregate_by_division(locations: DataFrame) -> DataFrame:
    return (
        locations.groupBy("division")
        .agg(
            incident_weighted_mean("distance_km").alias("average_distance"),
            _incidents_total(),
        )
        .orderBy(desc("incidents_total"), "division")
    )


def _join_assigned_and_nearest(
    crimes: DataFrame, stations: DataFrame, *group_cols: str
) -> DataFrame:
    locations = count_incidents_by_location(crimes, "area", *group_cols)
    nearest = with_nearest_stations(locations, stations, "area", *group_cols)
    nearest = nearest.selectExpr(
        *locations.columns, "fid AS nearest_fid", "distance_km AS nearest_km"
    )
    joined = with_station_distance(with_own_station(nearest, stations), "own_km")
    return joined.withColumnRenamed("fid", "own_fid")


def _compare_mean_distances(locations: DataFrame, *group_cols: str) -> DataFrame:
    means = [
        incident_weighted_mean(name).alias(f"average_{name}")
        for name in ("own_km", "nearest_km")
    ]
    return locations.groupBy(*group_cols).agg(_incidents_total(), *means)


def _incidents_total() -> Column:
    return F.sum("n_incidents").alias("incidents_total")
