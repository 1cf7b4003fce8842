"""Station location optimization on a planar projection of the city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions.crime_fields import area_number, in_city, is_firearm
from blotter.functions.geometry import (
    KM_PER_DEGREE_LAT,
    KM_PER_DEGREE_LON,
    to_city_plane_xyz,
)
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.medians import geometric_medians
from blotter.operators.nearest import join_nearest_euclidean
from blotter.plans.incidents import count_incidents_by_location, incident_weighted_mean
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder

MAX_STATIONS = 100_000


def relocate_stations(
    crimes: DataFrame, stations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Iteratively move each station to the centroid of the crimes nearest to it (Lloyd's k-means).

    MLlib's k-means does not accept initial centroids. Each iteration here runs one aggregation over the
    distinct locations and collects only the centroids. A station with an empty cluster keeps its position.
    """
    spark = crimes.sparkSession
    locations = checkpoint(
        count_incidents_by_location(crimes.filter(in_city())).withColumns(
            to_city_plane_xyz()
        )
    )
    station_rows = collect_bounded(
        stations.select("fid", "y", "x"), MAX_STATIONS, "stations"
    )
    centroids = {fid: (fid, lat, lon, 0) for fid, lat, lon in station_rows}

    def create_centroids_df() -> DataFrame:
        return create_local_df(
            spark,
            centroids.values(),
            "fid bigint, lat double, lon double, incidents_total bigint",
        )

    for _ in range(iterations):
        sites = (
            create_centroids_df()
            .withColumns(to_city_plane_xyz())
            .select("fid", "x", "y", "z")
        )
        updated_centroids = (
            join_nearest_euclidean(locations, sites, ["lat", "lon"])
            .groupBy("fid")
            .agg(
                incident_weighted_mean("lat"),
                incident_weighted_mean("lon"),
                F.sum("n_incidents"),
            )
        )
        centroids = {fid: (fid, lat, lon, 0) for fid, lat, lon, _ in centroids.values()}
        centroids.update(
            {centroid.fid: centroid for centroid in updated_centroids.collect()}
        )
    return create_centroids_df()


def find_best_area_sites(crimes: DataFrame) -> DataFrame:
    """Find the geometric median of each area's firearm crimes, which minimizes the mean distance to them."""
    locations = count_incidents_by_location(
        crimes.filter(is_firearm() & in_city()), area_number()
    ).filter("area IS NOT NULL")
    points = checkpoint(
        locations.withColumns(to_city_plane_xyz()).selectExpr(
            "area", "x", "y", "n_incidents AS weight"
        )
    )
    return geometric_medians(points, "area").select(
        "area",
        col("weight").alias("incidents_total"),
        col("mean_distance").alias("average_km"),
        (col("y") / KM_PER_DEGREE_LAT).alias("lat"),
        (col("x") / KM_PER_DEGREE_LON).alias("lon"),
    )


def relocate_stations_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station positions after ten k-means iterations."""
    data = DataFolder(spark, data_dir)
    return relocate_stations(data.crimes(), data.stations())


def area_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's optimal station site, the geometric median of its firearm crimes."""
    return find_best_area_sites(DataFolder(spark, data_dir).crimes())
