"""Station coverage by radius and greedy maximum-coverage selection of new sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from blotter.functions.crime_fields import in_city, is_firearm, is_located
from blotter.functions.geometry import arc_to_chord, great_circle_km, to_sphere_xyz
from blotter.operators.bounded import create_local_df
from blotter.operators.lattice import km_to_node, with_nodes_within
from blotter.operators.neighbours import sum_weights_within_radius
from blotter.plans.incidents import count_incidents_by_location
from blotter.plans.precincts import STATION_POSITION, normalize_stations
from blotter.scratch import checkpoint, stage
from blotter.sources.data_folder import DataFolder

SITES_PER_DEGREE = 100

_SITE_SCHEMA = (
    "pick int, site_y int, site_x int, newly_covered bigint, still_uncovered bigint"
)


def compute_radius_coverage(
    crimes: DataFrame, stations: DataFrame, radii_km: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Count covered crimes per station and radius: total, firearm, and those covered by no other station."""
    radius = explode(lit(list(radii_km))).alias("radius_km")
    locations = (
        crimes.filter(is_located())
        .groupBy("lat", "lon")
        .agg(count("*").alias("n_covered"), count_if(is_firearm()).alias("n_firearm"))
    )
    has_single_station = (
        count("*").over(Window.partitionBy("lat", "lon", "radius_km")) == 1
    )
    covered = (
        _with_stations_within(locations, stations, max(radii_km))
        .select("*", radius)
        .filter("station_km <= radius_km")
        .withColumn("n_sole", when(has_single_station, col("n_covered")))
    )
    return (
        covered.unionByName(stations.select("fid", radius), allowMissingColumns=True)
        .groupBy("fid", "radius_km")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_covered", "n_firearm", "n_sole")
            )
        )
    )


def pick_new_sites(
    crimes: DataFrame, stations: DataFrame, max_sites: int = 5, radius_km: float = 2.0
) -> DataFrame:
    """Greedily select grid sites for new stations, each covering the most firearm crimes not yet covered.

    A site is at latitude site_y / 100 and longitude site_x / 100. Each iteration runs one aggregation over
    the uncovered locations and collects only the best site to the driver.
    """
    locations = checkpoint(
        count_incidents_by_location(crimes.filter(is_firearm() & in_city()))
    )
    initially_uncovered = locations.join(
        _with_stations_within(locations, stations, radius_km), ["lat", "lon"], "anti"
    )
    staged = stage(initially_uncovered, total=F.sum("n_incidents"))
    uncovered = staged.frame
    n_uncovered = staged.measures["total"]
    selected_sites = []
    while n_uncovered and len(selected_sites) < max_sites:
        site = (
            with_nodes_within(uncovered, SITES_PER_DEGREE, radius_km)
            .groupBy("node_y", "node_x")
            .agg(F.sum("n_incidents").alias("covered"))
            .orderBy(desc("covered"), "node_y", "node_x")
            .first()
        )
        uncovered = uncovered.filter(
            km_to_node(lit(site.node_y), lit(site.node_x), SITES_PER_DEGREE) > radius_km
        )
        n_uncovered -= site.covered
        selected_sites.append((len(selected_sites) + 1, *site, n_uncovered))
    return create_local_df(crimes.sparkSession, selected_sites, _SITE_SCHEMA)


def station_radius_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes within 1, 2 and 5 km of each station."""
    data = DataFolder(spark, data_dir)
    return compute_radius_coverage(data.crimes(), data.stations())


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five sites for new stations."""
    data = DataFolder(spark, data_dir)
    return pick_new_sites(data.crimes(), data.stations())


def _with_stations_within(
    locations: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    sites = normalize_stations(stations).select(
        "fid", *STATION_POSITION, lit(1).alias("weight")
    )
    pairs = sum_weights_within_radius(
        locations.withColumns(to_sphere_xyz()),
        sites.withColumns(to_sphere_xyz(*STATION_POSITION)),
        arc_to_chord(radius_km),
        by=["fid", *STATION_POSITION],
    )
    return pairs.withColumn(
        "station_km", great_circle_km(*map(col, ("lat", "lon", *STATION_POSITION)))
    )
