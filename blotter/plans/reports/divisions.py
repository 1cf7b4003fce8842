"""Firearm crime counts and mean distance to the station, per police division."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit

from blotter.functions.crime_fields import (
    ZeroRule,
    is_firearm,
    is_located,
    off_null_island,
)
from blotter.functions.text import parse_decimal, code_number
from blotter.operators.columns import with_columns_once
from blotter.operators.geodesic import Unit
from blotter.operators.ranking import first_per_group
from blotter.plans.ingest.records import with_fields
from blotter.plans.precincts import with_area_stations, with_station_distance
from blotter.plans.reports.shape import build_shape_report
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.readers import union_required_columns

STATION_FILE = "police_stations.v2.csv"

log = logging.getLogger(__name__)


def join_firearm_crimes_to_stations(
    crimes: DataFrame, stations: DataFrame, check_unique: bool = False
) -> DataFrame:
    """Join each firearm crime to every station in its area that has a non-null division."""
    firearm_crimes = crimes.filter(is_firearm()).select("area", "lat", "lon")
    return with_area_stations(
        firearm_crimes,
        stations.filter(col("division").isNotNull()),
        check_unique=check_unique,
    )


def aggregate_division_distances(pairs: DataFrame, unit: Unit = "km") -> DataFrame:
    """Count crime-station pairs per division and average the distance over those with in-range coordinates."""
    return (
        with_station_distance(pairs, "distance", unit)
        .groupBy("division")
        .agg(
            avg("distance").alias("average_distance"),
            count("*").alias("incidents_total"),
        )
    )


def build_division_report(
    crime_files: Mapping[str, DataFrame],
    stations: DataFrame,
    unit: Unit = "km",
    zero_rule: ZeroRule = "both",
    check_unique: bool = False,
) -> DataFrame:
    """Return the firearm crime count and mean distance to the station for each police division.

    Excludes crimes with missing coordinates under `zero_rule` and crimes whose area has no station. If an area
    has multiple stations, a crime counts once per station, or the job fails when `check_unique` is set. The
    shapes of each crime file and their filtered union are logged first as a sanity check on the load.
    """
    for shape in build_shape_report(crime_files, zero_rule).collect():
        log.info("%s: %d rows, %d columns", *shape)
    crimes = union_required_columns(
        crime_files, ("area", "weapon_used_cd", "lat", "lon")
    ).filter(off_null_island(zero_rule))
    return aggregate_division_distances(
        join_firearm_crimes_to_stations(crimes, stations, check_unique), unit
    )


def build_division_report_from_lines(
    crime_records: DataFrame, station_records: DataFrame, unit: Unit = "mi"
) -> DataFrame:
    """Build the division report from raw CSV lines, keeping every firearm crime with valid coordinates.

    Stations are deduplicated by precinct, keeping the last line. Crimes with no matching station are grouped
    under a null division with infinite distance, so the missing match is visible in the mean.
    """
    # Most lines are not firearm crimes, so filter on the weapon code before parsing other fields.
    firearm_records = with_fields(
        crime_records, schemas.CRIMES, "weapon_used_cd"
    ).filter(is_firearm())
    crimes = _parse_valid_coordinates(
        with_fields(firearm_records, schemas.CRIMES, "area", "lat", "lon"), "lat", "lon"
    )

    parsed_stations = _parse_valid_coordinates(
        with_fields(station_records, schemas.STATIONS, "x", "y", "division", "prec"),
        "y",
        "x",
    )
    stations = first_per_group(
        parsed_stations.withColumn("key", code_number("prec")),
        ["key"],
        [desc("line_id")],
    )
    stations = stations.selectExpr(
        "line_id AS fid", "division", "prec", "lat AS y", "lon AS x"
    )

    pairs = with_area_stations(crimes, stations, keep_unmatched=True)
    return (
        with_station_distance(pairs, "distance", unit)
        .groupBy("division")
        .agg(
            avg(coalesce("distance", lit(float("inf")))).alias("mean_distance"),
            count("*").alias("total_incidents"),
        )
    )


def division_firearm_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the division report in kilometres from both crime files."""
    data = DataFolder(spark, data_dir)
    return build_division_report(data.crime_files(), data.stations())


def division_firearm_distance_from_lines(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the division report in miles directly from the raw crime and station CSV lines."""
    data = DataFolder(spark, data_dir)
    station_records = (
        data.delivery("lookup_lines").records().filter(col("file_name") == STATION_FILE)
    )
    return build_division_report_from_lines(
        data.delivery("crime_lines").records(), station_records
    )


def _parse_valid_coordinates(
    records: DataFrame, lat_col: str, lon_col: str
) -> DataFrame:
    """Parse two string columns into numeric lat and lon, keeping records with valid coordinates."""
    return with_columns_once(
        records, {"lat": parse_decimal(lat_col), "lon": parse_decimal(lon_col)}
    ).filter(is_located())
