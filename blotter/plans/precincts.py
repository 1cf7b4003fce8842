"""Joins between crime reports and police stations. A report's `area` corresponds to a station's `prec`."""

from pyspark.sql import DataFrame

from blotter.functions.crime_fields import area_number
from blotter.functions.text import code_number
from blotter.operators.geodesic import Unit, with_geodesic_distance
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import join_nearest_geodesic
from blotter.operators.ranking import first_per_group

STATION_POSITION = ("station_lat", "station_lon")


def normalize_stations(stations: DataFrame) -> DataFrame:
    """Project stations to fid, division, numeric area, station_lat and station_lon."""
    projected = stations.select("fid", "division", code_number("prec"), "y", "x")
    return projected.toDF("fid", "division", "area", *STATION_POSITION)


def with_area_stations(
    crimes: DataFrame,
    stations: DataFrame,
    keep_unmatched: bool = False,
    check_unique: bool = False,
) -> DataFrame:
    """Join each report to every station in its area. With `check_unique`, fail if an area has multiple stations."""
    how = "left" if keep_unmatched else "inner"
    return lookup_join(
        crimes.withColumn("area", area_number()),
        normalize_stations(stations),
        ["area"],
        how,
        check_unique,
    )


def with_own_station(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each report to the station with the lowest fid in its area, dropping unmatched reports."""
    primary_stations = first_per_group(normalize_stations(stations), ["area"], ["fid"])
    return lookup_join(
        crimes.withColumn("area", area_number()), primary_stations, ["area"]
    )


def with_station_distance(
    pairs: DataFrame, output_col: str = "distance_km", unit: Unit = "km"
) -> DataFrame:
    """Add the geodesic distance from a report to the station it is paired with."""
    return with_geodesic_distance(
        pairs, output_col, ("lat", "lon"), STATION_POSITION, unit
    )


def with_nearest_stations(
    locations: DataFrame, stations: DataFrame, *key_cols: str, top: int = 1
) -> DataFrame:
    """Join each location (one row per lat, lon and `key_cols`) to its `top` nearest stations, regardless of area."""
    candidates = normalize_stations(stations).drop("area")
    return join_nearest_geodesic(
        locations, candidates, ["lat", "lon", *key_cols], STATION_POSITION, top
    ).drop(*STATION_POSITION)
