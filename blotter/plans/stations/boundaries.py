"""Redraw division boundaries to balance station workloads while keeping each division contiguous.

Spark aggregates reports by district. Assignments are then computed on the driver using the district adjacency
graph, whose size depends on the city rather than the number of reports.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, least, lit, zeroifnull

from blotter.functions.crime_fields import area_number, in_city
from blotter.functions.geometry import to_city_plane_xyz
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import join_nearest_euclidean
from blotter.operators.regions import AdjacencyGraph, build_balanced_regions
from blotter.plans.incidents import incident_weighted_mean
from blotter.plans.precincts import STATION_POSITION, normalize_stations
from blotter.plans.stations.siting import MAX_STATIONS
from blotter.scratch import StagedDataFrame, checkpoint, stage
from blotter.sources.data_folder import DataFolder

MAX_BORDERS = 1_000_000

_DISTRICT_COLUMNS = ("rpt_dist_no", "lat", "lon", "workload", "current_fid")

log = logging.getLogger(__name__)


def rebalance_divisions(
    crimes: DataFrame, stations: DataFrame, borders: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Assign each reporting district to a station, balancing workloads while keeping distances short.

    A district's workload is its report count, and its position is the centroid of those reports. Districts in
    `borders` with no reports are also assigned, since divisions connect through them. `current_fid` is the station
    of the district's most frequent area. A district with no path to any station's district in the adjacency graph
    falls back to the nearest station; `connected` is false only in that case.

    `spread` is the RMS relative deviation of station workloads from the target workload, and `converged` indicates
    whether it is within `tolerance`. Districts cannot be split, so each one's contribution is capped at the target.
    """
    districts = stage(_aggregate_districts(crimes, stations), total=F.sum("workload"))
    sites = normalize_stations(stations).withColumns(
        to_city_plane_xyz(*STATION_POSITION)
    )
    station_rows = sorted(
        collect_bounded(sites.select("fid", "x", "y"), MAX_STATIONS, "stations")
    )
    share = least(
        col("workload") / _compute_target_workload(districts, len(station_rows)),
        lit(1.0),
    ).alias("share")

    graph_assignments = stage(
        _assign_districts(
            districts.frame.select("rpt_dist_no", "x", "y", share),
            borders,
            station_rows,
            tolerance,
        )
    )
    connected = lookup_join(
        graph_assignments.frame, districts, ["rpt_dist_no"], "left"
    ).fillna({"workload": 0})
    unassigned = lookup_join(
        districts.frame, graph_assignments, ["rpt_dist_no"], "anti"
    )
    fallback = join_nearest_euclidean(
        unassigned, sites.select("fid", "x", "y", "z"), ["rpt_dist_no"]
    )
    connected = connected.selectExpr("*", "true AS connected")
    fallback = fallback.selectExpr("*", "false AS connected")
    assignments = checkpoint(connected.unionByName(fallback))

    workloads = assignments.groupBy("fid").agg(
        F.sum("workload").alias("station_workload"), F.sum(share).alias("shares")
    )
    workloads = stage(workloads, squares=zeroifnull(F.sum(F.pow(col("shares") - 1, 2))))
    n_idle_stations = len(station_rows) - workloads.n_rows
    spread = round(
        math.sqrt(
            (workloads.measures["squares"] + n_idle_stations)
            / max(len(station_rows), 1)
        ),
        9,
    )
    if spread > tolerance:
        log.warning(
            "Workloads could be evened out only to a spread of %.3f, not %.3f.",
            spread,
            tolerance,
        )

    enriched = lookup_join(
        assignments,
        sites.selectExpr("fid", "division", "x AS station_x", "y AS station_y"),
        ["fid"],
    )
    return lookup_join(enriched, workloads, ["fid"]).select(
        *_DISTRICT_COLUMNS,
        "fid",
        "division",
        expr("hypot(x - station_x, y - station_y) AS distance_km"),
        "station_workload",
        "connected",
        lit(spread).alias("spread"),
        lit(spread <= tolerance).alias("converged"),
    )


def rebalance_division_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a station for every reporting district in the borders table or either crime file."""
    data = DataFolder(spark, data_dir)
    return rebalance_divisions(
        data.crimes(), data.stations(), data.read("district_borders")
    )


def _assign_districts(
    districts: DataFrame, borders: DataFrame, stations: list, tolerance: float
) -> DataFrame:
    """Assign a station to each district that is reachable from one in the adjacency graph."""
    pairs = borders.filter("district_a != district_b").selectExpr(
        "sort_array(array(district_a, district_b)) AS pair"
    )
    edges = [
        tuple(row.pair)
        for row in collect_bounded(pairs.distinct(), MAX_BORDERS, "borders")
    ]
    district_rows = lookup_join(
        districts,
        pairs.selectExpr("explode(pair) AS rpt_dist_no"),
        ["rpt_dist_no"],
        "semi",
    ).collect()
    graph = AdjacencyGraph(
        edges, {row.rpt_dist_no: (row.x, row.y) for row in district_rows}
    )
    seeds = graph.seats([(station.x, station.y) for station in stations])
    regions = (
        build_balanced_regions(
            graph,
            seeds,
            {row.rpt_dist_no: row.share for row in district_rows},
            tolerance,
        )
        if seeds
        else {}
    )
    assignments = [
        (district, stations[region].fid) for district, region in regions.items()
    ]
    return create_local_df(
        districts.sparkSession, assignments, "rpt_dist_no string, fid bigint"
    )


def _aggregate_districts(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    districts = (
        crimes.filter(in_city() & col("rpt_dist_no").isNotNull())
        .groupBy("rpt_dist_no", area_number())
        .agg(
            count("*").alias("n_incidents"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
        .groupBy("rpt_dist_no")
        .agg(
            F.sum("n_incidents").alias("workload"),
            *(
                F.round(incident_weighted_mean(axis), 7).alias(axis)
                for axis in ("lat", "lon")
            ),
            expr("max_by(area, struct(area IS NOT NULL, n_incidents, -area)) AS area"),
        )
    )
    current_stations = (
        normalize_stations(stations)
        .groupBy("area")
        .agg(F.min("fid").alias("current_fid"))
    )
    return (
        lookup_join(districts, current_stations, ["area"], "left")
        .drop("area")
        .withColumns(to_city_plane_xyz())
    )


def _compute_target_workload(districts: StagedDataFrame, n_stations: int) -> float:
    """Return the target workload per station after reserving a dedicated station for each oversized district."""
    if not (n_stations and districts.n_rows):
        return 1.0
    sorted_workloads = districts.frame.select("workload").orderBy(desc("workload"))
    total = districts.measures["total"]
    for (workload,) in sorted_workloads.take(min(n_stations, districts.n_rows) - 1):
        if workload <= total / n_stations:
            break
        total = total - workload
        n_stations = n_stations - 1
    return total / n_stations
