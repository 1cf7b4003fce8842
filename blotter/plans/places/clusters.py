"""Find arbitrarily shaped firearm hotspots with density-based clustering (DBSCAN; Ester et al., 1996)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from blotter.functions.crime_fields import is_firearm
from blotter.functions.geometry import arc_to_chord, to_sphere_xyz
from blotter.operators.cells import AXES, cell_of, cell_size_for_radius
from blotter.operators.joins import lookup_join
from blotter.operators.linking import with_connected_component
from blotter.operators.neighbours import sum_weights_within_radius
from blotter.plans.incidents import count_incidents_by_location
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder

_LOCATION_COLUMNS = ["lat", "lon", "n_incidents"]


def find_density_clusters(
    crimes: DataFrame, radius_km: float = 0.15, min_incidents: int = 5
) -> DataFrame:
    """Label each firearm crime location with its DBSCAN role ('core', 'border' or 'noise') and cluster.

    A location is a core point if at least `min_incidents` lie within the radius. Each connected component of
    core points forms a cluster, identified by its smallest (lat, lon). A non-core point within the radius of
    a core point is a border point and takes the smallest neighbouring cluster ID, so the result is deterministic.
    """
    chord_radius = arc_to_chord(radius_km)
    locations = checkpoint(
        count_incidents_by_location(crimes.filter(is_firearm())).withColumns(
            to_sphere_xyz()
        )
    )
    locations = checkpoint(_with_core_flag(locations, chord_radius, min_incidents))

    components = checkpoint(
        with_connected_component(locations.filter("is_core"), chord_radius)
    )
    cluster_ids = components.groupBy("group_id").agg(
        F.min(struct("lat", "lon")).alias("name")
    )
    core_points = lookup_join(components, cluster_ids, ["group_id"])

    non_core = locations.filter("NOT is_core")
    border_matches = sum_weights_within_radius(
        non_core,
        core_points.select(*AXES, "name", lit(1).alias("weight")),
        chord_radius,
        by=["name"],
    )
    non_core = (
        border_matches.unionByName(non_core, allowMissingColumns=True)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min("name").alias("name"))
    )
    return (
        core_points.selectExpr(*_LOCATION_COLUMNS, "name", "'core' AS role")
        .unionByName(
            non_core.selectExpr("*", "if(name IS NULL, 'noise', 'border') AS role")
        )
        .selectExpr(
            *_LOCATION_COLUMNS,
            "role",
            "name.lat AS cluster_lat",
            "name.lon AS cluster_lon"
        )
    )


def firearm_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster firearm crime locations, requiring five crimes within 150 metres for a core point."""
    return find_density_clusters(DataFolder(spark, data_dir).crimes())


def _with_core_flag(
    locations: DataFrame, chord_radius: float, min_incidents: int
) -> DataFrame:
    """Add `is_core`. All points in a small grid cell with enough incidents are core; only the rest need a radius search."""
    with_cell = locations.withColumn(
        "clump", cell_of(cell_size_for_radius(chord_radius))
    )
    dense_cells = (
        with_cell.groupBy("clump")
        .agg((F.sum("n_incidents") >= min_incidents).alias("is_core"))
        .filter("is_core")
    )
    flagged = lookup_join(with_cell, dense_cells, ["clump"], "left").drop("clump")
    unclassified = flagged.filter("is_core IS NULL").drop("is_core")
    classified = (
        sum_weights_within_radius(
            unclassified,
            locations.selectExpr(*AXES, "n_incidents AS weight"),
            chord_radius,
        )
        .groupBy(*locations.columns)
        .agg((F.sum("weight") >= min_incidents).alias("is_core"))
    )
    return classified.unionByName(flagged.filter("is_core"))
