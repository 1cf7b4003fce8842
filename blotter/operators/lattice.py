"""Find the nodes of a regular latitude/longitude grid near given locations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.functions.geometry import EARTH_RADIUS_KM, great_circle_km


def with_nodes_within(
    locations: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Explode each location (lat, lon) into one row per grid node within the radius; adds node_y, node_x, node_km.

    A node lies at latitude node_y / nodes_per_degree and longitude node_x / nodes_per_degree. Nodes are
    computed from each location's coordinates, so no grid is materialised or joined.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    lat_delta = f"{math.degrees(angular_radius)}D"
    lon_delta = f"if(abs(lat) + {lat_delta} >= 90, 360D, degrees(asin({math.sin(angular_radius)}D / cos(radians(lat)))))"
    # Search both sides when a circle crosses the antimeridian, and all longitudes when it contains a pole.
    centres = "if(_width < 360 AND abs(lon) + _width >= 180, array(lon, lon - 360 * sign(lon)), array(lon))"

    def explode_indices(centre: str, delta: str, max_degrees: int) -> str:
        min_index = (
            f"ceil(greatest({centre} - {delta}, -{max_degrees}) * {nodes_per_degree})"
        )
        max_index = (
            f"floor(least({centre} + {delta}, {max_degrees}) * {nodes_per_degree})"
        )
        return f"explode(if({min_index} <= {max_index}, sequence(int({min_index}), int({max_index})), array()))"

    return (
        locations.selectExpr("*", f"{lon_delta} AS _width")
        .selectExpr("*", f"explode({centres}) AS _centre")
        .selectExpr("*", f"{explode_indices('lat', lat_delta, 90)} AS node_y")
        .selectExpr(
            *locations.columns,
            "node_y",
            f"{explode_indices('_centre', '_width', 180)} AS node_x",
        )
        .withColumn(
            "node_km", km_to_node(col("node_y"), col("node_x"), nodes_per_degree)
        )
        .filter(col("node_km") <= radius_km)
    )


def km_to_node(node_y: Column, node_x: Column, nodes_per_degree: int) -> Column:
    """Return the great-circle distance from the row's lat and lon to a grid node."""
    return great_circle_km(
        col("lat"), col("lon"), node_y / nodes_per_degree, node_x / nodes_per_degree
    )
